"""Stages that turn raw documents into training tokens.

Each takes a session, the documents left so far and the folder with the other
tables. Rows and columns that a stage has no reason to change stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.llm import source_mix
from flashtally.llm.byte_pairs import encode
from flashtally.llm.near_documents import near_documents
from flashtally.llm.toxic_spans import THRESHOLD, fit, toxic_spans
from flashtally.tables import read_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def marked_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with their toxic marks. The marks grow with the corpus, so they are never broadcast."""
    marks = labels.select(F.col("doc_id").alias("_id"), "toxic").hint("merge")
    return docs.join(marks, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold; the model learns from all marked ones."""
    model = fit(marked_documents(docs, read_table(spark, tables_dir, "labels")))
    scored = toxic_spans(docs.withColumn("_text", F.col("text")).select("_text", F.struct(*docs.columns).alias("_row")),
                         model, text_col="_text")
    return scored.where(F.col("score") < THRESHOLD).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without copies.

    An id goes when none of its rows is kept. Repeated rows of a kept id become
    one. Rows without an id have no name to be rejected by and stay, once per text.
    """
    gone = (near_documents(docs).groupBy("doc_id").agg(F.max("kept").alias("_kept")).where("not _kept")
            .where("doc_id is not null").select("doc_id"))
    left = docs.join(gone.hint("merge"), "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    return source_mix.repeated(source_mix.mixed(rows)).select("_row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids instead of texts."""
    encoded = encode(docs, tokenizer_file(RANKS_FILE))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")
