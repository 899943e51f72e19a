"""Ready-made jobs over a folder of training-data tables.

Each takes a session and the folder that holds the Parquet tables, and runs an
operator of this package over a whole table with its usual parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.llm.byte_pairs import decode, encode
from flashtally.llm.chat_views import chat_views
from flashtally.llm.exact_search import exact_search
from flashtally.llm.hard_negatives import hard_negatives
from flashtally.llm.lattice_score import lattice_scores
from flashtally.llm.near_documents import near_documents
from flashtally.llm.near_vectors import near_vectors
from flashtally.llm.page_text import page_text
from flashtally.llm.prefix_trie import ordered_turns, prefix_trie, with_shared_starts
from flashtally.llm.source_mix import mixed
from flashtally.llm.stages import RANKS_FILE, marked_documents, tokenizer_file
from flashtally.llm.storage import stored
from flashtally.llm.token_counts import token_counts
from flashtally.llm.toxic_spans import THRESHOLD, fit, toxic_spans
from flashtally.llm.vector_search import vector_search
from flashtally.tables import read_table

PIECES_FILE = "piece_bpe_32k.model"


def fold(of: int) -> Column:
    """A fixed split of the documents by id: the checksum of the id's digits, modulo ``of``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of, F.lit(0))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = page_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token counts, and digests of ids and bytes."""
    ranks = tokenizer_file(RANKS_FILE)
    encoded = encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks).drop("text")
    return decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; one fold of seven is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("training", fold(7) != 2)
    return (lattice_scores(docs, tokenizer_file(RANKS_FILE), "training")
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near_documents(read_table(spark, tables_dir, "documents"), similarity=0.85)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the marks of one fold of four are held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit(marked_documents(docs.where(fold(4) != 2), read_table(spark, tables_dir, "labels")))
    return toxic_spans(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts(docs, tokenizer_file(PIECES_FILE)).select("doc_id", "n_tokens")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "size", "source_size", "target",
                              (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def conversation_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversation as a chat sample from every participant's side."""
    return chat_views(read_table(spark, tables_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings for every 20th one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search(vectors, vectors.where("vec_id % 20 = 0"))


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every 100th embedding; every 7th one counts under the next label."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, moved)


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of conversation starts, with what sharing them saves; ranges of ids share their first turns."""
    said = read_table(spark, tables_dir, "conversations")
    names = stored(said.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct(),
                   "conversation_ids")
    return prefix_trie(with_shared_starts(stored(ordered_turns(said), "ordered_turns"), names), names)


def exact_nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every 20th one, in whole steps of 1/64."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_search(vectors, vectors.where("vec_id % 20 = 0"))
