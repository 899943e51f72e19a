"""Word splitting and counting.

Words are maximal runs of ASCII letters, digits and underscore (the ASCII
meaning of ``\\w``), so accented and CJK letters separate words.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions.text import NON_WORD_RUN


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lower_words(text: Column | str) -> Column:
    """Lower-cased (Unicode) text split at non-word runs, empty pieces dropped."""
    pieces = F.split(F.lower(_c(text)), NON_WORD_RUN)
    return F.filter(pieces, lambda w: w != "")


def cased_words(text: Column | str) -> Column:
    """Text split at non-word runs with case kept, trailing empty pieces dropped.

    A text that starts with a separator keeps one leading empty word; a text
    with no word character gives no words.
    """
    trimmed = F.regexp_replace(_c(text), NON_WORD_RUN + r"\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, NON_WORD_RUN))


def tokenize(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per word occurrence: ``doc_id, pos, word`` (pos is 0-based)."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.posexplode(lower_words(text_col)).alias("pos", "word")
                       ).select("doc_id", F.col("pos").cast("int"), "word")


def word_count(docs: DataFrame, text_col: str) -> DataFrame:
    """Case-insensitive word frequencies (partial counts per task, then a final sum)."""
    return (docs.select(F.explode(lower_words(text_col)).alias("word"))
                .groupBy("word").agg(F.count(F.lit(1)).alias("frequency")))


def word_count_sql(spark: SparkSession, docs: DataFrame, text_col: str) -> DataFrame:
    """Case-kept word frequencies through a registered temporary view and SQL."""
    view = f"words_{uuid.uuid4().hex}"
    (docs.select(F.explode(cased_words(text_col)).alias("word"),
                 F.lit(1).cast("long").alias("frequency"))
         .createOrReplaceTempView(view))
    return spark.sql(f"SELECT word, SUM(frequency) AS frequency FROM {view} GROUP BY word")


def top_words(counts: DataFrame, n: int, word_col: str = "word",
              count_col: str = "frequency") -> DataFrame:
    """The ``n`` most frequent words (a bounded top-k: each task keeps ``n`` rows)."""
    return counts.orderBy(F.col(count_col).desc(), F.col(word_col)).limit(n)
