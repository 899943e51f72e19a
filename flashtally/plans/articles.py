"""Jobs over the article document export (``article_docs``).

A row is a document when its text parses as a JSON object; documents are
named by ``_id`` and an export repeat of an ``_id`` counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import json as J
from flashtally.operators import text as words
from flashtally.operators.search import best_texts
from flashtally.session import scratch_dir
from flashtally.sinks.cells import cells_from_pairs
from flashtally.sinks.documents import append_json_lines
from flashtally.sinks.folder import delivered
from flashtally.sources.documents import one_per_id, parse_documents
from flashtally.tables import read_table

WEB_SOURCE = "web"
YEAR = 2016
TOP_WORDS = 100
SHOWN_ARTICLES = 3
WORD_FAMILY, WORD_QUALIFIER = "info_sink", "bar_sink"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed documents, one per ``_id``: ``doc_id, doc, v``."""
    return one_per_id(parse_documents(read_table(spark, tables_dir, "article_docs")))


def bodies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, body``; only these reach the shuffle that drops repeated documents."""
    parsed = parse_documents(read_table(spark, tables_dir, "article_docs"))
    return one_per_id(parsed.select("doc_id", J.string_member("v", "$.body").alias("body")))


def word_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept word frequencies, aggregated in SQL over a registered word table."""
    return words.word_count_sql(spark, bodies(spark, tables_dir), "body")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-insensitive word frequencies of article bodies."""
    return words.word_count(bodies(spark, tables_dir), "body")


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per lower-cased word occurrence with its position in the body."""
    return words.tokenize(bodies(spark, tables_dir), "doc_id", "body")


def word_count_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as wide-column cells: one cell per word under info_sink:bar_sink."""
    return delivered(cells_from_pairs(word_count(spark, tables_dir), "word", "frequency",
                                      WORD_FAMILY, WORD_QUALIFIER), "word_cells")


def top_words_approx(spark: SparkSession, tables_dir: str, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` most frequent words with their frequencies.

    Frequencies come from the exact distributed count (map-side partial
    counts), so every estimate is exact; the top-k keeps ``n`` rows per task.
    """
    top = words.top_words(word_count(spark, tables_dir), n)
    return top.select("word", F.col("frequency").cast("double").alias("estimate"))


def source_year_test(v: str = "v", source: str = WEB_SOURCE, year: int = YEAR):
    """Source is exactly the given string and year is a string starting with the year."""
    return (F.coalesce(J.string_member(v, "$.source") == source, F.lit(False))
            & F.coalesce(J.string_member(v, "$.year").startswith(str(year)), F.lit(False)))


def source_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of source 'web' whose year text starts with 2016."""
    parsed = parse_documents(read_table(spark, tables_dir, "article_docs"))
    return one_per_id(parsed.where(source_year_test()).select("doc_id", "doc"))


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of documents of source 'web' whose year text starts with 2016."""
    return (source_year_filter(spark, tables_dir)
            .agg(F.count(F.lit(1)).alias("n")))


def document_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document rendered as JSON text with all its members, nulls included."""
    return documents(spark, tables_dir).select("doc_id", J.render("v").alias("json"))


def access_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One access document (IP, Time) per parsed row, repeats kept."""
    docs = parse_documents(read_table(spark, tables_dir, "article_docs"))
    return docs.select(J.string_member("v", "$.ip").alias("IP"),
                       J.string_member("v", "$.time").alias("Time"))


def document_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the access documents to a JSON-lines collection and return its content.

    A live deployment appends to a document store instead
    (``sinks.documents.append_to_collection``).
    """
    target = f"{scratch_dir(spark, 'access_documents')}/collection"
    append_json_lines(access_documents(spark, tables_dir), target)
    return spark.read.schema("IP string, Time string").json(target)


def document_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed article table, one row per document."""
    docs = documents(spark, tables_dir)
    year_type = J.member_type("v", "$.year")
    year_text = (F.when(year_type == "STRING", F.try_variant_get("v", "$.year", "string"))
                  .when(year_type.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                        F.try_variant_get("v", "$.year", "bigint").cast("string")))
    time_text = J.string_member("v", "$.time")
    return docs.select(
        "doc_id",
        J.string_member("v", "$.source").alias("source"),
        year_text.alias("year_text"),
        J.string_member("v", "$.title").alias("title"),
        J.string_member("v", "$.body").alias("body"),
        J.integer_member("v", "$.views", digit_strings=False).alias("views"),
        J.string_member("v", "$.ip").alias("ip"),
        F.try_to_timestamp(time_text, F.lit("yyyy-MM-dd HH:mm:ss")).alias("time"),
        J.string_list_member("v", "$.tags").alias("tags"),
    )


def article_search(spark: SparkSession, tables_dir: str, n: int = SHOWN_ARTICLES) -> DataFrame:
    """The 3 most relevant articles for the page of each book title."""
    parsed = parse_documents(read_table(spark, tables_dir, "article_docs"))
    text = F.concat_ws(" ", J.string_member("v", "$.title"), J.string_member("v", "$.body"))
    # Written once: the texts are read for their lengths, their words and their scores.
    texts = delivered(one_per_id(parsed.select("doc_id", text.alias("text"))), "article_texts")
    titles = read_table(spark, tables_dir, "book_tally").select(F.col("name").alias("query"))
    return best_texts(texts, titles, n).withColumnRenamed("query", "title")
