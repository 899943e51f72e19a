"""Document collections: one JSON document per row of an export.

Live collections are read with a document-store data source (for MongoDB,
``format("mongodb")`` from its Spark connector, with the filter pushed into
the read); exports hold one JSON text per row. Documents are parsed to
VARIANT, so every member keeps its JSON type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import json as J


def parse_documents(export: DataFrame, text_col: str = "doc") -> DataFrame:
    """Rows whose text parses as a JSON object: ``doc_id, doc, v`` (v is VARIANT)."""
    parsed = J.with_parsed(export.select(F.col(text_col).alias("doc")), "doc", "v")
    return (parsed.where(J.is_object("v"))
                  .select(J.string_member("v", "$._id").alias("doc_id"), "doc", "v"))


def one_per_id(docs: DataFrame) -> DataFrame:
    """One document per ``_id``; repeated ids are exact copies of one document."""
    return docs.dropDuplicates(["doc_id"])


def read_collection(spark: SparkSession, uri: str, database: str, collection: str,
                    pipeline: str | None = None,
                    extra: Mapping[str, str] | None = None) -> DataFrame:
    """Read a live collection through the MongoDB Spark connector."""
    reader = (spark.read.format("mongodb")
                   .option("connection.uri", uri)
                   .option("database", database)
                   .option("collection", collection))
    if pipeline:
        reader = reader.option("aggregation.pipeline", pipeline)
    return reader.options(**(extra or {})).load()
