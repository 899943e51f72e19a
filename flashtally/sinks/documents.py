"""Appending documents to a document store, or to JSON-lines files.

Appends keep duplicates: every row becomes one document. A retried task may
append its rows again, as with any append-only sink.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def append_to_collection(docs: DataFrame, uri: str, database: str, collection: str,
                         extra: Mapping[str, str] | None = None) -> None:
    """Append rows as documents through the MongoDB Spark connector."""
    (docs.write.format("mongodb").mode("append")
         .option("connection.uri", uri).option("database", database)
         .option("collection", collection).options(**(extra or {})).save())


def append_json_lines(docs: DataFrame, path: str) -> None:
    """Append rows as JSON-lines files (null fields left out)."""
    docs.write.mode("append").json(path)
