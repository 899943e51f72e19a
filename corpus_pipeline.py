"""Turns a raw document table into training tokens.

Toxic documents go, one document of each near-duplicate group stays, sources are
mixed to their target weights and the rest is encoded. Every stage takes
``(spark, docs, tables_dir)`` and returns a table, which is written and read back
before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flashtally.llm import stages
from flashtally.llm.storage import stored
from flashtally.tables import read_table

STAGES = [
    ("drop_toxic", stages.drop_toxic),
    ("drop_near_duplicates", stages.drop_near_duplicates),
    ("mix_sources", stages.mix_sources),
    ("encode_tokens", stages.encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
