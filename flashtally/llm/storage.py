"""Intermediate tables in the folder that the cluster shares.

A written table cuts the lineage like a checkpoint does, survives the loss of
executors, and gives adaptive execution the measured size of what it joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from flashtally.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
