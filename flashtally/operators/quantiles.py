"""Exact quantiles of large groups without sorting a whole group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Relative rank error of the summaries that narrow a group down.
ACCURACY = 1000


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, wanted: Mapping[str, float],
                    accuracy: int = ACCURACY) -> DataFrame:
    """For each group the smallest value that at least a share ``wanted`` of its values don't exceed.

    Returns ``keys`` and one column per entry of ``wanted``. A bounded summary of each
    group first brackets the quantile; the values below the bracket are counted, and
    only those inside it, about 4 in ``accuracy``, are put in order. Null keys are a
    group, null values don't count.
    """
    rows = rows.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("_key"), F.col(value).alias("_value"))
    edges = [min(max(share + step / accuracy, 0.0), 1.0) for share in wanted.values() for step in (-2, 2)]
    summary = rows.groupBy("_key").agg(F.count(F.lit(1)).alias("_all"),
                                       F.percentile_approx("_value", edges, accuracy).alias("_edges"))
    near = rows.join(summary, "_key")
    result = None
    for k, (name, share) in enumerate(wanted.items()):
        low, high = F.col("_edges")[2 * k], F.col("_edges")[2 * k + 1]
        counted = near.where(F.col("_value") <= high).groupBy(
            "_key", F.when(F.col("_value") >= low, F.col("_value")).alias("_value")).agg(
            F.count(F.lit(1)).alias("_n"), F.max("_all").alias("_all"))
        upto = F.sum("_n").over(Window.partitionBy("_key").orderBy(F.asc_nulls_first("_value")))
        found = (counted.withColumn("_upto", upto).where(F.col("_value").isNotNull() & (F.col("_upto") >= F.col("_all") * share))
                 .groupBy("_key").agg(F.min("_value").alias(name)))
        result = found if result is None else result.join(found, "_key")
    return result.select("_key.*", *wanted)
