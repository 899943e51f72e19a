"""Sequences of items that many visits have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.sinks.folder import delivered


def common_paths(views: DataFrame, visit: str, time_col: str, item: str, least: int, longest: int) -> DataFrame:
    """Paths of 2 to ``longest`` items that at least ``least`` visits contain: ``path, visits``.

    A visit contains a path if it has the items in that order at strictly
    increasing times, with or without others between. Paths grow by one item at a
    time, and only common ones grow. For each visit and path the earliest time at
    which the path is complete tells all later items that can follow.

    A common path is in ``least`` visits, so at least one of them isn't among the
    ``least - 1`` largest. Those therefore never list their own paths, which can be
    very many: they are only asked for paths that were found elsewhere.
    """
    views = views.select(F.col(visit).alias("_visit"), F.col(time_col).alias("_at"), F.col(item).alias("_item")).distinct()
    views = delivered(views, "visit_views")
    first = views.groupBy("_visit", "_item").agg(F.min("_at").alias("_end"))
    large = (first.groupBy("_visit").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "_visit")
             .limit(least - 1).select("_visit", F.lit(True).alias("_large")))
    often = first.groupBy("_item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= least).select("_item")
    views = delivered(views.join(often, "_item").join(large, "_visit", "left").fillna(False, ["_large"]), "common_views")
    found = views.groupBy("_visit", "_large", F.array("_item").alias("path")).agg(F.min("_at").alias("_end"))

    def grown(pairs: DataFrame) -> DataFrame:
        return pairs.where("_at > _end").groupBy("_visit", "_large", "path", "_item").agg(F.min("_at").alias("_end"))

    results = []
    for _ in range(longest - 1):
        listed = delivered(grown(found.where("NOT _large").join(views.drop("_large"), "_visit")), "listed_paths")
        asked = found.where("_large").join(listed.select("path", "_item").distinct(), "path")
        both = listed.union(grown(asked.join(views.drop("_large"), ["_visit", "_item"])).select(listed.columns))
        both = delivered(both.withColumn("path", F.concat("path", F.array("_item"))).drop("_item"), "longer_paths")
        common = delivered(both.groupBy("path").agg(F.count(F.lit(1)).alias("visits")).where(F.col("visits") >= least),
                           "common_paths")
        results.append(common)
        found = both.join(common.select("path"), "path")
    whole = results[0]
    for more in results[1:]:
        whole = whole.union(more)
    return whole
