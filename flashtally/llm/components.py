"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm.storage import stored


def _nearest(edges: DataFrame, name: str) -> DataFrame:
    """Per node ``u`` the smallest node among itself and its neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("_v"))
    return stored(low.select("u", F.least("u", "_v").alias("m")), name)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Name each node of an edge list by the smallest node it is connected to.

    ``edges`` has two long columns; null ends, loops and repeated edges are
    ignored. Returns ``node, component`` for every node with an edge to another
    node. Each round hangs a node's larger neighbours, then its smaller ones, on
    the smallest node near it, until every component is a star around its
    smallest node. The number of rounds grows with the logarithm of the longest
    path. Both steps join a table of one row per node, so a hub with very many
    edges is split over tasks by adaptive execution.
    """
    a, b = edges.columns[:2]
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    links = stored(links, "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("v", "u"))
        large = (both.join(_nearest(both, "large"), "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        large = stored(large, "links")
        near = _nearest(large, "small")
        small = (large.join(near, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(near.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        links = stored(small, "links")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
