"""Ranking items by how strongly they lead on to other items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashtally.sinks.folder import delivered

#: The share of a score that is passed on, and the relative change at which scores count as settled.
PASSED_ON, SETTLED = 0.85, 1e-5


def steps(views: DataFrame, who: str, time_col: str, item: str) -> DataFrame:
    """How many users went from one item to another: ``item, onto, users``.

    A step leads from what a user viewed at one time to what they viewed at their
    next later time. A user's distinct times are put in order, not their views.
    """
    seen = views.select(F.col(who).alias("_who"), F.col(time_col).alias("_at"), F.col(item).alias("item")).distinct()
    later = seen.select("_who", "_at").distinct().withColumn(
        "_next", F.lead("_at").over(Window.partitionBy("_who").orderBy("_at"))).where("_next IS NOT NULL")
    onto = seen.select("_who", F.col("_at").alias("_next"), F.col("item").alias("onto"))
    return (seen.join(later, ["_who", "_at"]).join(onto, ["_who", "_next"]).where("item != onto")
            .select("_who", "item", "onto").distinct().groupBy("item", "onto").agg(F.count(F.lit(1)).alias("users")))


def influence(items: DataFrame, links: DataFrame, passed_on: float = PASSED_ON, settled: float = SETTLED) -> DataFrame:
    """Score each item by the scores of those it leads on to: ``item, leads_to, score``; scores sum to 1.

    An item passes its score back to those that led to it, in proportion to their
    ``users``; the score of an item that nothing led to is shared by all. Rounds go on
    until no score changes by more than ``settled`` of itself. Each round reads one row
    per link and writes one per item.
    """
    items, links = delivered(items.select("item").distinct(), "items"), delivered(links, "item_links")
    into = links.groupBy("onto").agg(F.sum("users").alias("_all"))
    shares = delivered(links.join(into, "onto").select("item", "onto", (F.col("users") / F.col("_all")).alias("_share")),
                       "link_shares")
    first = delivered(items.join(into.select(F.col("onto").alias("item"), F.lit(True).alias("_led_to")), "item", "left"),
                      "led_to")
    n, change = first.count(), 1.0
    scores = first.withColumn("score", F.lit(1.0 / max(n, 1)))
    while n and change > settled:
        loose = scores.where("_led_to IS NULL").agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        given = (shares.join(scores.select(F.col("item").alias("onto"), "score"), "onto")
                 .groupBy("item").agg(F.sum(F.col("_share") * F.col("score")).alias("_given")))
        base = (1 - passed_on) / n + passed_on * loose / n
        new = F.lit(base) + passed_on * F.coalesce("_given", F.lit(0.0))
        scores = delivered(scores.withColumnRenamed("score", "_old").join(given, "item", "left")
                           .select("item", "_led_to", new.alias("score"), "_old"), "scores")
        change = scores.agg(F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score"))).first()[0]
        scores = scores.drop("_old")
    leads = links.groupBy("item").agg(F.count(F.lit(1)).alias("leads_to"))
    return scores.join(leads, "item", "left").select(
        "item", F.coalesce("leads_to", F.lit(0)).cast("long").alias("leads_to"), "score")
