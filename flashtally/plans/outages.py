"""Monitoring outages held against the traffic that went on meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.operators.ranges import counted_between
from flashtally.plans.hits import hit_items
from flashtally.plans.metrics import host_silences
from flashtally.sinks.folder import delivered
from flashtally.sources.topics import RECORD_ID

# Hits are summed up over slots of 10 seconds.
SLOT_MS = 10_000


def hits_during_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of a host with the number of hits while it lasted.

    A silence ends before the host is seen again, or with the last time of any host.
    """
    hits = hit_items(spark, tables_dir, *RECORD_ID).select(F.unix_millis("timestamp").alias("ms"))
    silences = host_silences(spark, tables_dir).withColumn("_from", F.col("last_seen") + 1).withColumn(
        "_to", F.coalesce("seen_again", F.col("last_seen") + F.col("silent_ms") + 1))
    # Written once: both ends of the silences are looked up and then joined back, and hits are counted by slot and by time.
    return counted_between(delivered(silences, "silences"), "_from", "_to", delivered(hits, "hit_times"), "ms", SLOT_MS,
                           "hits").drop("_from", "_to")
