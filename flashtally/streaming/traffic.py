"""Monitoring points beside the shop's traffic of the same second, live.

Two streams, each with a checkpoint of its own, keep two tables: the hits of each
second and the points. Either may run ahead or be stopped; joining the tables gives
the view as of now. A stream-to-stream join would have to drop what comes later than
its watermark, or hold back points without hits until then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import json as J
from flashtally.functions.times import floor_millis
from flashtally.operators import records
from flashtally.session import scratch_dir
from flashtally.sources.topics import RECORD_ID, read_envelope_files
from flashtally.streaming.state import FAN, BatchTable
from flashtally.tables import table_path

TRAFFIC = "second_ms long, hits long"
POINTS = "topic string, partition int, offset long, name string, host string, second_ms long, value double"


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("second_ms").agg(F.sum("hits").alias("hits"))


class MetricTraffic:
    def __init__(self, state_dir: str, fan: int = FAN):
        self.traffic = BatchTable(f"{state_dir}/traffic", TRAFFIC, summed, fan=fan)
        self.points = BatchTable(f"{state_dir}/points", POINTS, lambda rows: rows, fan=fan)

    def add_hits(self, batch: DataFrame, batch_id: int) -> None:
        seconds = batch.where("value IS NOT NULL").select(F.unix_millis("timestamp").alias("_ms"))
        self.traffic.write(seconds.groupBy(floor_millis("_ms", 1000).alias("second_ms"))
                           .agg(F.count(F.lit(1)).alias("hits")), batch_id)

    def add_points(self, batch: DataFrame, batch_id: int) -> None:
        points = records.decode_metrics(records.parse_payloads(batch), RECORD_ID).where("timestamp IS NOT NULL")
        self.points.write(points.select(*RECORD_ID, "name", F.col("tags")["host"].alias("host"),
                                        floor_millis("timestamp", 1000).alias("second_ms"),
                                        J.number_member("v", "$.fields.value").alias("value")), batch_id)

    def start(self, hits: DataFrame, metrics: DataFrame, checkpoint: str, **trigger) -> list:
        """Start both streaming queries; by default they work through what is there and stop."""
        return [stream.dropDuplicates(RECORD_ID).writeStream.foreachBatch(add)
                .option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or {"availableNow": True})).start()
                for name, stream, add in (("hits", hits.select("value", "timestamp", *RECORD_ID), self.add_hits),
                                          ("metrics", metrics.select("value", *RECORD_ID), self.add_points))]

    def view(self, spark: SparkSession) -> DataFrame:
        """Every point so far with the hits of its second so far."""
        points = self.points.read(spark, self.points.batches(spark))
        traffic = self.traffic.read(spark, self.traffic.batches(spark))
        return points.join(traffic, "second_ms", "left").select(
            *RECORD_ID, "name", "host", "second_ms", "value", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))


def hits_near_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each monitoring point with the number of hits in its second, from both topics read as streams."""
    out = scratch_dir(spark, "metric_traffic")
    job = MetricTraffic(f"{out}/state")
    stream = lambda table: read_envelope_files(spark, table_path(tables_dir, table), stream=True)
    for query in job.start(stream("hit_log"), stream("metric_log"), f"{out}/checkpoint"):
        query.awaitTermination()
    return job.view(spark)
