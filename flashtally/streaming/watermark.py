"""Event-time counts with a watermark: late points for closed windows are dropped.

The watermark trails the greatest payload time seen by a fixed delay. A
window's count is emitted once, when the watermark passes its end (append
mode), and points that arrive after that for the window are dropped by Spark.
Records repeated by an overlapping export count once. The state store holds only
windows that are still open and the ids of their records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.operators import records
from flashtally.sources.topics import RECORD_ID


def metric_event_counts(envelopes: DataFrame, delay: str = "5 seconds",
                        window: str = "1 minute") -> DataFrame:
    """A streaming count of decoded points per event-time window and name."""
    points = records.decode_metrics(records.parse_payloads(envelopes), RECORD_ID)
    timed = (points.where(F.col("timestamp").isNotNull())
                   .select("name", *RECORD_ID, F.timestamp_millis("timestamp").alias("event_time")))
    return (timed.withWatermark("event_time", delay)
                 .select(F.window("event_time", window).alias("w"), "name", *RECORD_ID)
                 .dropDuplicates(["w", *RECORD_ID])
                 .groupBy("w", "name")
                 .agg(F.count(F.lit(1)).alias("count"))
                 .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "name", "count"))


def start_counts(envelopes: DataFrame, sink_dir: str, checkpoint: str,
                 delay: str = "5 seconds", window: str = "1 minute", available_now: bool = True):
    """Write closed windows' counts to a Parquet folder as they close."""
    writer = (metric_event_counts(envelopes, delay, window).writeStream
              .format("parquet").option("path", sink_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
