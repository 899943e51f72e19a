"""Relaying monitoring points from one topic to another, decoded and re-encoded.

The stream drops repeated records. Each micro-batch decodes the JSON payloads,
sets undecodable records aside with their envelope, and re-encodes each point
as a JSON object (``name``, ``timestamp``, ``fields``, ``tags``) without null
members or null map entries. The records are handed to a publisher (Spark's
Kafka sink in production) together with their source partition and offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashtally.operators import records
from flashtally.sinks.topics import publish
from flashtally.sources.topics import RECORD_ID, kafka_options, read_kafka

OUT_COLUMNS = ["source_partition", "source_offset", "out_topic", "value"]
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def encode_metric() -> Column:
    """The point as JSON text; null members and null map entries are left out."""
    fields = F.map_filter("fields", lambda k, v: ~F.is_variant_null(v) & v.isNotNull())
    tags = F.map_filter("tags", lambda k, v: v.isNotNull())
    return F.to_json(F.struct(F.col("name"), F.col("timestamp"), fields.alias("fields"),
                              tags.alias("tags")), {"ignoreNullFields": "true"})


class MetricRelay:
    def __init__(self, out_topic: str,
                 publish: Callable[[DataFrame, int], None],
                 reject: Callable[[DataFrame, int], None] | None = None):
        self.out_topic = out_topic
        self.publish = publish
        self.reject = reject

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Rejects and points both read the batch.
        batch = batch.persist()
        parsed = records.parse_payloads(batch)
        if self.reject is not None:
            self.reject(records.rejects(parsed, ENVELOPE), batch_id)
        points = records.decode_metrics(parsed, [F.col("partition").alias("source_partition"),
                                                 F.col("offset").alias("source_offset")])
        out = points.select("source_partition", "source_offset",
                            F.lit(self.out_topic).alias("out_topic"),
                            encode_metric().alias("value"))
        self.publish(out, batch_id)
        batch.unpersist()

    def start(self, metric_stream: DataFrame, checkpoint: str, available_now: bool = True):
        once = metric_stream.select(*ENVELOPE).dropDuplicates(RECORD_ID)
        writer = (once.writeStream.foreachBatch(self.process)
                      .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()


def parquet_publisher(folder: str) -> Callable[[DataFrame, int], None]:
    """Publish each batch's records into ``folder/batch=<id>`` (replays overwrite)."""
    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return publish


def kafka_publisher(bootstrap_servers: str) -> Callable[[DataFrame, int], None]:
    """Publish each batch's records to their topic through Spark's Kafka sink."""
    def send(df: DataFrame, batch_id: int) -> None:
        publish(df.select(F.col("out_topic").alias("topic"), F.lit(None).cast("binary").alias("key"),
                          F.encode("value", "UTF-8").alias("value")), bootstrap_servers)
    return send


def read_metric_topic(spark, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "latest") -> DataFrame:
    """A live stream of decoded points from a Kafka topic.

    ``starting_offsets`` applies only on the first start; afterwards the query's
    checkpoint holds the position, so a restart resumes where it stopped.
    """
    envelopes = read_kafka(spark, kafka_options(bootstrap_servers, topic=topic,
                                                starting_offsets=starting_offsets))
    return records.decode_metrics(records.parse_payloads(envelopes),
                                  ["topic", "partition", "offset",
                                   F.col("timestamp").alias("arrival")])
