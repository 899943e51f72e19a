"""Publishing records to topics through Spark's ``kafka`` sink.

The sink takes ``topic, key, value`` (and optional ``headers``) columns.
Spark's Kafka sink sets no record time of its own choosing, so a wanted record
time travels in a header. Delivery is at least once: a retried batch may
publish twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def topic_records(df: DataFrame, value: Column, topic: str, key: Column | None = None,
                  time: Column | None = None) -> DataFrame:
    """Rows shaped for the Kafka sink: ``topic, key, value[, headers]``.

    ``value`` and ``key`` are encoded as UTF-8 bytes; a missing key is null.
    ``time``, when given, is sent as a ``record_time_ms`` header.
    """
    cols = [F.lit(topic).alias("topic"),
            (F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")).alias("key"),
            F.encode(value, "UTF-8").alias("value")]
    if time is not None:
        header = F.struct(F.lit("record_time_ms").alias("key"),
                          F.encode(F.unix_millis(time).cast("string"), "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def publish(records: DataFrame, bootstrap_servers: str,
            extra: Mapping[str, str] | None = None) -> None:
    """Write a batch of records (from ``topic_records``) to Kafka."""
    (records.write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .options(**(extra or {}))
            .save())


def publish_stream(records: DataFrame, bootstrap_servers: str, checkpoint: str,
                   extra: Mapping[str, str] | None = None):
    """Start a streaming write of records to Kafka with a checkpoint."""
    return (records.writeStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap_servers)
                   .option("checkpointLocation", checkpoint)
                   .options(**(extra or {}))
                   .start())
