"""Archiving the hits stream into Parquet, partitioned by hour, each record once.

The stream drops repeated records. Every micro-batch writes the rest under
``hour=<UTC hour>/batch=<batch id>`` with dynamic partition overwrite, so a
batch replayed after a failure replaces exactly its own files. Offsets and the
ids of seen records are kept in the checkpoint, so a restart resumes without
gaps or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions.text import utf8_text
from flashtally.sources.topics import RECORD_ID

ARCHIVE_COLUMNS = ["hour", "topic", "partition", "offset", "timestamp", "behaviour", "item"]


class HitArchive:
    def __init__(self, archive_dir: str):
        self.archive_dir = archive_dir.rstrip("/")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.date_trunc("hour", "timestamp").alias("hour"), *RECORD_ID,
                            "timestamp", utf8_text("key").alias("behaviour"),
                            utf8_text("value").alias("item"), F.lit(batch_id).alias("batch"))
        # Rows of an hour are brought together so that a batch writes few files per hour.
        (rows.hint("rebalance", "hour").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("hour", "batch")
             .parquet(self.archive_dir))

    def start(self, hits_stream: DataFrame, checkpoint: str, available_now: bool = True):
        records = hits_stream.select("key", "value", *RECORD_ID, "timestamp").dropDuplicates(RECORD_ID)
        writer = (records.writeStream.foreachBatch(self.process)
                             .option("checkpointLocation", checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def content(self, spark: SparkSession) -> DataFrame:
        """The archive's rows (the batch folder level is left out)."""
        return spark.read.parquet(self.archive_dir).select(*ARCHIVE_COLUMNS)
