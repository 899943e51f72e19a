"""Live alerts for titles whose hits suddenly multiply.

Hits are counted per title and 10-minute window. A title rises in a window if it
has enough hits there and several times as many as in the window before. Late hits
still count: they can raise a title afterwards, or take its alert back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.session import scratch_dir
from flashtally.sources.topics import RECORD_ID, item_of, read_envelope_files
from flashtally.streaming.state import FAN, BatchTable
from flashtally.tables import table_path

WINDOW_S = 600
LEAST_HITS, TIMES = 10, 3
COUNTS = "number long, item string, hits long, day long"


def summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("number", "item", "day").agg(F.sum("hits").alias("hits")).select("number", "item", "hits", "day")


class RisingTitles:
    """Counts per title and window, kept up to date batch by batch, and the alerts that follow from them.

    ``alert`` is given the alerts of the windows that a batch touched, as ``window_start,
    item, hits, previous``; a batch that is run again sends them again.
    """

    def __init__(self, state_dir: str, alert: Callable[[DataFrame], None] | None = None, window_s: int = WINDOW_S,
                 least: int = LEAST_HITS, times: int = TIMES, fan: int = FAN):
        self.counts = BatchTable(f"{state_dir}/counts", COUNTS, summed, ["day"], fan)
        self.alert, self.window_s, self.least, self.times = alert, window_s, least, times

    def process(self, batch: DataFrame, batch_id: int) -> None:
        number = F.floor(F.unix_micros("timestamp") / F.lit(self.window_s * 1_000_000))
        day = F.floor(F.col("number") * self.window_s / F.lit(86_400))
        counts = (batch.where("value IS NOT NULL").select(number.alias("number"), item_of("value").alias("item"))
                  .groupBy("number", "item").agg(F.count(F.lit(1)).alias("hits")).withColumn("day", day).persist())
        self.counts.write(counts, batch_id)
        if self.alert is not None:
            # A window is judged by its own hits and those of the one before, so a count touches two windows.
            touched = counts.select("item", F.explode(F.array("number", F.col("number") + 1)).alias("number")).distinct()
            near = F.explode(F.array(F.col("day") - 1, "day", F.col("day") + 1))
            days = sorted(r[0] for r in counts.select("day").distinct().select(near).distinct().collect())
            if days:
                known = self.counts.read_parts(batch.sparkSession, batch_id + 1, days)
                self.alert(self._rising(known.join(touched.union(touched.select("item", F.col("number") - 1)).distinct(),
                                                   ["item", "number"], "left_semi"), touched))
        counts.unpersist()

    def _rising(self, counts: DataFrame, among: DataFrame | None = None) -> DataFrame:
        """Each count is told twice: as the hits of its own window and as the previous ones of the next."""
        told = counts.select("item", F.explode(F.array(
            F.struct("number", "hits", F.lit(0).cast("long").alias("previous")),
            F.struct((F.col("number") + 1).alias("number"), F.lit(0).cast("long").alias("hits"),
                     F.col("hits").alias("previous")))).alias("_t")).select("item", "_t.*")
        both = told.groupBy("number", "item").agg(F.sum("hits").alias("hits"), F.sum("previous").alias("previous"))
        if among is not None:
            both = both.join(among, ["item", "number"], "left_semi")
        return both.where((F.col("hits") >= self.least) & (F.col("hits") >= self.times * F.col("previous"))).select(
            F.timestamp_seconds(F.col("number") * self.window_s).alias("window_start"), "item", "hits", "previous")

    def start(self, hits: DataFrame, checkpoint: str, **trigger):
        """Start the streaming query; by default it works through what is there and stops."""
        once = hits.select("value", *RECORD_ID, "timestamp").dropDuplicates(RECORD_ID)
        return (once.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"availableNow": True})).start())

    def rising(self, spark: SparkSession) -> DataFrame:
        """All alerts as they stand: ``window_start, item, hits, previous``."""
        return self._rising(self.counts.read(spark, self.counts.batches(spark)))


def rising_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that had at least 10 hits in a 10-minute window and 3 times as many as in the one before."""
    out = scratch_dir(spark, "rising_titles")
    job = RisingTitles(f"{out}/state")
    job.start(read_envelope_files(spark, table_path(tables_dir, "hit_log"), stream=True), f"{out}/checkpoint").awaitTermination()
    return job.rising(spark)
