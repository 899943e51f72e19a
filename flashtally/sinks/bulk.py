"""Files for the bulk load of a wide-column store.

A store takes over finished files much faster than single puts. They have to hold
whole rows, in the store's order: row key, family and qualifier by their bytes, and
the newest version first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashtally.session import scratch_dir

FILE_CELLS = 2000


def in_storage_order(cells: DataFrame) -> DataFrame:
    """Add ``position``: each cell's place in storage order over the whole table, from 0 without gaps.

    Tasks sort ranges of cells, so that even one very large row is spread over
    several. The sorted ranges are stored; a cell's position is its place in its
    range after the cells of all earlier ranges.
    """
    spark = cells.sparkSession
    order = ["row_key", "family", "qualifier", F.desc("version")]
    path = scratch_dir(spark, "sorted_cells")
    (cells.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_id", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_id", 33))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("_range", F.coalesce(earlier, F.lit(0)).alias("_before"))
    within = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(before, "_range").withColumn("position", F.col("_before") + within).drop("_id", "_range", "_before")


def with_files(placed: DataFrame, file_cells: int = FILE_CELLS) -> DataFrame:
    """Add ``file``: cells of a row share one, and files follow each other in storage order."""
    first = placed.groupBy("row_key").agg(F.min("position").alias("_first"))
    return placed.join(first, "row_key").withColumn("file", F.floor(F.col("_first") / file_cells)).drop("_first")


def write_files(cells: DataFrame, folder: str) -> None:
    """One Parquet file per number in ``file``, its cells in storage order."""
    (cells.repartition("file").sortWithinPartitions("file", "position")
     .write.partitionBy("file").parquet(folder))
