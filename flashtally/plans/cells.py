"""Jobs over the wide-column cell export (``cell_store``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import text
from flashtally.session import scratch_dir
from flashtally.sinks import bulk
from flashtally.sinks.cells import cells_from_fields
from flashtally.sources import cells as C
from flashtally.tables import read_table

# The scanned column and prefix, and the scanned family and key range.
SCAN_FAMILY, SCAN_QUALIFIER, SCAN_PREFIX = "info", "bar", "ng"
RANGE_FAMILY, RANGE_START, RANGE_STOP = "cf1", "1001", "1004"
PUT_FAMILY = "cf1"


def cell_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cell_store")


def cell_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every cell."""
    return C.newest_cells(cell_table(spark, tables_dir)).select(
        "row_key", "family", "qualifier", "value", "version")


def cell_column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose newest info:bar value starts with 'ng' (case-sensitive)."""
    newest = C.column_scan(cell_table(spark, tables_dir), SCAN_FAMILY, SCAN_QUALIFIER)
    return newest.where(F.col("value").startswith(SCAN_PREFIX)).select("row_key", "value")


def cell_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest cells of family cf1 over row keys ['1001', '1004')."""
    return C.range_scan(cell_table(spark, tables_dir), RANGE_FAMILY, RANGE_START, RANGE_STOP
                        ).select("row_key", "qualifier", "value", "version")


def cells_to_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range scan rendered as one comma-joined line of values per row."""
    return C.rows_as_lines(C.range_scan(cell_table(spark, tables_dir), RANGE_FAMILY,
                                        RANGE_START, RANGE_STOP))


def lines_to_puts(lines: DataFrame, line_col: str = "line", family: str = PUT_FAMILY) -> DataFrame:
    """Turn 'key,name,age' lines into two puts each (qualifiers name and age).

    Each line is split at commas, empty fields kept and nothing trimmed; field 0
    is the row key.
    """
    parts = lines.select(text.split_fields(line_col).alias("_p"))
    return cells_from_fields(parts, text.field("_p", 0), family,
                             [("name", text.field("_p", 1)), ("age", text.field("_p", 2))])


def cell_bulk_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All cells and versions written as files for a bulk load, and read back with their file and position."""
    columns = ["row_key", "family", "qualifier", "version", "value"]
    placed = bulk.with_files(bulk.in_storage_order(cell_table(spark, tables_dir).select(*columns).distinct()))
    folder = scratch_dir(spark, "bulk_load")
    bulk.write_files(placed, folder)
    return spark.read.parquet(folder).select(F.col("file").cast("long").alias("file"), "position", *columns)
