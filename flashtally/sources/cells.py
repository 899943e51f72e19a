"""Wide-column tables exported one cell per row.

Cell table: ``row_key STRING, family STRING, qualifier STRING, value STRING,
version BIGINT``. A scan returns the newest version of each cell. Row keys
compare as UTF-8 bytes (Spark's string order), so a key range ``[start, stop)``
behaves as it does in the store: ``"10010"`` lies between ``"1001"`` and
``"1003"``. Filters on family, qualifier and key range reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_ID = ["row_key", "family", "qualifier"]


def newest_cells(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The newest version of each cell: ``*keys, value, version``.

    Among equal versions the greatest value in byte order stays. The maximum is
    taken partially before the shuffle.
    """
    keys = keys or CELL_ID
    return (cells.groupBy(*keys)
                 .agg(F.max(F.struct("version", "value")).alias("_cell"))
                 .select(*keys, "_cell.value", "_cell.version"))


def column_scan(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """Row key and newest value of one column; rows without it give nothing."""
    one = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return newest_cells(one.select("row_key", "value", "version"), ["row_key"])


def range_scan(cells: DataFrame, family: str, start: str, stop: str) -> DataFrame:
    """Newest cells of one family over row keys ``[start, stop)`` in byte order."""
    part = cells.where((F.col("family") == family) & (F.col("row_key") >= start)
                       & (F.col("row_key") < stop))
    return newest_cells(part.select("row_key", "qualifier", "value", "version"),
                        ["row_key", "qualifier"])


def rows_as_lines(cells: DataFrame, sep: str = ",") -> DataFrame:
    """Each row's cell values joined in ascending qualifier order: ``row_key, line``.

    A row has a handful of columns, so gathering them per row key is bounded.
    """
    entries = F.sort_array(F.collect_list(F.struct("qualifier", "value")))
    return (cells.groupBy("row_key")
                 .agg(entries.alias("_e"))
                 .select("row_key", F.array_join(F.transform("_e", lambda e: e["value"]), sep)
                         .alias("line")))
