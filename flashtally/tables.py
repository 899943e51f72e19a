"""Access to the input tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Readers select only the columns a job needs so that the scan prunes columns
and receives pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """The path under which a file stream finds a table, be it one file or a folder of part files.

    A stream takes a folder or a pattern; the braces make a pattern that matches just this name.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{{{name}}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder.

    Jobs compute hours, days and rendered times in UTC (local zones are always
    explicit arguments), so the session time zone is pinned to UTC here, the one
    place every job passes through.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(tables_dir, name))
