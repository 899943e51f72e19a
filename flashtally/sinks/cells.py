"""Writing wide-column cells.

Cells are rows ``row_key, family, qualifier, value``. A store client is made
once per partition by a caller-supplied factory, and puts are sent in
fixed-size batches, with the remainder flushed at the end of each partition.
No rows pass through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value"]
DEFAULT_BATCH = 2000


def cells_from_pairs(pairs: DataFrame, key_col: str, value_col: str, family: str,
                     qualifier: str) -> DataFrame:
    """One cell per pair: the key as row key, the value as decimal text."""
    return pairs.select(F.col(key_col).cast("string").alias("row_key"),
                        F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
                        F.col(value_col).cast("string").alias("value"))


def cells_from_fields(rows: DataFrame, key: Column, family: str,
                      columns: Sequence[tuple[str, Column]], version: Column | None = None) -> DataFrame:
    """One cell per (row, column): ``columns`` pairs a qualifier with its value.

    With ``version`` the cells carry it in a column of that name.
    """
    stamp = [] if version is None else [version.alias("version")]
    entries = F.array(*[F.struct(F.lit(q).alias("q"), v.cast("string").alias("v"))
                        for q, v in columns])
    return (rows.select(key.cast("string").alias("row_key"), F.explode(entries).alias("_c"), *stamp)
                .select("row_key", F.lit(family).alias("family"),
                        F.col("_c.q").alias("qualifier"), F.col("_c.v").alias("value"),
                        *["version" for _ in stamp]))


def put_cells(cells: DataFrame, table: str, client_factory: Callable[[], object],
              batch_size: int = DEFAULT_BATCH) -> None:
    """Send cells to a wide-column store in batches, one client per partition.

    ``client_factory()`` returns an object with ``put(table, rows)`` taking a
    list of ``(row_key, family, qualifier, value)`` tuples and ``close()``.
    """
    def write_partition(rows):
        client = client_factory()
        batch = []
        try:
            for r in rows:
                batch.append((r["row_key"], r["family"], r["qualifier"], r["value"]))
                if len(batch) >= batch_size:
                    client.put(table, batch)
                    batch = []
            if batch:
                client.put(table, batch)
        finally:
            client.close()

    cells.select(*CELL_COLUMNS).foreachPartition(write_partition)
