"""Users' latest known place and media, streamed into a wide-column table.

Every line of the activity log puts one cell per text column that it fills, with
its play time as version. A micro-batch writes its cells under its batch id, so a
batch that is run again replaces itself, and the table keeps the versions; its
current view is the newest version of each cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashtally.functions.times import epoch_millis
from flashtally.operators import activity as act
from flashtally.session import scratch_dir
from flashtally.sinks.cells import cells_from_fields
from flashtally.sources.cells import CELL_ID, newest_cells
from flashtally.tables import read_table, stream_path, table_path

FAMILY = "cf1"


def activity_cells(lines: DataFrame, family: str = FAMILY) -> tuple[DataFrame, DataFrame]:
    """The newest cells that these lines put, and the lines that can't be used.

    A usable line has all fields, a user and a valid play time. Empty columns put
    no cell, so an older value stays.
    """
    usable = F.coalesce((F.size("_f") == act.FIELD_COUNT) & (act.f(act.USER) != "") & act.play_time().isNotNull(),
                        F.lit(False))
    checked = act.with_fields(lines).withColumn("_usable", usable)
    rows, _ = act.typed(checked.where("_usable").select("line"))
    names = [c.name for c in rows.schema if isinstance(c.dataType, T.StringType) and c.name != "user_id"]
    cells = cells_from_fields(rows, F.col("user_id"), family, [(c, F.col(c)) for c in names],
                              version=epoch_millis("play_time"))
    return newest_cells(cells.where("value IS NOT NULL")), checked.where("NOT _usable").select("line")


def start_activity_cells(lines: DataFrame, out: str):
    """Stream lines into the cell table ``out/cells``; unusable ones go to ``out/rejects``."""
    def put(batch: DataFrame, batch_id: int) -> None:
        cells, rejects = activity_cells(batch)
        cells.write.mode("overwrite").parquet(f"{out}/cells/batch={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects/batch={batch_id}")

    return (lines.writeStream.foreachBatch(put).option("checkpointLocation", f"{out}/checkpoint")
            .trigger(availableNow=True).start())


def current_cells(spark: SparkSession, out: str) -> DataFrame:
    """The cell table's current view."""
    return newest_cells(spark.read.parquet(f"{out}/cells")).select(*CELL_ID, "value", "version")


def activity_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole activity log into a new cell table and return its current view."""
    out = scratch_dir(spark, "activity_cells")
    schema = read_table(spark, tables_dir, "activity_lines").select("line").schema
    lines = spark.readStream.schema(schema).parquet(stream_path(table_path(tables_dir, "activity_lines")))
    start_activity_cells(lines, out).awaitTermination()
    return current_cells(spark, out)
