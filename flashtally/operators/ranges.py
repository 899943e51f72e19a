"""Counting events between two moments without comparing them one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counted_between(ranges: DataFrame, start: str, end: str, events: DataFrame, time_col: str, slot: int,
                    out: str) -> DataFrame:
    """Add the number of ``events`` with ``start <= time < end`` to each row, as ``out``.

    Times are whole numbers. The number before a moment is that of all earlier slots
    plus that of the moment's own slot up to it, so each moment is held against the
    events of one slot only, summed up by time. Events of slots without a moment are
    just counted. The running total over slots has one row per slot.
    """
    slot_of = lambda time: F.floor(F.col(time) / slot)
    moments = ranges.select(F.explode(F.array(start, end)).alias("_moment")).where("_moment IS NOT NULL").distinct()
    moments = moments.withColumn("_slot", slot_of("_moment"))
    events = events.select(F.col(time_col).alias("_at"), slot_of(time_col).alias("_slot"))
    slots = (events.groupBy("_slot").agg(F.count(F.lit(1)).alias("_n"))
             .union(moments.select("_slot", F.lit(0).cast("long"))).groupBy("_slot").agg(F.sum("_n").alias("_n")))
    earlier = F.sum("_n").over(Window.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1))
    before = slots.select("_slot", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    own = (events.groupBy("_slot", "_at").agg(F.count(F.lit(1)).alias("_n"))
           .join(moments.select("_slot").distinct(), "_slot", "left_semi"))
    within = moments.join(own, "_slot").where("_at < _moment").groupBy("_moment").agg(F.sum("_n").alias("_within"))
    known = moments.join(before, "_slot").join(within, "_moment", "left").select(
        "_moment", (F.col("_earlier") + F.coalesce("_within", F.lit(0))).alias("_before"))
    up_to = lambda column, name: known.select(F.col("_moment").alias(column), F.col("_before").alias(name))
    return (ranges.join(up_to(start, "_low"), start, "left").join(up_to(end, "_high"), end, "left")
            .withColumn(out, F.col("_high") - F.col("_low")).select(*ranges.columns, out))
