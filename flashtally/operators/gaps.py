"""Idle gaps between the successive times of a key.

Two times in one slot that is as long as the allowed idle time can't lie further
apart than that, so only the first and last time of each slot matter. They are
aggregated before anything is ordered: the rows that a key brings to a window are
bounded by the time span divided by the idle time, however busy the key is.

Times and idle time are whole numbers in the same unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashtally.sinks.folder import delivered


def slot_of(time: Column | str, idle: int) -> Column:
    """The slot that a time lies in."""
    time = F.col(time) if isinstance(time, str) else time
    return ((time - F.pmod(time, F.lit(idle))) / F.lit(idle)).cast("long")


def silences(df: DataFrame, key: str, time_col: str, idle: int) -> DataFrame:
    """Pairs of successive times of a key more than ``idle`` apart: ``key, last, next``.

    A key whose last time is more than ``idle`` before the latest time of all keys
    has one more row, with a null ``next``. ``silent`` is the length of the silence.
    The slots are written once, since the latest time has to be known before the rest.
    """
    slots = delivered(df.groupBy(key, slot_of(time_col, idle).alias("_slot"))
                      .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("last")), "slots")
    end = slots.agg(F.max("last")).scalar()
    following = F.lead("_first").over(Window.partitionBy(key).orderBy("_slot"))
    return (slots.withColumn("next", following)
            .withColumn("silent", F.coalesce("next", end) - F.col("last"))
            .where(F.col("silent") > idle).select(key, "last", "next", "silent"))


def _started(slots: DataFrame, key: str, idle: int) -> DataFrame:
    """When the session that each slot belongs to began: ``key, _slot, first``."""
    in_order = Window.partitionBy(key).orderBy("_slot")
    slots = slots.withColumn("_before", F.lag("_last").over(in_order))
    opens = F.when(F.col("_before").isNull() | (F.col("_first") - F.col("_before") > idle), F.col("_first"))
    return slots.withColumn("first", F.max(opens).over(in_order)).select(key, "_slot", "first")


def in_sessions(df: DataFrame, key: str, time_col: str, idle: int) -> DataFrame:
    """Add ``first``, the time at which the session of each row began; sessions are those of :func:`sessions`."""
    df = df.withColumn("_slot", slot_of(time_col, idle))
    slots = df.groupBy(key, "_slot").agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
    return df.join(_started(slots, key, idle), [key, "_slot"]).drop("_slot")


def sessions(df: DataFrame, key: str, time_col: str, idle: int, distinct: Sequence[str] = ()) -> DataFrame:
    """Group each key's rows into sessions that end when the key is idle for more than ``idle``.

    Returns ``key, first, last, rows`` and, for each column of ``distinct``, the
    number of its distinct non-null values in the session.
    """
    parts = (df.groupBy(key, slot_of(time_col, idle).alias("_slot"), *distinct)
             .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("last"), F.count(F.lit(1)).alias("rows")))
    slots = parts.groupBy(key, "_slot").agg(F.min("_first").alias("_first"), F.max("last").alias("_last"))
    started = _started(slots, key, idle)
    return (parts.join(started, [key, "_slot"]).groupBy(key, "first")
            .agg(F.max("last").alias("last"), F.sum("rows").alias("rows"),
                 *[F.count_distinct(c).alias(c) for c in distinct]))
