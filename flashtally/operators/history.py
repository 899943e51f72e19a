"""States that change over time, and what held at a given moment."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(events: DataFrame, key: str, time_col: str, seq_col: str, state: Sequence[str]) -> DataFrame:
    """The periods in which ``state`` of a key stays the same: ``key, valid_from, valid_to, *state``.

    A key's state at a moment is its event with the greatest ``seq_col`` among those
    up to that moment; events that never are the state leave no trace. ``valid_to``
    is null for the last period. One task sorts the events of a key and spills what
    it can't hold.
    """
    newest = events.groupBy(key, time_col).agg(F.max_by(F.struct(*state), seq_col).alias("_s"), F.max(seq_col).alias("_seq"))
    by_time = Window.partitionBy(key).orderBy(time_col)
    passed = F.max("_seq").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    held = newest.withColumn("_passed", passed).where(F.col("_passed").isNull() | (F.col("_seq") > F.col("_passed")))
    changed = (held.withColumn("_first", F.row_number().over(by_time) == 1).withColumn("_before", F.lag("_s").over(by_time))
               .where(F.col("_first") | ~F.col("_before").eqNullSafe(F.col("_s"))))
    return changed.select(key, F.col(time_col).alias("valid_from"), F.lead(time_col).over(by_time).alias("valid_to"), "_s.*")


def _sweep(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Walk each group's openings and closings in order of time and tell what is open after each moment."""
    group = since = None
    members, offered, ranked, count = {}, {}, [], 0

    def told(until) -> list:
        while ranked and offered.get(ranked[0][1]) != ranked[0][0]:
            heapq.heappop(ranked)
        value, who = ranked[0] if ranked else (None, None)
        return [(group, since, until, len(members), count, value, who)] if members and until != since else []

    for batch in batches:
        out = []
        for of, at, opens, who, counts, value in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if of != group:
                out += told(None)
                group, since = of, at
                members, offered, ranked, count = {}, {}, [], 0
            elif at != since:
                out += told(at)
                since = at
            if opens:
                members[who] = counts
                count += counts
                if counts and value is not None:
                    offered[who] = value
                    heapq.heappush(ranked, (value, who))
            else:
                count -= members.pop(who)
                offered.pop(who, None)
        yield _rows(out, names)
    yield _rows(told(None), names)


def _rows(rows: list, names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), *[pa.int64()] * 6]
    columns = zip(*rows, strict=True) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def open_periods(spans: DataFrame) -> DataFrame:
    """How many members of each group are open at any time, and the lowest value among those that count.

    ``spans`` has ``group`` (text), ``member`` (a number, in one span at a time), ``since,
    until`` (whole numbers; null: never ends), ``counts`` and ``value`` (may be null).
    Returns ``group, since, until, members, counted, lowest, lowest_member`` for each
    stretch of time with members. A task holds the members that are open at once.
    """
    edges = spans.select("group", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(True).alias("opens")),
        F.struct(F.col("until").alias("at"), F.lit(False).alias("opens")))).alias("_e"), "member", "counts", "value")
    edges = edges.where("_e.at IS NOT NULL").select("group", "_e.at", "_e.opens", "member", "counts", "value")
    names = ["group", "since", "until", "members", "counted", "lowest", "lowest_member"]
    schema = "group string, since long, until long, members long, counted long, lowest long, lowest_member long"
    # What ends at a moment closes before anything opens.
    return (edges.repartition("group").sortWithinPartitions("group", "at", "opens")
            .mapInArrow(lambda batches: _sweep(batches, names), schema))


def as_of(rows: DataFrame, stretches: DataFrame, key: str, time_col: str, slot: int, span: tuple[int, int]) -> DataFrame:
    """Add to each row the columns of the stretch of its ``key`` that holds its time; null where there is none.

    ``stretches`` has ``key, since, until``, which don't overlap. They are cut at
    multiples of ``slot``, and rows meet them by key and slot: a row is compared
    with the few stretches of its own slot, and no row has to be sorted by time. A
    key with very many rows is split by adaptive execution like any skewed join.
    ``span`` are the first and last time of ``rows``, beyond which nothing is cut.
    """
    place = lambda column: F.floor(column / F.lit(slot))
    first, last = (time // slot for time in span)
    begin = F.greatest(place(F.col("since")), F.lit(first))
    end = F.least(F.coalesce(place(F.col("until") - 1), F.lit(last)), F.lit(last))
    cut = (stretches.withColumn("_from", begin).withColumn("_to", end).where("_from <= _to")
           .withColumn("_slot", F.explode(F.sequence("_from", "_to"))).drop("_from", "_to")
           .withColumnRenamed(key, "_key"))
    timed = rows.withColumn("_at", place(F.col(time_col)))
    inside = (F.col(time_col) >= F.col("since")) & (F.col("until").isNull() | (F.col(time_col) < F.col("until")))
    return (timed.join(cut, (F.col(key) == F.col("_key")) & (F.col("_at") == F.col("_slot")) & inside, "left")
            .drop("_key", "_slot", "_at"))
