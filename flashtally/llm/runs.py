"""Work on groups of rows inside Spark tasks, without one task per group.

Rows are dealt out by their group's key and sorted by it, so that a task sees
each group as a run of neighbouring rows. Groups too large for one task are cut
into blocks first, and every pair of blocks becomes a group of its own: each
pair of rows still meets exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, n_rows: Column, row_key: Column, block_rows: int) -> DataFrame:
    """Add ``lo``, ``hi`` and ``side``: the pairs of blocks in which a row meets others.

    ``n_rows`` is the size of the row's group. Within ``lo = hi`` all rows meet;
    otherwise only rows of different ``side`` do.
    """
    blocks = F.ceil(n_rows / F.lit(block_rows)).cast("int")
    return (rows.withColumn("side", F.pmod(F.xxhash64(row_key, F.lit(7)), blocks).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("lo", F.least("side", "_other")).withColumn("hi", F.greatest("side", "_other"))
            .drop("_other"))


def dealt(rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """Rows of the same ``keys`` next to each other in one partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys, *order)


def run_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Where runs of equal ``keys`` begin; the last entry is the number of rows."""
    new = np.zeros(max(len(table) - 1, 0), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        new |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(new) + 1, [len(table)]]).astype(np.int64)


def whole_runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that end where a run ends, each with its run starts."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        starts = run_starts(table, keys)
        joins = bool(held) and all(held[-1].column(k)[-1] == table.column(k)[0] for k in keys)
        if joins and len(starts) == 2:
            held.append(table)
            continue
        cut = int(starts[-2])
        ready = pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
        if len(ready):
            yield ready, run_starts(ready, keys)
        held = [table.slice(cut)]
    if held:
        ready = pa.concat_tables(held).combine_chunks()
        yield ready, run_starts(ready, keys)


def row_pairs(starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows within each run, as arrays of first and second rows."""
    ends = np.repeat(starts[1:], np.diff(starts))
    first, apart = np.arange(len(ends)), 0
    while len(first):
        apart += 1
        first = first[first + apart < ends[first]]
        if len(first):
            yield first, first + apart


def joined_rows(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that the links ``a - b`` connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
