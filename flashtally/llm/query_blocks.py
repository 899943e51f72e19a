"""Query vectors against every row of a table, in blocks that fit into tasks.

Queries are dealt into groups and rows into blocks; each pair of a group and a
block is the work of one task. The task holds the group's queries and the best
rows found so far, while the block's rows stream past in strips. Vectors are
whole numbers, so that scores are exact and do not depend on the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashtally.llm.near_vectors import by_length
from flashtally.llm.runs import run_starts

#: Queries that a task holds, rows in a block, and rows compared at once.
GROUP_QUERIES, BLOCK_ROWS, STRIP_ROWS = 8192, 16_384, 512
#: More pairs of groups and blocks than this share partitions; each pair is still worked on by itself.
MOST_PARTITIONS = 20_000
#: Below every score: vectors are shorter than 2**31.
LEAST = -(1 << 62)
_PAIR = ["group", "block", "is_row"]


def whole_vectors(rows: DataFrame, steps: int, *columns: Column, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """One row per id: ``vec_id``, ``vector`` as ``floor(steps * x)`` of each component, and ``columns``.

    Left out are rows without an id, vectors that are null, empty or hold null or
    non-finite components, and those 2**31 steps long or longer, whose products
    need not fit into 64 bits. Of an id with several different rows the smallest stays.
    """
    names = [f"_c{k}" for k in range(len(columns))]
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = rows.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector"),
                        *[c.alias(n) for c, n in zip(columns, names, strict=True)])
    one = (given.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)
           .groupBy("vec_id").agg(F.min(F.struct(*names, "vector")).alias("_row")).select("vec_id", "_row.*"))
    cut = one.withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * steps)))
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    return cut.where(square < float(1 << 62)).select("vec_id", F.col("vector").cast("array<int>").alias("vector"), *names)


def common_length(vectors: DataFrame) -> int | None:
    """The length that most vectors have, the smaller one if two are as common."""
    most = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return most and most["size"]


def matrix(column) -> np.ndarray:
    """The vectors of a list column as rows; all have the same length."""
    (_, vectors), = by_length(column)
    return vectors


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole vectors. Doubles are exact while no sum can reach 2**53."""
    longest = np.sqrt((a * a).sum(1).max() * (b * b).sum(1).max())
    if longest < 1 << 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def meetings(queries: DataFrame, rows: DataFrame, groups: int, blocks: int) -> DataFrame:
    """Bring each group of queries together with each block of the rows meant for it.

    Both tables have the same columns, ``group`` and ``vec_id`` among them. In the
    result a pair's queries come first and its rows follow in order of id.
    """
    block = F.pmod(F.xxhash64("vec_id", F.lit(11)), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    both = (queries.withColumn("block", every).withColumn("is_row", F.lit(False))
            .unionByName(rows.withColumn("block", block).withColumn("is_row", F.lit(True))))
    pair = F.pmod(F.col("group").cast("long") * blocks + F.col("block"), F.lit(MOST_PARTITIONS)).cast("int")
    return (both.repartitionById(min(groups * blocks, MOST_PARTITIONS), pair)
            .sortWithinPartitions(*_PAIR, "vec_id"))


def met(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Iterator[pa.Table]]]:
    """The queries of each pair and an iterator over strips of its rows."""
    def strips():
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                starts = run_starts(table, _PAIR)
                for first, end in zip(starts[:-1], starts[1:], strict=True):
                    for at in range(first, end, STRIP_ROWS):
                        yield table.slice(at, min(STRIP_ROWS, end - at))

    def value(table, name):
        return table.column(name)[0].as_py()

    for _, parts in groupby(strips(), key=lambda t: (value(t, "group"), value(t, "block"))):
        held = []
        for part in parts:
            if value(part, "is_row"):
                if held:
                    yield pa.concat_tables(held).combine_chunks(), chain([part], parts)
                break
            held.append(part)


class Best:
    """The rows with the highest scores for each query so far, equal scores by the smaller id.

    Rows have to come in order of id: a later row then never displaces an equal score.
    """

    def __init__(self, queries: int, most: int):
        self.most = most
        self.scores = np.full((queries, most), LEAST, dtype=np.int64)
        self.ids = np.zeros((queries, most), dtype=np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        new = np.where(allowed & (scores > self.scores[:, -1:]), scores, LEAST)
        crowded = np.flatnonzero((new > LEAST).sum(1) > self.most)
        if len(crowded):
            bound = np.partition(new[crowded], -self.most, axis=1)[:, [-self.most]]
            new[crowded] = np.where(new[crowded] >= bound, new[crowded], LEAST)
        row, column = np.nonzero(new > LEAST)
        changed = np.unique(row)
        rows = np.concatenate([np.repeat(changed, self.most), row])
        scores = np.concatenate([self.scores[changed].ravel(), new[row, column]])
        ids = np.concatenate([self.ids[changed].ravel(), ids[column]])
        order = np.lexsort((ids, -scores, rows))
        place = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        order = order[place < self.most]
        self.scores[changed] = scores[order].reshape(-1, self.most)
        self.ids[changed] = ids[order].reshape(-1, self.most)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row numbers of the queries, with the ids and scores found for them."""
        row, place = np.nonzero(self.scores > LEAST)
        return row, self.ids[row, place], self.scores[row, place]
