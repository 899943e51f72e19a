"""Exact nearest rows by inner product, by a join over Voronoi cells.

Every row and every query belongs to the cell of its nearest pivot. For each
cell a summary keeps how near its nearest rows are to the pivot, which bounds how
far a query's result can reach. Queries of neighbouring cells form groups. By the
triangle inequality a group needs from each cell only rows at certain distances
from the pivot, and none from cells whose border lies out of reach; only these
are copied to the group and compared.

Distances stand for inner products: each row gets one more component that fills
its length up to the largest length, queries are scaled to that length and get a
zero. The largest inner product is then the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashtally.llm import query_blocks as blocks
from flashtally.llm.runs import whole_runs
from flashtally.llm.storage import stored

NEAREST, STEPS = 20, 64
#: Pivots are picked from the rows; this many at most, so that they fit into every task.
PIVOTS = 256
#: Distances are rounded; bounds are widened by this share of the largest length.
SLACK = 1e-6

_PLACED = "vec_id long, vector array<int>, cell int, far double"
_FOUND = "query_id long, vec_id long, score long"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


@dataclass
class Cells:
    """Pivots and what is known about the rows of their cells."""

    pivots: np.ndarray
    length: float
    #: Per cell the smallest distances of its rows from the pivot, and the largest one.
    nearest: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    farthest: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        squares = (vectors * vectors).sum(1)
        if query:
            vectors = vectors * (self.length / np.sqrt(np.maximum(squares, 1)))[:, None]
            return np.pad(vectors, ((0, 0), (0, 1)))
        return np.column_stack([vectors, np.sqrt(np.maximum(self.length**2 - squares, 0))])

    def reach(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and largest distance from each pivot at which these queries need rows.

        Where a cell isn't needed at all, the least distance is infinite.
        """
        least, most = np.full(len(self.pivots), np.inf), np.full(len(self.pivots), -np.inf)
        apart = distances(self.pivots, self.pivots)
        for at in range(0, len(queries), 256):
            far = distances(self.lifted(queries[at:at + 256], query=True), self.pivots)
            known = (far[:, :, None] + self.nearest).reshape(len(far), -1)
            wanted = self.nearest.shape[1] - 1
            bound = np.partition(known, wanted, axis=1)[:, [wanted]] + SLACK * self.length
            own = far.argmin(1)
            between = apart[own]
            border = (far**2 - far.min(1, keepdims=True)**2) / (2 * np.maximum(between, SLACK * self.length + 1e-300))
            needed = ((between <= SLACK * self.length) | (border <= bound)) & (far - bound <= self.farthest)
            least = np.minimum(least, np.where(needed, far - bound, np.inf).min(0))
            most = np.maximum(most, np.where(needed, far + bound, -np.inf).max(0))
        return least, most


def _place(batches: Iterator[pa.RecordBatch], cells, query: bool) -> Iterator[pa.RecordBatch]:
    """Rows with their cell and their distance from its pivot."""
    for whole in batches:
        for at in range(0, whole.num_rows, 4096):
            batch = whole.slice(at, 4096)
            far = distances(cells.value.lifted(blocks.matrix(batch.column(1)), query), cells.value.pivots)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(far.argmin(1).astype(np.int32)), pa.array(far.min(1))],
                names=["vec_id", "vector", "cell", "far"])


def _reach(batches: Iterator[pa.RecordBatch], cells) -> Iterator[pa.RecordBatch]:
    """What each group of queries needs from each cell."""
    for table, starts in whole_runs(batches, ["group"]):
        for first, end in zip(starts[:-1], starts[1:], strict=True):
            part = table.slice(first, end - first)
            least, most = cells.value.reach(blocks.matrix(part.column("vector")))
            cell = np.flatnonzero(least < np.inf).astype(np.int32)
            group = np.full(len(cell), part.column("group")[0].as_py(), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (group, cell, least[cell], most[cell])],
                                             names=["group", "cell", "least", "most"])


def _search(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for each query of its group."""
    for queries, strips in blocks.met(batches):
        ids, vectors = queries.column("vec_id").to_numpy(), blocks.matrix(queries.column("vector"))
        best = blocks.Best(len(ids), nearest)
        for strip in strips:
            others = strip.column("vec_id").to_numpy()
            best.add(blocks.products(vectors, blocks.matrix(strip.column("vector"))), others, ids[:, None] != others)
        row, found, scores = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(found), pa.array(scores)],
                                         names=["query_id", "vec_id", "score"])


def summarised(placed: DataFrame, cells: Cells, nearest: int) -> Cells:
    """Add the bounds that the rows of each cell give: one short list per pivot."""
    close = Window.partitionBy("cell").orderBy("far")
    # A query's own row may be among the nearest ones, so one more than wanted is kept.
    lists = (placed.select("cell", "far").withColumn("_rank", F.row_number().over(close))
             .where(F.col("_rank") <= nearest + 1).select("cell", "_rank", "far").collect())
    farthest = placed.groupBy("cell").agg(F.max("far").alias("far")).collect()
    near, far = np.full((len(cells.pivots), nearest + 1), np.inf), np.full(len(cells.pivots), -np.inf)
    for cell, rank, distance in lists:
        near[cell, rank - 1] = distance
    for cell, distance in farthest:
        far[cell] = distance
    return Cells(cells.pivots, cells.length, near, far)


def in_groups(queries: DataFrame, cells: Cells, group_queries: int) -> tuple[DataFrame, int]:
    """Queries with their group: neighbouring cells share groups, crowded ones are spread over several."""
    counts = np.zeros(len(cells.pivots), dtype=np.int64)
    for cell, n in queries.groupBy("cell").count().collect():
        counts[cell] = n
    apart, chain = distances(cells.pivots, cells.pivots), [0]
    left = np.ones(len(counts), dtype=bool)
    for _ in range(len(counts) - 1):
        left[chain[-1]] = False
        chain.append(int(np.where(left, apart[chain[-1]], np.inf).argmin()))
    before = np.zeros(len(counts), dtype=np.int64)
    before[chain] = np.cumsum(counts[chain]) - counts[chain]
    given = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("cell") + 1)
    place = given(before) + F.pmod(F.xxhash64("vec_id", F.lit(17)), given(counts))
    return (queries.withColumn("group", F.floor(place / group_queries).cast("int")),
            int(-(-counts.sum() // group_queries)))


def needed_rows(placed: DataFrame, queries: DataFrame, shared) -> DataFrame:
    """The rows that each group of queries has to see, with the number of the ``group``."""
    reach = stored(queries.select("group", "vector").repartition("group").sortWithinPartitions("group")
                   .mapInArrow(partial(_reach, cells=shared), "group int, cell int, least double, most double"), "reach")
    return (placed.join(reach, "cell").where(F.col("far").between(F.col("least"), F.col("most")))
            .select("group", "vec_id", "vector"))


def exact_search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, steps: int = STEPS,
                 id_col: str = "vec_id", vector_col: str = "embedding", pivots: int = PIVOTS,
                 group_queries: int = blocks.GROUP_QUERIES) -> DataFrame:
    """The ``nearest`` rows by inner product for each row of ``queries``, none overlooked.

    A score is the inner product of two vectors cut to whole ``steps``. Returns
    ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go by the smaller
    id, and a row never finds its own id. Zero vectors take part. Rows that
    ``whole_vectors`` leaves out take no part, nor do vectors of another length than
    most. Repeated rows count once. If there are fewer other rows, all are returned.
    """
    spark = vectors.sparkSession
    clean = partial(blocks.whole_vectors, steps=steps, id_col=id_col, vector_col=vector_col)
    rows = stored(clean(vectors), "whole_vectors")
    size = blocks.common_length(rows)
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    rows, asked = rows.where(F.size("vector") == size), clean(queries).where(F.size("vector") == size)

    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    n_rows, longest = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    picked = rows.select("vector").orderBy(F.xxhash64("vec_id", F.lit(19)), "vec_id").limit(pivots).collect()
    cells = Cells(np.zeros((0, 0)), float(np.sqrt(longest)))
    cells.pivots = cells.lifted(np.unique(np.array([r.vector for r in picked], dtype=np.float64), axis=0), query=False)
    shared = spark.sparkContext.broadcast(cells)
    placed = stored(rows.mapInArrow(partial(_place, cells=shared, query=False), _PLACED), "placed_vectors")
    asked = stored(asked.mapInArrow(partial(_place, cells=shared, query=True), _PLACED), "placed_queries")

    shared = spark.sparkContext.broadcast(summarised(placed, cells, nearest))
    asked, groups = in_groups(asked, cells, group_queries)
    found = (blocks.meetings(asked.select("group", "vec_id", "vector"), needed_rows(placed, asked, shared),
                             max(groups, 1), -(-n_rows // blocks.BLOCK_ROWS))
             .mapInArrow(partial(_search, nearest=nearest), _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
