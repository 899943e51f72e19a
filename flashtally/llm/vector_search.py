"""Approximate nearest neighbours by inner product over balanced posting lists.

A bounded sample of the vectors fixes the centroids; a penalty on large clusters
keeps the lists of similar size. Every vector goes to the list of its nearest
centroid, and a vector near a boundary to further lists about as near. A query
looks for centroids in a neighbour graph held in memory and reads the lists
whose distance is within a ratio of that of its nearest ones. In them all vectors are
compared in double precision.

How many lists that takes depends on the vectors: a few where they form clusters,
nearly all where they have no structure or very different lengths. So some queries are
first compared with every vector, and the limits are set to reach what these have to find.

The largest inner product becomes the smallest distance once every vector has
one more component that fills its length up to the largest length.

Equal vectors are indexed once with as many of their ids as a result can hold.
Long lists are cut into blocks, each searched by all the list's queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashtally.llm import runs
from flashtally.llm.near_vectors import by_length, usable
from flashtally.llm.storage import stored

NEAREST = 20
#: The centroids are fitted to this many vectors at most; there is one per this many sampled vectors at least.
SAMPLE_ROWS, ROWS_PER_LIST = 40_000, 20
#: Lists a vector may be in, and how much farther than its nearest centroid theirs may be.
COPIES, BOUNDARY = 2, 1.1
#: The share of the nearest vectors to be found, and the queries compared with every vector to ensure it.
RECALL, TRIED = 0.99, 256
#: Distances of lists are measured by that of the eighth nearest centroid: the nearest one can be as
#: close as a group of copies, and would then shut out every other list.
ANCHOR = 7
#: Lists that a query may always read, and how much farther than the eighth nearest centroid they may be.
LISTS, RATIO = 176, 1.3
NEIGHBOURS = 24
BLOCK_ROWS = 4096
QUERY_ROWS = 512


def balanced_centroids(rows: np.ndarray, n: int, steps: int = 12) -> np.ndarray:
    """k-means whose distances carry a penalty that grows while a cluster is too large."""
    rng = np.random.default_rng(5)
    centroids, penalty = rows[rng.choice(len(rows), n, replace=False)], np.zeros(n)
    for _ in range(steps):
        near = np.concatenate([((centroids**2).sum(1) + penalty - 2 * part @ centroids.T).argmin(1)
                               for part in np.array_split(rows, len(rows) // 4096 + 1)])
        sizes = np.bincount(near, minlength=n)
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
        penalty += 0.05 * rows.var(axis=0).sum() * (sizes * n / len(rows) - 1)
    return centroids


@dataclass
class Graph:
    """Centroids, each linked to its nearest ones and to some at random."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> Graph:
        n = len(centroids)
        squares = (centroids**2).sum(1)
        near = [(squares - 2 * part @ centroids.T).argsort(1)[:, 1:NEIGHBOURS + 1]
                for part in np.array_split(centroids, n // 1024 + 1)]
        return cls(centroids, np.concatenate([np.concatenate(near), np.random.default_rng(6).integers(0, n, (n, 4))], 1))

    def nearest(self, rows: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Centroids near each row and their distances, nearest first, by best-first search.

        All rows walk side by side. A row is done when none of its ``most`` best
        centroids has links left to follow.
        """
        n, every = len(self.centroids), np.arange(len(rows))
        most = min(most, n)
        if most * NEIGHBOURS >= n:
            # The walk would pass nearly all centroids.
            squares = (self.centroids**2).sum(1) + (rows**2).sum(1)[:, None] - 2 * rows @ self.centroids.T
            value = np.sqrt(np.maximum(squares, 0))
            order = value.argsort(1, kind="stable")[:, :most]
            return order, np.take_along_axis(value, order, 1)
        far = np.full((len(rows), n), np.inf)
        followed = np.zeros((len(rows), n), dtype=bool)
        first = np.unique(np.linspace(0, n - 1, 8).astype(int))
        far[:, first] = self._distances(rows, np.tile(first, (len(rows), 1)))
        left = every
        while len(left):
            bound = np.partition(far[left], most - 1, axis=1)[:, most - 1]
            ahead = np.where(followed[left], np.inf, far[left])
            take = min(4, n)
            best = np.argpartition(ahead, take - 1, axis=1)[:, :take]
            value = np.take_along_axis(ahead, best, 1)
            go = (value.min(1) < np.inf) & (value.min(1) <= bound)
            left, best = left[go], best[go]
            followed[left[:, None], best] = True
            if not len(left):
                break
            to = self.links[best].reshape(len(left), -1)
            far[left[:, None], to] = self._distances(rows[left], to)
        order = np.argpartition(far, most - 1, axis=1)[:, :most]
        value = np.take_along_axis(far, order, 1)
        by = value.argsort(1)
        return np.take_along_axis(order, by, 1), np.take_along_axis(value, by, 1)

    def _distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        dots = np.matmul(self.centroids[to], rows[:, :, None])[:, :, 0]
        squares = (self.centroids**2).sum(1)[to] + (rows**2).sum(1)[:, None] - 2 * dots
        return np.sqrt(np.maximum(squares, 0))


def filled(vectors: np.ndarray, length: float) -> np.ndarray:
    """Scaled by ``length``, with the component that makes every vector equally long."""
    vectors = vectors / length
    return np.concatenate([vectors, np.sqrt(np.maximum(1 - (vectors**2).sum(1), 0))[:, None]], axis=1)


def directions(queries: np.ndarray, length: float) -> np.ndarray:
    """Queries as points among the :func:`filled` vectors; their own length changes no order."""
    rows = filled(queries, length)
    rows[:, -1] = 0
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


def _place(batches: Iterator[pa.RecordBatch], graph, length: float, most: int, ratio: float,
           query: bool) -> Iterator[pa.RecordBatch]:
    """Rows with the lists that they belong to or search."""
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            (_, vectors), = by_length(batch.column(1))
            rows = (directions if query else filled)(vectors, length)
            lists, far = graph.value.nearest(rows, most)
            anchor = min(ANCHOR if query else 0, far.shape[1] - 1)
            near = far <= far[:, anchor:anchor + 1] * ratio + 1e-12
            ends = np.concatenate([[0], np.cumsum(near.sum(1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(lists[near].astype(np.int32)))],
                names=[*batch.schema.names, "lists"])


def _compare(batches: Iterator[pa.RecordBatch], tried, nearest: int) -> Iterator[pa.RecordBatch]:
    """The vectors nearest to each tried query, with their lists; all vectors are compared."""
    floor = np.full(len(tried.value), -np.inf)
    for whole in batches:
        for at in range(0, whole.num_rows, 2048):
            batch = whole.slice(at, 2048)
            (_, vectors), = by_length(batch.column(1))
            scores = tried.value @ vectors.T
            if len(vectors) > nearest:
                floor = np.maximum(floor, np.partition(scores, -nearest - 1, axis=1)[:, -nearest - 1])
            row, hit = np.nonzero(scores >= floor[:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), batch.column(0).value_lengths().take(pa.array(hit)), batch.column(2).take(pa.array(hit)),
                 pa.array(scores[row, hit])], names=["query", "copies", "lists", "score"])


def fitted_limits(placed: DataFrame, asked: DataFrame, graph: Graph, length: float, nearest: int,
                  recall: float) -> tuple[int, float]:
    """How many lists a query has to read, and up to which distance, to find this share of its nearest vectors."""
    tried = asked.orderBy(F.xxhash64("vec_id", F.lit(23)), "vec_id").select("vector").limit(TRIED).collect()
    if not tried:
        return LISTS, RATIO
    tried = np.array([r.vector for r in tried])
    best = Window.partitionBy("query").orderBy(F.desc("score"), "lists")
    before = F.coalesce(F.sum("copies").over(best.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    compared = placed.mapInArrow(partial(_compare, tried=placed.sparkSession.sparkContext.broadcast(tried), nearest=nearest),
                                 "query long, copies int, lists array<int>, score double")
    # One more than wanted, since a query's own row may be among them.
    wanted = compared.withColumn("_before", before).where(F.col("_before") <= nearest).select("query", "lists").collect()
    order, far = graph.nearest(directions(tried, length), len(graph.centroids))
    place = order.argsort(1)
    query = np.array([r.query for r in wanted])
    needed = np.array([place[r.query, r.lists].min() for r in wanted])
    anchor = np.maximum(far[query, min(ANCHOR, far.shape[1] - 1)], 1e-12)
    # Distances relative to the anchor vary most for isolated queries, so that limit loses nothing that was wanted.
    return (max(LISTS, int(np.quantile(needed, recall, method="higher")) + 1),
            max(RATIO, float((far[query, needed] / anchor).max())))


def _search(batches: Iterator[pa.RecordBatch], nearest: int) -> Iterator[pa.RecordBatch]:
    """The best vectors of each block for each of its queries; a block's vectors come before its queries."""
    block, stored_ids, matrix = None, [], None
    # Per query a score that enough vectors of one block reach: lower ones need not leave the task.
    floors: dict[int, float] = {}
    for whole in batches:
        table = pa.Table.from_batches([whole])
        starts = runs.run_starts(table, ["list", "block", "is_query"])
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            part = table.slice(a, b - a)
            key = part.column("list")[0].as_py(), part.column("block")[0].as_py()
            if not part.column("is_query")[0].as_py():
                (_, vectors), = by_length(part.column("vector"))
                ids = part.column("ids").to_pylist()
                same = key == block
                matrix = np.concatenate([matrix, vectors]) if same else vectors
                stored_ids = stored_ids + ids if same else ids
                block = key
            elif key == block:
                for at in range(0, b - a, QUERY_ROWS):
                    queries = part.slice(at, QUERY_ROWS)
                    (_, vectors), = by_length(queries.column("vector"))
                    scores = vectors @ matrix.T
                    most = min(nearest + 1, len(matrix))
                    names = queries.column("query_id").to_numpy()
                    bound = np.maximum(np.partition(scores, -most, axis=1)[:, -most],
                                       [floors.get(name, -np.inf) for name in names.tolist()])
                    if most > nearest:
                        floors.update(zip(names.tolist(), bound.tolist(), strict=True))
                    row, hit = np.nonzero(scores >= bound[:, None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names[row]), pa.array([stored_ids[k] for k in hit], pa.list_(pa.int64())),
                         pa.array(np.einsum("ij,ij->i", vectors[row], matrix[hit]))], names=["query_id", "ids", "score"])


def vector_search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, id_col: str = "vec_id",
                  vector_col: str = "embedding", recall: float = RECALL) -> DataFrame:
    """The ``nearest`` vectors by inner product for each row of ``queries``.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores go by
    the smaller id, and a row never finds its own id. Vectors that are null, empty,
    zero or hold null or non-finite components take no part, nor do rows without
    an id or vectors of another length than the most common one. Repeated rows
    count once. At least about the share ``recall`` of the truly nearest
    vectors is found.
    """
    spark = vectors.sparkSession
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("vec_id"),
                                 F.col(vector_col).cast("array<double>").alias("vector")).where(
        usable("vector") & F.col("vec_id").isNotNull())
    rows, asked = clean(vectors), clean(queries)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if size is None:
        return empty
    rows, asked = (df.where(F.size("vector") == size.n) for df in (rows, asked))
    keyed = rows.withColumn("_key", F.xxhash64("vector"))
    first = Window.partitionBy("_key").orderBy("vec_id")
    ids = (keyed.select("_key", "vec_id").distinct().withColumn("_rank", F.row_number().over(first))
           .where(F.col("_rank") <= nearest + 1).groupBy("_key").agg(F.collect_list("vec_id").alias("ids")))
    distinct = stored(keyed.select("_key", "vector").dropDuplicates(["_key"]).join(stored(ids, "vector_ids"), "_key")
                      .select("ids", "vector"), "distinct_vectors")

    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    length = distinct.agg(F.max(norm)).first()[0]
    sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toPandas().vector
    sample = filled(np.stack(sample.to_numpy()), length)
    graph = spark.sparkContext.broadcast(Graph.of(balanced_centroids(sample, max(1, len(sample) // ROWS_PER_LIST // 4))))

    place = partial(_place, graph=graph, length=length)
    placed = stored(distinct.mapInArrow(partial(place, most=COPIES, ratio=BOUNDARY, query=False),
                                        "ids array<long>, vector array<double>, lists array<int>"), "postings")
    asked = asked.dropDuplicates(["vec_id"])
    lists, ratio = fitted_limits(placed, asked, graph.value, length, nearest, recall)
    posted = placed.select("ids", "vector", F.explode("lists").alias("list"))
    blocks = posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    blocks = stored(blocks, "list_blocks")
    posted = posted.join(blocks, "list").select(
        "list", F.pmod(F.xxhash64("vector"), "blocks").cast("int").alias("block"), F.lit(False).alias("is_query"),
        F.lit(None).cast("long").alias("query_id"), "vector", "ids")
    searched = (asked.select("vec_id", "vector").mapInArrow(
        partial(place, most=lists, ratio=ratio, query=True), "query_id long, vector array<double>, lists array<int>")
        .select("query_id", "vector", F.explode("lists").alias("list")).join(blocks, "list")
        .select("list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                F.lit(True).alias("is_query"), "query_id", "vector", F.lit(None).cast("array<long>").alias("ids")))
    found = (runs.dealt(posted.union(searched), ["list", "block"], ["is_query"])
             .mapInArrow(partial(_search, nearest=nearest), "query_id long, ids array<long>, score double")
             .select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id != query_id")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))
