"""Near-duplicate embeddings: p-stable Euclidean hashing, exact cosine check.

Vectors are scaled to length 1, where a cosine fixes the Euclidean distance.
Each of several tables projects them on random Gaussian directions, cuts the
projections into steps of equal width and hashes the steps into a bucket. Pairs
that share a bucket are compared by cosine in double precision. Equal vectors
are handled once. Large buckets are compared in blocks, and a pair that shares
several buckets counts in the first only, so links are counted without being
written out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm import runs
from flashtally.llm.components import components
from flashtally.llm.storage import stored
from flashtally.llm.words import mixed

COSINE = 0.95
#: Width of a step; about this one needs the fewest tables.
STEP = 2.0
#: Probability that a pair of exactly the wanted cosine shares no bucket; nearer pairs are missed far less often.
MISSED = 7e-4
BLOCK_ROWS = 1024

_HASHED = "vector_key long, copies long, embedding array<double>, buckets array<int>"


def usable(vector: str):
    """True for vectors that have a direction: only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def by_length(column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix for each vector length in a list column."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, values[starts[rows][:, None] + np.arange(size)]


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the largest component is divided out first so that nothing overflows."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def table_plan(n: int, cosine: float = COSINE, missed: float = MISSED, step: float = STEP) -> tuple[int, int]:
    """Tables, and projections in each, for ``n`` different vectors.

    There are so many projections that a vector shares each bucket with about one
    unrelated (orthogonal) vector at most, however many there are, and so many
    tables that no more than ``missed`` of the wanted pairs never meet.
    """
    def together(cosine: float) -> float:
        """Probability that a projection puts two vectors into the same step."""
        ratio = step / math.sqrt(max(2 - 2 * cosine, 1e-12))
        return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * -math.expm1(-ratio * ratio / 2)

    projections = max(1, math.ceil(math.log(max(n, 1)) / -math.log(together(0.0))))
    return math.ceil(math.log(missed) / math.log1p(-together(cosine) ** projections)), projections


def _hash(batches: Iterator[pa.RecordBatch], tables: int, projections: int, step: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buckets = np.zeros((batch.num_rows, tables), dtype=np.int32)
        for rows, vectors in by_length(batch.column(2)):
            size = vectors.shape[1]
            rng = np.random.default_rng(size)
            directions = rng.standard_normal((size, tables * projections))
            steps = np.floor((scaled(vectors) @ directions) / step + rng.random(tables * projections))
            steps = steps.astype(np.int64).astype(np.uint64).reshape(-1, tables, projections)
            h = np.full(steps.shape[:2], size, dtype=np.uint64) + np.arange(tables, dtype=np.uint64) * np.uint64(977)
            for k in range(projections):
                h = mixed(h * np.uint64(31) + steps[:, :, k])
            buckets[rows] = h.astype(np.uint32).view(np.int32)
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * tables
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1), batch.column(2).cast(pa.list_(pa.float64())),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.ravel()))],
            names=["vector_key", "copies", "embedding", "buckets"])


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Per vector how many others it is linked to, and a vector it hangs together with."""
    for table, starts in runs.whole_runs(batches, ["place", "bucket", "lo", "hi"]):
        keys, copies, side, place = (table.column(k).to_numpy() for k in ("vector_key", "copies", "side", "place"))
        within = table.column("lo").to_numpy() == table.column("hi").to_numpy()
        buckets = np.stack(table.column("buckets").to_numpy())
        count = np.zeros(len(keys), dtype=np.int64)
        ends_a, ends_b = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        lengths = np.diff(table.column("embedding").combine_chunks().offsets.to_numpy())
        units = np.zeros((len(keys), lengths.max()))
        for rows, vectors in by_length(table.column("embedding")):
            units[rows, :vectors.shape[1]] = scaled(vectors)
        for i, j in runs.row_pairs(starts):
            meet = (within[i] | (side[i] != side[j])) & (lengths[i] == lengths[j])
            i, j = i[meet], j[meet]
            near = np.einsum("ij,ij->i", units[i], units[j]) >= cosine
            i, j = i[near], j[near]
            if len(i):
                first = (buckets[i] == buckets[j]).argmax(axis=1) == place[i]
                i, j = i[first], j[first]
                np.add.at(count, i, copies[j])
                np.add.at(count, j, copies[i])
                ends_a.append(i)
                ends_b.append(j)
        to = runs.joined_rows(len(keys), np.concatenate(ends_a), np.concatenate(ends_b))
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(count[some]), pa.array(keys[to[some]])],
                                         names=["vector_key", "n_links", "near"])


def near_vectors(vectors: DataFrame, cosine: float = COSINE, id_col: str = "vec_id",
                 vector_col: str = "embedding", missed: float = MISSED) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` and group what is linked.

    A pair of exactly that cosine is overlooked with probability ``missed``.
    Returns one row per distinct pair of id and vector: ``vec_id``, ``n_links``
    (other vectors linked directly, copies included), ``component_id`` (smallest
    id in its group) and ``kept`` (it is that id). Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, and neither do
    vectors of different lengths. Rows without an id keep a null
    ``component_id`` unless their group has an id, and are never kept.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("embedding"))
            .withColumn("vector_key", F.when(usable("embedding"), F.xxhash64("embedding"))))
    named = stored(rows.select("vec_id", "vector_key").distinct(), "vector_ids")
    copies = named.where("vector_key is not null").groupBy("vector_key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"))
    copies = stored(copies, "vector_copies")
    distinct = (rows.where("vector_key is not null").select("vector_key", "embedding")
                .dropDuplicates(["vector_key"]).join(copies, "vector_key").select("vector_key", "copies", "embedding"))
    tables, projections = table_plan(copies.count(), cosine, missed)
    hashed = stored(distinct.mapInArrow(partial(_hash, tables=tables, projections=projections, step=STEP), _HASHED),
                    "hashed_vectors")

    placed = hashed.select("vector_key", F.posexplode("buckets").alias("place", "bucket"))
    shared = stored(placed.groupBy("place", "bucket").agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1"),
                    "shared_buckets")
    met = placed.join(shared, ["place", "bucket"]).join(hashed, "vector_key")
    blocks = runs.dealt(runs.block_pairs(met, F.col("n_rows"), F.col("vector_key"), BLOCK_ROWS),
                        ["place", "bucket", "lo", "hi"])
    links = stored(blocks.mapInArrow(partial(_compare, cosine=cosine), "vector_key long, n_links long, near long"),
                   "vector_links")

    groups = components(links.select("vector_key", "near"))
    keys = (copies.join(links.groupBy("vector_key").agg(F.sum("n_links").alias("_others")), "vector_key", "left")
            .join(groups.withColumnRenamed("node", "vector_key"), "vector_key", "left")
            .select("vector_key", "least", (F.coalesce("_others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "vector_key").alias("component")))
    keys = stored(keys, "vector_groups")
    least = stored(keys.groupBy("component").agg(F.min("least").alias("component_id")), "group_names")
    keys = stored(keys.join(least, "component").select("vector_key", "n_links", "component_id"), "named_vectors")
    alone = F.when(F.col("vector_key").isNull(), F.col("vec_id"))
    return (named.join(keys, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", alone).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))
