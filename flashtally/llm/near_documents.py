"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact check.

Two documents are linked when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold. Documents with equal sets form a class and
are handled once. Then:

1. Classes that agree in one band of MinHash values are candidates. In each
   band every class is first compared with the band's smallest class only.
2. The sketches of a candidate pair are compared in batches. After each batch
   the pair is dropped when, given the matches so far, the probability that its
   similarity reaches the threshold is below the chosen miss probability.
3. The similarity of the survivors is computed from the full shingle sets.
4. Bands whose classes are not all connected by then have their remaining pairs
   compared and checked too, in blocks of bounded size. Only links that connect
   something new leave a block, so a large group of copies is never written out
   as pairs, and no link between different groups is overlooked.

Shingles and classes are named by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm import runs
from flashtally.llm.components import components
from flashtally.llm.storage import stored
from flashtally.llm.words import Words, as_bytes, mixed, slices

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of MinHash values; a pair of similarity 0.8 shares none of them with probability 6e-5.
BANDS, BAND_ROWS = 32, 6
#: Accepted probability of pruning a pair that reaches the threshold.
MISS = 1e-5
#: Sketch positions compared between two decisions.
BATCH = 32
BLOCK_ROWS = 1024

_SIGNED = "doc_id long, text_key long, n_shingles long, set_id long, bands array<long>, sketch binary"
_SETS = "text_key long, shingles array<long>"
#: What names a run of rows to compare, and the columns that comparing takes.
RUN = ["band", "lo", "hi"]
_OPEN = [*RUN, "side", "set_id", "component", "sketch", "bands"]


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted per text, and their bounds.

    A text of fewer than ``n`` words has its whole word sequence as one shingle.
    """
    counts = np.diff(words.bounds)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.repeat(words.bounds[1:], made)
    bounds = np.concatenate([[0], np.cumsum(made)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1], made) + np.repeat(words.bounds[:-1], made)
    hashes = words.hashes()
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(n):
        there = at + k < ends
        value[there] = mixed(value[there] + hashes[at[there] + k] * np.uint64(2 * k + 1))
    new = np.ones(len(value), dtype=bool)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        part = value[a:b]
        part.sort()
        new[a + 1:b] = part[1:] != part[:-1]
    return value[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def signatures(values: np.ndarray, bounds: np.ndarray, n: int) -> np.ndarray:
    """MinHash values, one row of ``n`` per non-empty set."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 2**32, n, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 2**32, n, dtype=np.uint32)
    folded = (values >> np.uint64(32)).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), n), dtype=np.uint32)
    for k in range(n if len(starts) else 0):
        out[:, k] = np.minimum.reduceat(folded * factors[k] + shifts[k], starts)
    return out


def _sign(batches: Iterator[pa.RecordBatch], n_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch.column(2))
        for a, b in slices(texts):
            values, bounds = shingles(Words(texts[a:b]), n_words)
            sizes = np.diff(bounds)
            full = sizes > 0
            low = signatures(values, bounds, bands * rows)
            keys = np.zeros((len(low), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                keys = mixed(keys * np.uint64(31) + low[:, k::rows])
            folded = mixed(np.add.reduceat(mixed(values), bounds[:-1][full]) if full.any() else values)
            set_ids = np.zeros(b - a, dtype=np.int64)
            set_ids[full] = folded.view(np.int64)
            ends = np.concatenate([[0], np.cumsum(full * bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b], batch.column(1)[a:b], pa.array(sizes.astype(np.int64)),
                pa.array(set_ids, mask=~full),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.view(np.int64).ravel())),
                _binary(low.astype(np.uint8), full),
            ], names=["doc_id", "text_key", "n_shingles", "set_id", "bands", "sketch"])


def _binary(rows: np.ndarray, full: np.ndarray) -> pa.Array:
    """Rows of bytes as a binary column; places that are not ``full`` are empty."""
    ends = np.concatenate([[0], np.cumsum(full * rows.shape[1])]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(full), [None, pa.py_buffer(ends), pa.py_buffer(rows.tobytes())])


def _shingle_sets(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for a, b in slices(texts):
            values, bounds = shingles(Words(texts[a:b]), n_words)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[a:b],
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))],
                names=["text_key", "shingles"])


def least_matches(n: int, similarity: float, miss: float) -> int:
    """The fewest matches among ``n`` sketch bytes with which a pair stays.

    With a uniform prior the posterior of the match rate after ``m`` matches is
    Beta(m + 1, n - m + 1). Bytes of unequal MinHash values match once in 256.
    """
    t = similarity + (1 - similarity) / 256
    tail = 0.0
    for m in range(n + 1):
        tail += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        if tail >= miss:
            return m
    return n


def may_link(a: np.ndarray, b: np.ndarray, similarity: float, miss: float) -> np.ndarray:
    """Which pairs of sketch rows survive the comparison in batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for at in range(0, a.shape[1], BATCH):
        matches[alive] += (a[alive, at:at + BATCH] == b[alive, at:at + BATCH]).sum(axis=1)
        seen = min(at + BATCH, a.shape[1])
        alive = alive[matches[alive] >= least_matches(seen, similarity, miss)]
    return alive


def _sketches(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, width)


def _prune(batches: Iterator[pa.RecordBatch], similarity: float, miss: float, width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keep = may_link(_sketches(batch.column(2), width), _sketches(batch.column(3), width), similarity, miss)
            yield batch.select([0, 1]).take(pa.array(keep))


def _open_pairs(table: pa.Table, starts: np.ndarray, similarity: float, miss: float,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that survive pruning, belong to different components and share no earlier band."""
    band, part, side, lo, hi = (table.column(k).to_numpy() for k in ("band", "component", "side", "lo", "hi"))
    bands, sketch = np.stack(table.column("bands").to_numpy()), _sketches(table.column("sketch"), width)
    found = [(np.zeros(0, dtype=np.int64),) * 2]
    for i, j in runs.row_pairs(starts):
        meet = (part[i] != part[j]) & ((lo[i] == hi[i]) | (side[i] != side[j]))
        i, j = i[meet], j[meet]
        keep = may_link(sketch[i], sketch[j], similarity, miss)
        i, j = i[keep], j[keep]
        first = bands[i, (bands[i] == bands[j]).argmax(axis=1)] == band[i]
        found.append((i[first], j[first]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _open_rows(batches: Iterator[pa.RecordBatch], **pruning) -> Iterator[pa.RecordBatch]:
    """The rows that have an open pair in their run."""
    for table, starts in runs.whole_runs(batches, RUN):
        rows = np.unique(np.concatenate(_open_pairs(table, starts, **pruning)))
        yield from table.take(pa.array(rows)).to_batches()


def _merge(batches: Iterator[pa.RecordBatch], **pruning) -> Iterator[pa.RecordBatch]:
    """Links, proven on the full sets, that connect components; pairs connected by then are skipped."""
    for table, starts in runs.whole_runs(batches, RUN):
        i, j = _open_pairs(table, starts, **pruning)
        ids, sets = table.column("set_id").to_numpy(), table.column("shingles").to_numpy()
        _, part = np.unique(table.column("component").to_numpy(), return_inverse=True)
        links = []
        for row in np.unique(i):
            for other in j[i == row]:
                if part[row] != part[other]:
                    common = len(np.intersect1d(sets[row], sets[other], assume_unique=True))
                    if common >= pruning["similarity"] * (len(sets[row]) + len(sets[other]) - common) - 1e-9:
                        part[part == part[other]] = part[row]
                        links.append((ids[row], ids[other]))
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)],
                                         names=["a", "b"])


def near_documents(docs: DataFrame, similarity: float = SIMILARITY, n_words: int = SHINGLE_WORDS,
                   id_col: str = "doc_id", text_col: str = "text", bands: int = BANDS,
                   band_rows: int = BAND_ROWS, miss: float = MISS) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id in its group) and ``kept`` (it is that id).
    Null, empty and blank texts have no shingles and form no links. Repeated rows
    and rows of equal text are linked. A row without an id gets the component of
    its group and is not kept; where no row of a group has an id, both are null
    and false. Other columns are ignored.
    """
    width = bands * band_rows
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    keyed = docs.withColumn("text_key", F.xxhash64("text"))
    signed = stored(keyed.select("doc_id", "text_key", "text").mapInArrow(
        partial(_sign, n_words=n_words, bands=bands, rows=band_rows), _SIGNED), "signed")
    doc_key = F.coalesce("doc_id", F.lit(-1)).alias("doc_key")
    classes = stored(signed.where("set_id is not null").select("*", doc_key)
                     .dropDuplicates(["set_id"]).drop("doc_id", "n_shingles"), "classes")
    in_bands = classes.select("set_id", F.explode("bands").alias("band"))
    shared = stored(in_bands.groupBy("band").agg(F.min("set_id").alias("seed"), F.max("set_id").alias("_last"),
                                                 F.count(F.lit(1)).alias("n_rows"))
                    .where("seed < _last").drop("_last"), "shared_bands")
    members = stored(in_bands.join(shared, "band"), "band_members")

    # Only texts that stand for a class with a candidate are read again. The list of them grows
    # with the corpus, so it is never broadcast.
    wanted = stored(classes.join(members.select("set_id").distinct(), "set_id")
                    .select("set_id", "doc_key", "text_key"), "wanted")
    texts = (keyed.select("text", "text_key", doc_key)
             .join(wanted.select("doc_key", "text_key").hint("merge"), ["doc_key", "text_key"], "left_semi")
             .select("text_key", "text").mapInArrow(partial(_shingle_sets, n_words=n_words), _SETS))
    sets = stored(wanted.select("set_id", "text_key").join(texts, "text_key")
                  .dropDuplicates(["set_id"]).select("set_id", "shingles"), "sets")

    pruning = {"similarity": similarity, "miss": miss, "width": width}
    sketch = classes.select("set_id", "sketch")
    pairs = (members.where("set_id != seed").select(F.col("set_id").alias("a"), F.col("seed").alias("b")).distinct()
             .join(sketch.toDF("a", "_a"), "a").join(sketch.toDF("b", "_b"), "b").select("a", "b", "_a", "_b")
             .mapInArrow(partial(_prune, **pruning), "a long, b long"))
    common = F.size(F.array_intersect("_a", "_b"))
    links = stored(stored(pairs, "pairs").join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
                   .withColumn("_common", common)
                   .where(F.col("_common") >= F.lit(similarity) * (F.size("_a") + F.size("_b") - F.col("_common")) - 1e-9)
                   .select("a", "b"), "links")
    groups = stored(components(links), "groups")

    placed = stored(members.where("n_rows > 2").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                    .withColumn("component", F.coalesce("component", "set_id")), "placed")
    split = stored(placed.groupBy("band").agg(F.min("component").alias("_lo"), F.max("component").alias("_hi"))
                   .where("_lo < _hi").select("band"), "split_bands")
    blocks = runs.block_pairs(placed.join(split, "band").join(classes.select("set_id", "sketch", "bands"), "set_id"),
                              F.col("n_rows"), F.col("set_id"), BLOCK_ROWS).select(*_OPEN)
    open_ = stored(runs.dealt(blocks, RUN).mapInArrow(partial(_open_rows, **pruning), blocks.schema), "open_rows")
    merging = stored(runs.dealt(open_.join(sets, "set_id"), RUN)
                     .mapInArrow(partial(_merge, **pruning), "a long, b long"), "merging_links")
    if not merging.isEmpty():
        groups = stored(components(links.union(merging)), "groups")

    return _named(signed, groups)


def _named(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Turn groups of classes into groups of documents."""
    least = signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("_least"))
    placed = (least.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    placed = stored(placed, "placed_sets")
    named = placed.groupBy("component").agg(F.min("_least").alias("component_id"))
    sets = stored(placed.join(stored(named, "named"), "component").select("set_id", "component_id"), "named_sets")
    alone = F.when(F.col("set_id").isNull(), F.col("doc_id"))
    return (signed.select("doc_id", "n_shingles", "set_id").join(sets, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", alone))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
