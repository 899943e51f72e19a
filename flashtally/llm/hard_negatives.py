"""Hard negatives for contrastive training, by a secondary-sort shuffle.

An anchor's positives are the rows of its own label that are nearest to it; a
hard negative has another label and nearly as high a score as a positive. Scored
pairs are shuffled by anchor and sorted by a packed key of anchor, descending
score and id. An iterator then walks each anchor's pairs once: a positive opens
a window of scores, and negatives that fall into open windows are passed on. It
holds the open windows only, never the pairs of an anchor.

Most pairs never reach the shuffle. While anchors meet the rows in blocks, a
block first passes on only as many positives as an anchor can have; once these
are settled, it passes on only as many negatives as each of their windows takes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashtally.llm import query_blocks as blocks
from flashtally.llm.storage import stored

POSITIVES, NEGATIVES = 5, 10
#: Scores that make a negative hard, in percent of the positive's score.
LOWEST, HIGHEST = 30, 90
STEPS = 256

_PAIRS = "anchor_id long, other_id long, score long"
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
           "negative_score long")


def _pairs(anchors: np.ndarray, best: blocks.Best) -> pa.RecordBatch:
    row, ids, scores = best.found()
    return pa.RecordBatch.from_arrays([pa.array(anchors[row]), pa.array(ids), pa.array(scores)],
                                      names=["anchor_id", "other_id", "score"])


def _positives(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The best rows of the anchor's label in each block."""
    for anchors, strips in blocks.met(batches):
        ids, labels, vectors = (anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(),
                                blocks.matrix(anchors.column("vector")))
        best = blocks.Best(len(ids), most)
        for strip in strips:
            others = strip.column("vec_id").to_numpy()
            same = labels[:, None] == strip.column("label").to_numpy()
            best.add(blocks.products(vectors, blocks.matrix(strip.column("vector"))), others,
                     same & (ids[:, None] != others))
        yield _pairs(ids, best)


def _negatives(batches: Iterator[pa.RecordBatch], most: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels in each block, for each window of an anchor."""
    for anchors, strips in blocks.met(batches):
        ids, labels, vectors = (anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy(),
                                blocks.matrix(anchors.column("vector")))
        windows = anchors.column("windows").to_pylist()
        slots = []
        for k in range(max(map(len, windows))):
            rows = np.array([r for r, w in enumerate(windows) if len(w) > k])
            edges = [(-(-low * windows[r][k] // 100), high * windows[r][k] // 100) for r in rows]
            slots.append((rows, *np.array(edges, dtype=np.int64).T[:, :, None], blocks.Best(len(rows), most)))
        for strip in strips:
            others = strip.column("vec_id").to_numpy()
            scores = blocks.products(vectors, blocks.matrix(strip.column("vector")))
            differ = labels[:, None] != strip.column("label").to_numpy()
            for rows, least, largest, best in slots:
                part = scores[rows]
                best.add(part, others, differ[rows] & (part >= least) & (part <= largest))
        for rows, _, _, best in slots:
            yield _pairs(ids[rows], best)


def _walk(batches: Iterator[pa.RecordBatch], most: int, low: int, high: int) -> Iterator[pa.RecordBatch]:
    """Open a window at each positive and pass on the first negatives that fall into it."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for of, other, score, negative in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if of != anchor:
                anchor, windows = of, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, top, taken = window
                if taken < most and low * top <= 100 * score <= high * top:
                    window[2] += 1
                    out.append((anchor, positive, taken + 1, other, top, score))
        columns = zip(*out, strict=True) if out else [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                         names=["anchor_id", "positive_id", "rank", "negative_id",
                                                "positive_score", "negative_score"])


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST, steps: int = STEPS,
                   id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Mine hard negatives for the rows that satisfy ``is_anchor``.

    A score is the inner product of two vectors cut to whole ``steps``. An anchor's
    ``positives`` are its highest other rows of the same label (``label``, or the
    column of that name). Each comes with the first ``negatives`` rows of other
    labels whose score lies between ``lowest`` and ``highest`` percent of its own.
    Higher scores come first, equal ones by the smaller id.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``. An anchor without positives, and a positive
    without hard negatives, gives no rows; a positive below zero has none. Rows
    without a label take no part, nor do those that ``whole_vectors`` leaves out or
    whose vector has another length than most. Repeated rows count once.
    """
    spark = vectors.sparkSession
    label = F.col("label") if label is None else label
    rows = blocks.whole_vectors(vectors.where(label.isNotNull()), steps, label.cast("long"),
                                F.coalesce(is_anchor, F.lit(False)), id_col=id_col, vector_col=vector_col)
    rows = stored(rows.withColumnsRenamed({"_c0": "label", "_c1": "is_anchor"}), "labelled_vectors")
    size = blocks.common_length(rows)
    if size is None:
        return spark.createDataFrame([], _RESULT)
    rows = rows.where(F.size("vector") == size).withColumn("windows", F.lit(None).cast("array<long>"))
    n_rows, n_anchors = rows.agg(F.count(F.lit(1)), F.count_if("is_anchor")).first()
    groups, parts = -(-n_anchors // blocks.GROUP_QUERIES) or 1, -(-n_rows // blocks.BLOCK_ROWS)
    columns = ["vec_id", "label", "vector", "windows"]
    group = F.pmod(F.xxhash64("vec_id", F.lit(13)), F.lit(groups)).cast("int").alias("group")
    everywhere = rows.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), *columns)

    anchors = rows.where("is_anchor").select(group, *columns)
    near = (blocks.meetings(anchors, everywhere, groups, parts)
            .mapInArrow(partial(_positives, most=positives), _PAIRS))
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    near = stored(near.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") <= positives)
                  .drop("_rank"), "positives")

    windows = near.groupBy("anchor_id").agg(F.collect_list("score").alias("windows"))
    asking = anchors.drop("windows").join(windows, F.col("vec_id") == F.col("anchor_id")).select("group", *columns)
    far = (blocks.meetings(asking, everywhere, groups, parts)
           .mapInArrow(partial(_negatives, most=negatives, low=lowest, high=highest), _PAIRS).distinct())

    pairs = near.withColumn("negative", F.lit(False)).union(far.withColumn("negative", F.lit(True)))
    # At equal scores the positive comes first: a window has to be open before its negatives pass.
    key = F.struct("anchor_id", -F.col("score"), "negative", "other_id")
    return (pairs.withColumn("_key", key).repartition("anchor_id").sortWithinPartitions("_key").drop("_key")
            .mapInArrow(partial(_walk, most=negatives, low=lowest, high=highest), _RESULT))
