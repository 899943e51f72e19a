"""Language-model scores from a lattice of subwords.

Every way to cut a word, with the space before it, into pieces of an existing
vocabulary counts: a forward recursion in log space sums the probabilities of
all segmentations. The pieces start with the probabilities that their ranks
imply and are then re-estimated from the distinct words of the training
documents (forward-backward, a few rounds). Each of them counts once, since the
pieces are there for words not seen yet, which are like rare ones. A word seen in training is an edge of the
lattice as a whole too, with the share of training tokens that it has; the
smaller the vocabulary seen so far, the more weight whole words get.

A document is a sequence of words and one end. Words are counted over all
documents, so the table of words grows with the corpus. To score documents, the
most frequent words are looked up in tasks and all others are joined.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm.byte_pairs import read_ranks
from flashtally.llm.storage import stored
from flashtally.llm.words import Words, as_bytes, mixed, slices

ROUNDS = 2
#: Words that every task looks up by itself, 24 bytes each; the rest are joined.
FREQUENT = 1 << 18
#: Bytes of words whose pieces are looked up at once.
WINDOW = 1 << 18
#: Edges a layer that arrays are worth their overhead for.
FEW = 32
_SHIFT = 46
_IN_WORD = re.compile(rb" ?[^ \t\n\x0b\x0c\r]*")


def _keys(eights: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes at each position; ``eights`` has the 8 bytes from every position on."""
    keys = mixed(np.full(len(at), size, dtype=np.uint64))
    for k in range(0, size, 8):
        keys = mixed(keys ^ (eights[at + k] & np.uint64((1 << 8 * min(size - k, 8)) - 1)))
    return keys


def _eights(data: bytes) -> np.ndarray:
    return np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))


class Pieces:
    """Log probabilities of pieces, found by their bytes; the last one ends a word.

    Words are read with the space before them, so pieces that begin with a space
    can start a word. Pieces with other white space are in no word.
    """

    def __init__(self, tokens: list[bytes]):
        kept = [(rank, token) for rank, token in enumerate(tokens) if token and _IN_WORD.fullmatch(token)]
        self.tokens = [token for _, token in kept]
        sizes = np.array([len(token) for token in self.tokens])
        starts = np.cumsum(sizes) - sizes
        eights = _eights(b"".join(self.tokens) + bytes(8))
        keys = np.empty(len(kept), dtype=np.uint64)
        self.sizes = np.unique(sizes).tolist()
        for size in self.sizes:
            keys[sizes == size] = _keys(eights, starts[sizes == size], size)
        self.ids = keys.argsort()
        self.keys = keys[self.ids]
        # Most positions begin no piece; these tables rule them out by the first bits of their hash.
        self.some, self.longer = np.zeros((2, 1 << 64 - _SHIFT), dtype=bool)
        self.some[keys >> np.uint64(_SHIFT)] = True
        self.longer[_keys(eights, starts[sizes > 8], 8) >> np.uint64(_SHIFT)] = True
        share = 1 / (np.array([rank for rank, _ in kept]) + 1.0)
        self.scores = np.log(np.concatenate([share / share.sum() * 0.8, [0.2]]))

    def edges(self, eights: np.ndarray, first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and number of every piece that begins at positions ``first`` to ``last``."""
        at, found, short = np.arange(first, last), [], True
        for size in self.sizes:
            if short and size > 8:
                at, short = at[self.longer[_keys(eights, at, 8) >> np.uint64(_SHIFT)]], False
            keys = _keys(eights, at, size)
            rows = np.flatnonzero(self.some[keys >> np.uint64(_SHIFT)])
            place = np.minimum(np.searchsorted(self.keys, keys[rows]), len(self.keys) - 1)
            hit = self.keys[place] == keys[rows]
            begin = at[rows[hit]]
            found.append((begin, begin + size, self.ids[place[hit]]))
        begin, end, ids = (np.concatenate(part) for part in zip(*found, strict=True))
        return begin, end, ids


def _add_one_by_one(reached: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray) -> None:
    """The sums of :func:`_add_paths` for sorted edges, in plain floats: faster where few edges share a layer."""
    first = int(min(source.min(), target.min()))
    last = int(max(source.max(), target.max())) + 1
    values = reached[first:last].tolist()
    for a, b, w in zip((source - first).tolist(), (target - first).tolist(), weight.tolist(), strict=True):
        high, low = values[a] + w, values[b]
        if high < low:
            high, low = low, high
        if low > -math.inf:
            high += math.log1p(math.exp(low - high))
        values[b] = high
    reached[first:last] = values


def _add_paths(reached: np.ndarray, source: np.ndarray, target: np.ndarray, weight: np.ndarray, layer: np.ndarray) -> None:
    """Sum up, in log space, what reaches every target over its edges.

    ``layer`` belongs to the targets: sources lie in lower layers, which are complete before they are used.
    """
    order = np.lexsort((target, layer))
    source, target, weight, layer = source[order], target[order], weight[order], layer[order]
    if len(layer) and len(layer) < FEW * np.count_nonzero(np.diff(layer)):
        _add_one_by_one(reached, source, target, weight)
        return
    new = np.flatnonzero(np.concatenate([[True], target[1:] != target[:-1]])[:len(target)])
    nodes, layer, new = target[new], layer[new], np.append(new, len(target))
    bounds = [*np.flatnonzero(np.concatenate([[True], layer[1:] != layer[:-1]])[:len(layer)]).tolist(), len(nodes)]
    for a, b in pairwise(bounds):
        to, lo, hi = nodes[a:b], new[a], new[b]
        sums = np.logaddexp.reduceat(reached[source[lo:hi]] + weight[lo:hi], new[a:b] - lo)
        reached[to] = np.logaddexp(reached[to], sums)


def lattice(words: list[bytes], pieces: Pieces, counts: np.ndarray | None = None):
    """Log probability of each word over all segmentations.

    With ``counts`` also the expected uses of every piece, by the backward
    recursion. Pieces are looked up at all positions at once and summed up over
    one position of all words after the other. A word of any length is worked
    on in windows, so that only its sums are held as a whole.
    """
    data = b"".join(b" " + word + b"\n" for word in words)
    n, eights = len(data), _eights(data + b"\n" * (pieces.sizes[-1] + 8))
    sizes = np.array([len(word) + 2 for word in words])
    starts = np.cumsum(sizes) - sizes
    ends = starts + sizes - 1
    depth = np.arange(n) - np.repeat(starts, sizes)
    windows = [(a, min(a + WINDOW, n)) for a in range(0, n, WINDOW)]
    forward = np.full(n, -np.inf)
    forward[starts] = 0.0
    for window in windows:
        begin, end, ids = pieces.edges(eights, *window)
        _add_paths(forward, begin, end, pieces.scores[ids], depth[end])
    total = forward[ends]
    if counts is None:
        return total + pieces.scores[-1], None
    uses = np.zeros(len(pieces.scores))
    uses[-1] = counts.sum()
    backward = np.full(n, -np.inf)
    backward[ends] = 0.0
    for window in reversed(windows):
        begin, end, ids = pieces.edges(eights, *window)
        _add_paths(backward, end, begin, pieces.scores[ids], -depth[begin])
        word = np.searchsorted(starts, begin, side="right") - 1
        share = np.exp(forward[begin] + pieces.scores[ids] + backward[end] - total[word])
        uses += np.bincount(ids, share * counts[word], minlength=len(uses))
    return total + pieces.scores[-1], uses


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each slice with their counts in training and in all documents."""
    for batch in batches:
        texts, train = as_bytes(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False).astype(float)
        for a, b in slices(texts, 16 << 20):
            words = Words(texts[a:b])
            keys, first, number, n = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
            seen = np.bincount(number, np.repeat(train[a:b], np.diff(words.bounds)), minlength=len(keys))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array([words.word(k) for k in first], pa.binary()),
                 pa.array(seen.astype(np.int64)), pa.array(n)], names=["key", "word", "seen", "n"])


def _uses(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(pieces.value.scores))
    for batch in batches:
        words, counts = batch.column(0).to_pylist(), batch.column(1).to_numpy().astype(float)
        for a, b in slices(words, WINDOW):
            total += lattice(words[a:b], pieces.value, counts[a:b])[1]
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["piece", "uses"])


def _word_scores(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(1).to_pylist()
        for a, b in slices(words, WINDOW):
            scores = lattice(words[a:b], pieces.value)[0] / np.log(10)
            yield pa.RecordBatch.from_arrays([*(batch.column(k)[a:b] for k in (0, 2, 3)), pa.array(scores)],
                                             names=["key", "seen", "n", "lattice"])


_PARTS = "row long, doc_id long, training boolean, n_tokens long, n_known long, base double, score double, " \
         "keys array<long>, times array<int>"


def _sums(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Per document the sums over frequent words, and its other words with their counts."""
    known, seen, base, score = frequent.value
    for batch in batches:
        texts = as_bytes(batch.column(3))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            keys = words.hashes().view(np.int64)
            doc = np.repeat(np.arange(b - a), np.diff(words.bounds))
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys if len(known) else np.zeros(len(keys), dtype=bool)
            at, by = at[hit], doc[hit]
            sums = [np.bincount(by, v[at], minlength=b - a) for v in (seen, base, score)] if len(known) \
                else [np.zeros(b - a)] * 3
            doc, keys = doc[~hit], keys[~hit]
            order = np.lexsort((keys, doc))
            doc, keys = doc[order], keys[order]
            new = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (keys[1:] != keys[:-1])])) \
                if len(keys) else np.zeros(0, dtype=np.int64)
            times = np.diff(np.concatenate([new, [len(keys)]])).astype(np.int32)
            ends = pa.array(np.searchsorted(doc[new], np.arange(b - a + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                *(batch.column(k)[a:b] for k in range(3)), pa.array(np.diff(words.bounds) + 1),
                pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                pa.ListArray.from_arrays(ends, pa.array(keys[new])), pa.ListArray.from_arrays(ends, pa.array(times))],
                names=["row", "doc_id", "training", "n_tokens", "n_known", "base", "score", "keys", "times"])


def least_frequent(words: DataFrame, most: int) -> int:
    """The smallest count ``n`` that no more than ``most`` words reach.

    Few different counts occur, so that the words themselves need not be ranked.
    """
    counts = words.groupBy("n").count().orderBy(F.desc("n")).limit(most + 1).toArrow()
    n, reached = counts.column(0).to_numpy(), np.cumsum(counts.column(1).to_numpy())
    kept = np.searchsorted(reached, most, side="right")
    return int(n[kept - 1]) if kept else int(max(n, default=0)) + 1


def lattice_scores(docs: DataFrame, ranks_path: str, training: str, id_col: str = "doc_id",
                   text_col: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Score whole texts; rows whose boolean column ``training`` is true teach the model.

    Returns one row per input row: ``doc_id, training, n_tokens`` (words and one
    end), ``n_known`` (tokens that training has), ``train_tokens`` (all tokens in
    training), ``base_score`` (log10 probability under add-one word counts) and
    ``score`` (under the lattice). Null, empty and blank texts consist of the end
    alone. Rows without an id are scored too. Without training rows the pieces
    keep the probabilities that their ranks imply.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    words = stored(docs.select("text", "training").mapInArrow(
        _word_counts, "key long, word binary, seen long, n long")
        .groupBy("key").agg(F.min("word").alias("word"), F.sum("seen").alias("seen"), F.sum("n").alias("n")), "words")
    ends = docs.where("training").count()
    totals = words.agg(F.sum("seen"), F.sum((F.col("seen") > 0).cast("long"))).first()
    n_tokens, n_distinct = (totals[0] or 0) + ends, (totals[1] or 0) + (ends > 0)

    pieces = Pieces(read_ranks(ranks_path))
    for _ in range(rounds if n_tokens > ends else 0):
        shared = spark.sparkContext.broadcast(pieces)
        uses = words.where("seen > 0").select("word", F.lit(1)).mapInArrow(
            partial(_uses, pieces=shared), "piece long, uses double").groupBy("piece").agg(F.sum("uses")).toArrow().to_pandas()
        # A small count for every piece keeps each text possible.
        counts = np.full(len(pieces.scores), 1e-3)
        counts[uses.iloc[:, 0]] += uses.iloc[:, 1]
        pieces.scores = np.log(counts / counts.sum())
    shared = spark.sparkContext.broadcast(pieces)
    scored = words.select("key", "word", "seen", "n").mapInArrow(
        partial(_word_scores, pieces=shared), "key long, seen long, n long, lattice double")
    new = float(max(n_distinct, 1))
    whole = F.log10((F.col("seen") + F.lit(new) * F.pow(F.lit(10.0), "lattice")) / F.lit(n_tokens + new))
    # Far below the smallest double the lattice's logarithm is used as it is.
    scored = stored(scored.withColumn("score", F.when((F.col("seen") > 0) | (F.col("lattice") > -250), whole)
                                      .otherwise(F.col("lattice") + float(np.log10(new / (n_tokens + new)))))
                    .withColumn("base", F.log10((F.col("seen") + 1) / F.lit(float(n_tokens + n_distinct + 1)))),
                    "word_scores")
    top = scored.where(F.col("n") >= least_frequent(scored, FREQUENT)).select("key", "seen", "base", "score")
    top = top.toArrow().to_pandas().sort_values("key")
    frequent = spark.sparkContext.broadcast((top["key"].to_numpy(), (top.seen > 0).to_numpy(dtype=float),
                                             top.base.to_numpy(), top.score.to_numpy()))
    parts = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "training", "text")
                   .mapInArrow(partial(_sums, frequent=frequent), _PARTS), "document_parts")
    rest = (parts.select("row", F.explode(F.arrays_zip("keys", "times")).alias("_w"))
            .select("row", F.col("_w.keys").alias("key"), F.col("_w.times").alias("times"))
            .join(scored.select("key", "seen", "base", "score"), "key")
            .groupBy("row").agg(F.sum(F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("_known"),
                                F.sum(F.col("times") * F.col("base")).alias("_base"),
                                F.sum(F.col("times") * F.col("score")).alias("_score")))
    end_base = float(np.log10((ends + 1) / (n_tokens + n_distinct + 1)))
    end_score = float(np.log10((ends + 1) / (n_tokens + new + 1)))
    sums = parts.drop("keys", "times").join(rest, "row", "left")
    plus = lambda name: F.col(name) + F.coalesce(f"_{name}", F.lit(0.0))
    return sums.select("doc_id", "training", "n_tokens",
                       (F.col("n_known") + F.coalesce("_known", F.lit(0)) + int(ends > 0)).cast("long").alias("n_known"),
                       F.lit(n_tokens).cast("long").alias("train_tokens"),
                       (plus("base") + end_base).alias("base_score"), (plus("score") + end_score).alias("score"))
