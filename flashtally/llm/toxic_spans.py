"""Toxic spans and document scores from a linear-chain conditional random field.

Fitting takes documents with a toxic mark:

1. Tokens are described by their word and its first bytes. Descriptions that
   come up in toxic documents far more often than in others are cues, each with
   a weight of evidence. Counts cover all marked documents; toxic ones in which a
   description stands between the same two words count once, so that near copies
   of one document don't make cues of all its words. The table of cues
   grows with them: tasks look up the most frequent cues by themselves, all
   others are joined.
2. Cue tokens of toxic documents are labelled toxic, all other tokens clean. A
   two-state random field is fitted to such label sequences of whole documents,
   taken from a bounded sample of toxic and one of clean documents, each weighted
   by the documents that it stands for.

Scoring runs the forward and backward recursions over whole documents. Between
cues all tokens look alike, so their transition matrix is raised to a power
instead of being applied token by token. A document's score is the largest
marginal probability among its tokens, and likely toxic tokens are its spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashtally.llm.storage import stored
from flashtally.llm.words import Words, as_bytes, mixed, slices

#: Lengths of the word beginnings that serve as descriptions, in bytes.
BEGINNINGS = (4, 5, 6)
#: A cue comes up in so many toxic documents at least, however many there are ...
LEAST_DOCS = 3
#: ... with this log-likelihood ratio and this log ratio of document shares.
LEAST_RATIO, LEAST_EVIDENCE = 18.0, 4.0
#: Cues that every task looks up by itself, 16 bytes each; the rest are joined.
FREQUENT = 1 << 18
#: Size of the bit tables that tell tasks which descriptions can matter.
FILTER_BITS = 1 << 26
#: Documents that the random field is fitted to, at most: half of them toxic, half clean.
SAMPLE_DOCS = 4000
THRESHOLD = 0.3


def descriptions(words: Words) -> np.ndarray:
    """One row of keys per token: its word, then its beginnings; 0 where there is none."""
    words.trim()
    return np.stack([words.hashes(), *(np.where((b := words.beginnings(k)) > 0, mixed(b + np.uint64(k)), 0)
                                       for k in BEGINNINGS)], axis=1).view(np.int64)


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit table of fixed size that has a bit set for every ``cue``, and by chance for a few other keys."""
    bit = F.col("cue").bitwiseAND(FILTER_BITS - 1)
    found = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cue & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[found["at"].to_numpy()] = found["bits"].to_numpy()
    return table


def _passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return table[(keys & (FILTER_BITS - 1)) >> 6] >> (keys & 63) & 1 == 1


def _document_counts(batches: Iterator[pa.RecordBatch], only) -> Iterator[pa.RecordBatch]:
    """In how many documents each description comes up."""
    for batch in batches:
        texts = as_bytes(batch.column(0))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            keys = descriptions(words)
            docs = np.repeat(np.arange(b - a), np.diff(words.bounds))[:, None] + np.zeros_like(keys)
            keep = keys != 0 if only is None else (keys != 0) & _passes(only.value, keys)
            found, number = np.unique(keys[keep], return_inverse=True)
            counts = np.bincount(np.unique(number * (b - a) + docs[keep]) // (b - a), minlength=len(found))
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], names=["cue", "n"])


def _contexts(batches: Iterator[pa.RecordBatch], only) -> Iterator[pa.RecordBatch]:
    """The words around the first place of each description in each document, as one key."""
    for batch in batches:
        texts = as_bytes(batch.column(0))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            keys = descriptions(words)
            around = np.concatenate([[0], keys[:, 0], [0]])
            around = mixed(around[:-2].view(np.uint64)).view(np.int64) ^ around[2:]
            token, kind = np.nonzero((keys != 0) & _passes(only.value, keys))
            doc = np.searchsorted(words.bounds, token, side="right") - 1
            first = np.unique(np.stack([doc, keys[token, kind]], axis=1), axis=0, return_index=True)[1]
            yield pa.RecordBatch.from_arrays([pa.array(keys[token, kind][first]), pa.array(around[token[first]])],
                                             names=["cue", "around"])


def _strengths(keys: np.ndarray, cues: np.ndarray, evidence: np.ndarray) -> np.ndarray:
    """The evidence of each key; 0 for those that are not among the ordered cues."""
    if not len(cues):
        return np.zeros(keys.shape)
    at = np.minimum(np.searchsorted(cues, keys), len(cues) - 1)
    return np.where(cues[at] == keys, evidence[at], 0.0)


@dataclass
class Model:
    """The most frequent cues in order with their evidence, and the random field's weights.

    ``table`` has all cues (``cue, evidence``) if there are more.
    """

    cues: np.ndarray
    evidence: np.ndarray
    weights: np.ndarray
    table: DataFrame | None = None

    def events(self, words: Words, joined: pa.Array | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Tokens that are cues, with the strongest evidence for each; ``joined`` has the texts' other cues."""
        keys = descriptions(words)
        strength = _strengths(keys, self.cues, self.evidence)
        if joined is not None:
            cues, evidence = (v.to_numpy(zero_copy_only=False) for v in joined.flatten().flatten())
            cues, first = np.unique(cues, return_index=True)
            strength = np.maximum(strength, _strengths(keys, cues, evidence[first]))
        strength = strength.max(axis=1)
        rows = np.flatnonzero(strength)
        return rows, strength[rows]


def _other_keys(batches: Iterator[pa.RecordBatch], model: Model, among) -> Iterator[pa.RecordBatch]:
    """Descriptions of each document that may be cues and are not in the model's own table."""
    for batch in batches:
        texts = as_bytes(batch.column(1))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            keys = descriptions(words)
            token, kind = np.nonzero((keys != 0) & _passes(among.value, keys)
                                     & (_strengths(keys, model.cues, model.evidence) == 0))
            doc = np.searchsorted(words.bounds, token, side="right") - 1
            pairs = np.unique(np.stack([doc, keys[token, kind]], axis=1), axis=0)
            yield pa.RecordBatch.from_arrays([batch.column(0)[a:b].take(pa.array(pairs[:, 0])), pa.array(pairs[:, 1])],
                                             names=["_id", "cue"])


def _with_other_cues(docs: DataFrame, model: Model, text_col: str) -> DataFrame:
    """Add ``_joined``, the cues of each document that tasks can't look up by themselves."""
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_id"), "*"), "documents")
    among = docs.sparkSession.sparkContext.broadcast(_filter(model.table))
    keys = rows.select("_id", text_col).mapInArrow(
        partial(_other_keys, model=replace(model, table=None), among=among), "_id long, cue long")
    found = keys.join(model.table, "cue").groupBy("_id").agg(F.collect_list(F.struct("cue", "evidence")).alias("_joined"))
    return rows.join(found.hint("merge"), "_id", "left").drop("_id")


class Chains:
    """Documents as rows of cue tokens: the tokens before each cue, its evidence, the tokens after the last."""

    def __init__(self, bounds: np.ndarray, events: np.ndarray, evidence: np.ndarray):
        n = len(bounds) - 1
        doc = np.searchsorted(bounds, events, side="right") - 1
        self.counts = np.bincount(doc, minlength=n)
        self.place = np.arange(len(events)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.doc = doc
        before = np.where(self.place > 0, np.concatenate([[0], events[:-1] + 1]) if len(events) else 0, bounds[doc])
        width = max(self.counts.max(initial=0), 1)
        self.gaps, self.evidence = np.zeros((n, width)), np.zeros((n, width))
        self.gaps[doc, self.place] = events - before
        self.evidence[doc, self.place] = evidence
        last = bounds[:-1].copy()
        np.maximum.at(last, doc, events + 1)
        self.after = bounds[1:] - last

    def run(self, weights: np.ndarray, labels: np.ndarray | None = None,
            marginals: bool = True) -> tuple[np.ndarray, np.ndarray | None]:
        """Log partition sums, and marginal probabilities of the cue tokens to be toxic.

        ``weights``: of a toxic token in general, of a cue, of its evidence, and
        of the steps clean-toxic, toxic-clean and toxic-toxic. With ``labels``
        only that label sequence is summed.
        """
        other, cue, strength, enter, leave, stay = weights
        step = np.exp(np.array([[0.0, enter], [leave, stay]]))
        idle = step * np.array([1.0, np.exp(other)] if labels is None else [1.0, 0.0])
        roots, vectors = np.linalg.eig(idle)
        inverse = np.linalg.inv(vectors)
        top = np.abs(roots).max()

        def pass_idle(state, n, backwards=False):
            powers = (roots / top)[None, :] ** n[:, None]
            if backwards:
                return ((state @ inverse.T) * powers) @ vectors.T
            return ((state @ vectors) * powers) @ inverse

        n, width = self.gaps.shape
        emit = np.stack([np.ones((n, width)), np.exp(other + cue + strength * self.evidence)], axis=2)
        if labels is not None:
            emit *= np.stack([1 - labels, labels], axis=2)
        state, total = np.tile([1.0, 0.0], (n, 1)), (self.gaps.sum(axis=1) + self.after) * np.log(top)
        forward = np.zeros((n, width, 2))
        for k in range(width):
            on = self.counts > k
            new = (pass_idle(state[on], self.gaps[on, k]) @ step) * emit[on, k]
            size = new.sum(axis=1, keepdims=True)
            total[on] += np.log(size[:, 0])
            state[on] = forward[on, k] = new / size
        total += np.log(pass_idle(state, self.after).sum(axis=1))
        if not marginals:
            return total, None
        state, toxic = pass_idle(np.ones((n, 2)), self.after, True), np.zeros((n, width))
        for k in range(width - 1, -1, -1):
            on = self.counts > k
            both = forward[on, k] * state[on]
            toxic[on, k] = both[:, 1] / both.sum(axis=1)
            new = pass_idle((state[on] * emit[on, k]) @ step.T, self.gaps[on, k], True)
            state[on] = new / new.sum(axis=1, keepdims=True)
        return total, toxic[self.doc, self.place]


def fit_weights(chains: Chains, toxic: np.ndarray, stands_for: np.ndarray) -> np.ndarray:
    """Maximise the penalised likelihood of the token labels by Newton's method; it has a single maximum.

    ``stands_for`` is the number of documents that each one of the sample
    represents. The penalty is held against the toxic ones among them, so that it
    doesn't outweigh them where they are rare.
    """
    labels = np.where(chains.evidence > 0, toxic[:, None], 0.0)
    shares = stands_for / (stands_for @ toxic)

    def loss(w):
        return shares @ (chains.run(w, marginals=False)[0] - chains.run(w, labels, marginals=False)[0]) + 1e-3 * (w * w).sum()

    weights, steps = np.array([-6.0, 3.0, 0.5, -1.0, 0.0, 0.0]), np.eye(6) * 1e-3
    here = loss(weights)
    for _ in range(40):
        up, down = (np.array([loss(weights + sign * d) for d in steps]) for sign in (1, -1))
        slope, bend = (up - down) / 2e-3, np.diag((up + down - 2 * here) / 1e-6)
        for i in range(6):
            for j in range(i):
                bend[i, j] = bend[j, i] = (loss(weights + steps[i] + steps[j]) - up[i] - up[j] + here) / 1e-6
        roots, axes = np.linalg.eigh(bend)
        move, size = axes @ (axes.T @ slope / np.maximum(roots, 1e-4)), 1.0
        move *= min(1.0, 2.0 / max(np.abs(move).max(), 1e-12))
        while size > 1e-3 and not (there := loss(weights - size * move)) < here:
            size /= 2
        if size <= 1e-3:
            break
        weights, before, here = weights - size * move, here, there
        if before - here < 1e-6:
            break
    return weights


def fit(marked: DataFrame, text_col: str = "text", toxic_col: str = "toxic", sample_docs: int = SAMPLE_DOCS,
        frequent: int = FREQUENT) -> Model:
    """Fit cues and weights to documents marked 1 (toxic) or 0; rows with another mark are ignored.

    Exact copies count once, as toxic if any copy is marked so. Without toxic documents or cues the model finds nothing.
    """
    marked = marked.select(F.col(text_col).alias("text"), F.col(toxic_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    marked = stored(marked.groupBy(F.xxhash64("text").alias("_key")).agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")), "marked_documents")
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    nothing = Model(np.zeros(0, dtype=np.int64), np.zeros(0), np.zeros(6))
    if not n_toxic:
        return nothing

    def count(mark: int, name: str, only=None) -> DataFrame:
        texts = marked.where(F.col("toxic") == mark).select("text")
        return texts.mapInArrow(partial(_document_counts, only=only), "cue long, n long").groupBy("cue").agg(
            F.sum("n").cast("double").alias(name))

    def telling(counts: DataFrame) -> DataFrame:
        a, b = F.col("a"), F.col("b")
        mean = (a + b) / (n_toxic + n_clean)
        evidence = F.log((a + 0.5) / (n_toxic + 1)) - F.log((b + 0.5) / (n_clean + 1))
        ratio = 2 * (a * F.log(a / (mean * n_toxic)) + b * F.log(F.greatest(b, F.lit(1e-9)) / (mean * max(n_clean, 1))))
        return counts.withColumn("evidence", evidence).where(
            (a >= LEAST_DOCS) & (F.col("evidence") >= LEAST_EVIDENCE) & (ratio >= LEAST_RATIO))

    share = marked.sparkSession.sparkContext.broadcast
    often = stored(count(1, "a").where(F.col("a") >= LEAST_DOCS), "toxic_counts")
    clean = count(0, "b", share(_filter(often)))
    likely = stored(telling(often.join(clean, "cue", "left").fillna(0.0, ["b"])), "likely_cues")
    apart = (marked.where("toxic = 1").select("text")
             .mapInArrow(partial(_contexts, only=share(_filter(likely))), "cue long, around long").distinct()
             .groupBy("cue").agg(F.count("*").cast("double").alias("a")))
    cues = stored(telling(likely.select("cue", "b").join(apart, "cue"))
                  .select("cue", "evidence", (F.col("a") + F.col("b")).alias("n")), "cues")
    top = cues.orderBy(F.desc("n"), "cue").limit(frequent).select("cue", "evidence").toPandas().sort_values("cue")
    if top.empty:
        return nothing
    model = Model(top.cue.to_numpy(), top.evidence.to_numpy(), np.zeros(6),
                  cues.select("cue", "evidence") if cues.count() > len(top) else None)
    draw = lambda mark: marked.where(F.col("toxic") == mark).orderBy("_key").select("text", "toxic").limit(sample_docs // 2)
    sample = draw(1).union(draw(0))
    if model.table is not None:
        sample = _with_other_cues(sample, model, "text")
    parts = sample.mapInArrow(partial(_events, model=replace(model, table=None)),
                              "n long, toxic int, at array<long>, evidence array<double>")
    rows = parts.collect()
    bounds = np.concatenate([[0], np.cumsum([r.n for r in rows])]).astype(np.int64)
    at = np.array([first + k for first, r in zip(bounds, rows, strict=False) for k in r["at"]], dtype=np.int64)
    chains = Chains(bounds, at, np.array([e for r in rows for e in r.evidence]))
    toxic = np.array([r.toxic for r in rows])
    drawn = np.bincount(toxic, minlength=2)
    model.weights = fit_weights(chains, toxic.astype(float), (np.array([n_clean, n_toxic]) / np.maximum(drawn, 1))[toxic])
    return model


def _joined(batch: pa.RecordBatch, a: int, b: int) -> pa.Array | None:
    return batch.column("_joined")[a:b] if "_joined" in batch.schema.names else None


def _events(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Documents reduced to their lengths and cues."""
    for batch in batches:
        texts = as_bytes(batch.column(0))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            rows, evidence = model.events(words, _joined(batch, a, b))
            ends = np.searchsorted(rows, words.bounds).astype(np.int32)
            doc = np.searchsorted(words.bounds, rows, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(np.diff(words.bounds)), batch.column(1)[a:b],
                pa.ListArray.from_arrays(pa.array(ends), pa.array(rows - words.bounds[doc])),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(evidence))], names=["n", "toxic", "at", "evidence"])


_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _score(batches: Iterator[pa.RecordBatch], model: Model, text_at: int, threshold: float) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        texts = as_bytes(batch.column(text_at))
        for a, b in slices(texts):
            words = Words(texts[a:b])
            rows, evidence = model.events(words, _joined(batch, a, b))
            chains = Chains(words.bounds, rows, evidence)
            toxic = chains.run(model.weights)[1] if len(rows) else np.zeros(0)
            score, spans = np.zeros(b - a), [[] for _ in range(b - a)]
            np.maximum.at(score, chains.doc, toxic)
            for k in np.flatnonzero(toxic >= threshold):
                doc, row = chains.doc[k], rows[k]
                text, first = texts[a + doc], words.firsts[doc]
                start = len(text[:words.starts[row] - first].decode())
                size = len(text[words.starts[row] - first:words.ends[row] - first].decode())
                spans[doc].append({"start": start, "end": start + size})
            yield pa.RecordBatch.from_arrays([*(c[a:b] for c in batch.columns), pa.array(score), pa.array(spans, kind)],
                                             names=[*batch.schema.names, "_score", "_spans"])


def toxic_spans(docs: DataFrame, model: Model, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans`` (offsets in characters of likely toxic words) to each document.

    Null, empty and blank texts score 0 and have no spans, as do texts without
    cues. Columns already called so are replaced; all others stay as they are.
    """
    names = [c for c in docs.columns if c not in ("score", "spans")]
    if model.table is not None:
        docs = _with_other_cues(docs, model, text_col)
    schema = T.StructType([*docs.schema.fields, T.StructField("_score", T.DoubleType()), T.StructField("_spans", _SPANS)])
    work = partial(_score, model=replace(model, table=None), text_at=docs.columns.index(text_col), threshold=threshold)
    return docs.mapInArrow(work, schema).select(*names, F.col("_score").alias("score"), F.col("_spans").alias("spans"))
