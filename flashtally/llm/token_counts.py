"""Token counts under a unigram vocabulary, shared along a trie of words.

A word's count is the number of pieces in its likeliest segmentation. Distinct
words in sorted order are a depth-first walk through the trie of their prefixes:
the forward scores of a prefix are computed when the walk enters it and used by
every word below it. The count is stored where a word ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.llm.words import as_bytes, slices

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Words whose counts a task remembers at a time.
REMEMBERED = 400_000


def unigram_scores(model: bytes) -> tuple[dict[str, float], float]:
    """Log probabilities of a vocabulary's pieces, and that of a single byte.

    The vocabulary orders its pieces by use; their probabilities follow Zipf's
    law, one over the rank. Control pieces take no part, and every byte of a
    character outside the vocabulary costs as much as the last rank.
    """
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [k for k in range(vocabulary.get_piece_size())
              if not (vocabulary.is_control(k) or vocabulary.is_unknown(k) or vocabulary.is_byte(k))]
    pieces.sort(key=lambda k: (-vocabulary.get_score(k), k))
    total = log(sum(1 / r for r in range(1, len(pieces) + 2)))
    scores = {vocabulary.id_to_piece(k): -log(r) - total for r, k in enumerate(pieces, 1)}
    return scores, -log(len(pieces) + 1) - total


def trie_counts(words: Iterable[str], scores: dict[str, float], byte_score: float) -> dict[str, int]:
    """Pieces in the likeliest segmentation of each word; of equally likely ones, the fewest pieces.

    ``best[d]`` and ``count[d]`` belong to the prefix of length ``d`` at which
    the walk stands.
    """
    longest = max(map(len, scores))
    best, count, before, out = [0.0], [0], "", {}
    for word in sorted(words):
        shared, most = 0, min(len(word), len(before))
        while shared < most and word[shared] == before[shared]:
            shared += 1
        del best[shared + 1:], count[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode())
            top, pieces = best[end - 1] + size * byte_score, count[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None:
                    score += best[start]
                    if score > top or score == top and count[start] + 1 < pieces:
                        top, pieces = score, count[start] + 1
            best.append(top)
            count.append(pieces)
        out[word], before = count[-1], word
    return out


def _count(batches: Iterator[pa.RecordBatch], model, text_at: int) -> Iterator[pa.RecordBatch]:
    scores, byte_score = unigram_scores(model.value)
    known: dict[bytes, int] = {}
    for batch in batches:
        texts, totals = as_bytes(batch.column(text_at)), []
        for a, b in slices(texts):
            words = [Counter(t.split()) for t in texts[a:b]]
            new = set().union(*words) - known.keys()
            if len(known) > REMEMBERED:
                known, new = {}, set().union(*words)
            marked = {WORD_START + w.decode(): w for w in new}
            known |= {marked[w]: n for w, n in trie_counts(marked, scores, byte_score).items()}
            totals += [sum(known[w] * n for w, n in c.items()) for c in words]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(totals, dtype=np.int64))],
                                         names=[*batch.schema.names, "_tokens"])


def token_counts(docs: DataFrame, model_path: str, text_col: str = "text",
                 count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    Words are runs of bytes other than ``\\x20`` and ``\\x09-\\x0D``. Null, empty
    and blank texts have no tokens. A column already called ``count_col`` is
    replaced; all others stay as they are.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = docs.select("*", F.lit(0).cast("long").alias("_tokens")).schema
    counted = docs.mapInArrow(partial(_count, model=model, text_at=docs.columns.index(text_col)), schema)
    return counted.select(*[c for c in docs.columns if c != count_col], F.col("_tokens").alias(count_col))
