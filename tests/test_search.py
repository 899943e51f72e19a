"""Ranking texts for queries; all texts are made up."""

import math
from collections import Counter

import numpy as np

from flashtally.operators import search


def scored_one_by_one(texts, queries, n):
    split = [(doc_id, Counter((text or "").split())) for doc_id, text in texts]
    mean = sum(c.total() for _, c in split) / len(split)
    having = Counter(w for _, c in split for w in c)
    out = set()
    for query in set(queries):
        scores = []
        for doc_id, c in split:
            shared = sorted(set(query.split()) & set(c))
            score = sum(math.log(1 + (len(split) - having[w] + 0.5) / (having[w] + 0.5)) * 2.2 * c[w]
                        / (c[w] + 1.2 * (0.25 + 0.75 * c.total() / mean)) for w in shared)
            if shared:
                scores.append((-round(score, 6), doc_id is not None, doc_id or ""))
        out |= {(query, rank, doc_id if known else None, -score) for rank, (score, known, doc_id) in
                enumerate(sorted(scores)[:n], 1)}
    return out


def test_short_and_long_queries_match_scoring_every_pair(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(40)]
    pick = lambda most: " ".join(words[int(40 * x ** 2)] for x in rng.random(int(rng.integers(1, most))))
    texts = [(f"d{i:03}", pick(30)) for i in range(150)]
    texts += [("e" + doc_id, text) for doc_id, text in texts[:40]] + [(None, pick(9)), ("none", None), ("blank", "")]
    queries = [pick(6) for _ in range(60)] + [pick(40) for _ in range(25)] + ["unknown", "", texts[0][1]]
    got = search.best_texts(spark.createDataFrame(texts, "doc_id string, text string"),
                            spark.createDataFrame([(q,) for q in queries], "query string"), 3).collect()
    expected = scored_one_by_one(texts, queries, 3)
    assert len(got) == len(expected)
    near = {(q, rank): (doc_id, score) for q, rank, doc_id, score in expected}
    assert all(near[r["query"], r["rank"]][0] == r["doc_id"] and abs(near[r["query"], r["rank"]][1] - r["score"]) < 2e-6
               for r in got)
