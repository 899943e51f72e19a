"""Operators on embeddings, held against comparing all pairs."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from flashtally.llm import near_vectors as near
from flashtally.llm.near_vectors import near_vectors
from flashtally.llm.vector_search import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    base = rng.standard_normal((400, 16))
    base[50:90] = base[50] + 0.05 * rng.standard_normal((40, 16))
    base[100:130] = base[100]
    base[130:140] = 3 * base[100]
    vectors = [v.astype(np.float32).tolist() for v in base]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    return [(k, v, k) for k, v in enumerate(vectors + odd)]


def test_links_match_all_pairs(spark, rows):
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame([*rows, rows[3]], SCHEMA)).collect()}
    good = np.array([v for _, v, _ in rows[:400]])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    assert len(got) == len(rows)
    assert [got[k].n_links for k in range(400)] == linked.sum(1).tolist()
    assert all(got[k].component_id == k and got[k].kept and got[k].n_links == 0 for k in range(400, len(rows)))
    assert {got[k].component_id for k in range(100, 140)} == {100}


def test_compared_pairs_grow_little_faster_than_rows():
    rng, met = np.random.default_rng(4), []
    for n in (1000, 4000):
        tables, projections = near.table_plan(n)
        vectors = pa.array(rng.standard_normal((n, 32)).tolist())
        batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([1] * n), vectors], names=["vector_key", "copies", "v"])
        hashed, = near._hash(iter([batch]), tables, projections, near.STEP)
        buckets = np.stack(hashed.column(3).to_numpy(zero_copy_only=False))
        sizes = [np.unique(table, return_counts=True)[1] for table in buckets.T]
        met.append(sum((k * (k - 1)).sum() for k in sizes) / n)
    assert met[1] < 1.6 * met[0]
    plans = [near.table_plan(10**k) for k in range(10)]
    assert plans == sorted(plans) and plans[9][0] < 400


def test_search_finds_nearest(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    got = vector_search(table, table.where("vec_id % 20 = 0")).collect()
    good = np.array([v for _, v, _ in rows[:400]])
    scores, hits = good @ good.T, 0
    for query in range(0, 400, 20):
        order = sorted((k for k in range(400) if k != query), key=lambda k: (-scores[query, k], k))[:20]
        mine = sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21)) and query not in {r.vec_id for r in mine}
        assert np.allclose([r.score for r in mine], [scores[query, r.vec_id] for r in mine])
        hits += len({r.vec_id for r in mine} & set(order))
    assert {r.query_id for r in got} == set(range(0, 400, 20)) and hits >= 0.9 * 400


def test_search_finds_nearest_among_very_different_lengths(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((20_000, 32)) * np.exp(2 * rng.standard_normal((20_000, 1)))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(20_000), "embedding": base.tolist()}))
    asked = np.arange(0, 20_000, 50)
    got = vector_search(table, table.where("vec_id % 50 = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    scores = base[asked] @ base.T
    scores[np.arange(len(asked)), asked] = -np.inf
    nearest = np.argpartition(-scores, 20, axis=1)[:, :20]
    hits = sum(len(got[query] & set(row)) for query, row in zip(asked, nearest.tolist(), strict=True))
    assert hits >= 0.97 * nearest.size


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_vectors(none).count() == vector_search(none, none).count() == 0
