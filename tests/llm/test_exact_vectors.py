"""Exact search and hard negatives, held against scoring all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flashtally.llm import exact_search as search
from flashtally.llm import query_blocks
from flashtally.llm.exact_search import exact_search
from flashtally.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string, cell string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: far clusters, many equal ones, zeros, ties, one huge row and odd ones."""
    rng = np.random.default_rng(4)
    vectors = (rng.integers(-4, 5, (12, 6)) * 9.0)[rng.integers(0, 12, 600)] + rng.standard_normal((600, 6)) / 3
    vectors[100:300] = vectors[100]
    vectors[300:320] = 0
    vectors[320:400] = np.round(vectors[320:400])
    vectors[400] = 3e7
    good = [(3 * k, v.tolist(), k % 4 if k % 9 else None, "x", "y") for k, v in enumerate(vectors)]
    odd = [None, [], [float("nan")] * 6, [None] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [1e300] * 6]
    return good, [(5000 + k, v, 1, None, None) for k, v in enumerate(odd)] + [good[5], (None, [1.0] * 6, 1, "", "")]


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(query_blocks, "BLOCK_ROWS", 150)
    monkeypatch.setattr(query_blocks, "STRIP_ROWS", 32)
    monkeypatch.setattr(query_blocks, "GROUP_QUERIES", 16)


def whole(vectors, steps):
    return [[int(np.floor(x * steps)) for x in v] for v in vectors]


def ranked(cut, k):
    """All rows but ``k``: highest score first, then in order of id."""
    scores = [sum(x * y for x, y in zip(cut[k], v, strict=True)) for v in cut]
    return sorted((-s, j) for j, s in enumerate(scores) if j != k)


def test_search_equals_scoring_all_pairs(spark, rows, small_blocks):
    good, odd = rows
    table = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    got = exact_search(table, table.where("vec_id % 15 = 0 or vec_id > 4990"), nearest=7, steps=8, pivots=20,
                       group_queries=16)
    cut = whole([v for _, v, *_ in good], 8)
    expected = [(3 * k, rank, 3 * j, -s) for k in range(0, 600, 5) for rank, (s, j) in enumerate(ranked(cut, k)[:7], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_copies_only_what_groups_need(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((20, 8)) * 100
    points = (centres[np.arange(2000) % 20] + rng.standard_normal((2000, 8))) * 64
    cells = search.Cells(np.zeros((0, 0)), float(np.sqrt((points**2).sum(1).max())))
    cells.pivots = cells.lifted(points[:20], query=False)
    far = search.distances(cells.lifted(points, query=False), cells.pivots)
    cell = far.argmin(1)
    near = np.array([np.sort(far[cell == c, c])[:11] for c in range(20)])
    cells = search.Cells(cells.pivots, cells.length, near, np.array([far[cell == c, c].max() for c in range(20)]))
    for c in range(20):
        least, most = cells.reach(points[cell == c][:30])
        needed = (far[np.arange(2000), cell] >= least[cell]) & (far[np.arange(2000), cell] <= most[cell])
        best = (points[cell == c][:30] @ points.T).argsort(1)[:, -10:]
        assert needed[best].all()
        assert needed.sum() < 1000


def test_hard_negatives_equal_scoring_all_pairs(spark, rows, small_blocks):
    good, odd = rows
    table = spark.createDataFrame(good + odd, SCHEMA).repartition(5)
    got = hard_negatives(table, F.col("vec_id") % 21 == 0, positives=3, negatives=4, steps=8)
    used = [r for r in good if r[2] is not None]
    cut, labels = whole([v for _, v, *_ in used], 8), [r[2] for r in used]
    expected = []
    for k in (k for k, r in enumerate(used) if r[0] % 21 == 0):
        order = ranked(cut, k)
        for top, near in [(-s, j) for s, j in order if labels[j] == labels[k]][:3]:
            hard = [(-s, j) for s, j in order if labels[j] != labels[k] and 30 * top <= -100 * s <= 90 * top][:4]
            expected += [(used[k][0], used[near][0], n, used[j][0], top, s) for n, (s, j) in enumerate(hard, 1)]
    assert any(r[4] == 0 for r in expected)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_products_beyond_exact_doubles():
    a = np.array([[2.0**30 - 1, 2.0**30 - 3], [1.0, -2.0]])
    assert query_blocks.products(a, a).tolist() == [[sum(int(x) * int(y) for x, y in zip(p, q, strict=True)) for q in a]
                                                    for p in a]


def test_tables_without_usable_rows(spark, rows):
    for data in ([], rows[1][:5]):
        none = spark.createDataFrame(data, SCHEMA)
        assert exact_search(none, none).count() == hard_negatives(none, F.lit(True)).count() == 0


def test_fewer_rows_than_wanted(spark):
    few = spark.createDataFrame([(k, [1.0 * k], 0, None, None) for k in range(3)], SCHEMA)
    assert sorted(map(tuple, exact_search(few, few.where("vec_id = 1")).collect())) == [(1, 1, 2, 64 * 128), (1, 2, 0, 0)]
    assert exact_search(few, few.where("false")).count() == 0
    assert hard_negatives(few, F.lit(False)).count() == 0
