"""Jobs on visits, recommendations, silences, offers and merged tables."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from flashtally.operators.companions import companions, met_blocks
from flashtally.operators.gaps import sessions, silences
from flashtally.operators.history import as_of, open_periods, periods
from flashtally.operators.paths import common_paths
from flashtally.operators.quantiles import exact_quantiles
from flashtally.operators.ranges import counted_between
from flashtally.plans import (activity, activity_sql, cells, hits,
                              offers, outages)
from flashtally.streaming import latest_cells, rising, traffic
from tests.oracle import duck_rows


def test_a_gap_of_exactly_the_idle_time_joins(spark):
    rows = [("a", t, x) for t, x in [(-5, "x"), (5, "x"), (15, None), (26, "y"), (26, "y"), (27, "z")]] + [("b", 3, None)]
    df = spark.createDataFrame(rows, "who string, at long, what string")
    got = sorted(map(tuple, sessions(df, "who", "at", 10, ["what"]).collect()))
    assert got == [("a", -5, 15, 3, 1), ("a", 26, 27, 3, 2), ("b", 3, 3, 1, 0)]
    assert sorted(map(tuple, silences(df, "who", "at", 10).collect())) == [("a", 15, 26, 11), ("b", 3, None, 24)]


@pytest.mark.parametrize("least", [2, 4])
def test_common_paths_match_all_subsequences(spark, least):
    rng = np.random.default_rng(5)
    rows = [(v, int(rng.integers(0, 8)), "abcde"[rng.integers(0, 5)]) for v in range(9) for _ in range(3 + 5 * (v < 3))]
    expected = Counter()
    for visit in range(9):
        mine = sorted({(at, x) for v, at, x in rows if v == visit})
        expected.update({tuple(x for _, x in some) for k in (2, 3, 4) for some in combinations(mine, k)
                         if len({at for at, _ in some}) == k})
    got = common_paths(spark.createDataFrame(rows + rows[:5], "v long, at int, x string"), "v", "at", "x", least, 4)
    assert {tuple(r.path): r.visits for r in got.collect()} == {p: n for p, n in expected.items() if n >= least}


def test_companions_do_not_depend_on_blocks(spark):
    rows = [(u, f"t{(u * k) % 23}") for u in range(12) for k in range(20)]
    df = spark.createDataFrame(rows, "u long, t string")
    whole, cut = (sorted(map(tuple, companions(df, "u", "t", 3, block_items=n).collect())) for n in (1000, 4))
    assert whole == cut and len(whole) == 23 * 3


def test_companions_of_odd_rows(spark):
    # made-up rows: users of very different size, repeated rows, missing users and items
    rows = [(f"u{u}", f"t{(u + k * k) % 37}") for u in range(15) for k in range(2 ** (u % 6))]
    rows += rows[:20] + [(None, "t1"), (None, "t2"), ("u1", None), ("u2", None), ("alone", "t99")]
    shared = Counter()
    for u in {u for u, _ in rows if u}:
        mine = {t for v, t in rows if v == u and t}
        shared.update((a, b) for a in mine for b in mine if a != b)
    expected = []
    for a in {a for a, _ in shared}:
        best = sorted((-users, other) for (item, other), users in shared.items() if item == a)[:3]
        expected += [(a, rank, other, -users) for rank, (users, other) in enumerate(best, 1)]
    df = spark.createDataFrame(rows, "u string, t string")
    for size in (4, 128):
        assert sorted(map(tuple, companions(df, "u", "t", 3, block_items=size).collect())) == sorted(expected)
    assert companions(df.limit(0), "u", "t", 3).isEmpty()


def test_similar_users_bring_the_same_pairs_to_one_task(spark):
    seen = spark.range(40 * 60).selectExpr("id % 40 AS _user", "id div 40 AS _item").where("_item < 50 + _user % 10")
    tasks = met_blocks(seen, block_items=8, task_pairs=2000).rdd.glom().collect()
    assert len(tasks) == 1 + sum((50 + u % 10) ** 2 for u in range(40)) // 2 // 2000
    made = [{(min(x, y), max(x, y)) for r in task for x in r._these for y in r._those if x != y} for task in tasks]
    # Each pair of items is counted in one task only, so it is shuffled once and not once per user.
    assert sum(map(len, made)) == len(set().union(*made)) == 59 * 58 // 2


def test_unusable_lines_are_set_aside_and_a_rerun_replaces_its_cells(spark):
    # Made-up log lines.
    def line(user, time, song):
        fields = [""] * 46
        fields[0], fields[28], fields[29] = user, time, song
        return (",".join(fields),)

    rows = [line("7", "2026-11-1108:00:00", "old"), line("7", "2026-11-1109:00:00", ""), line("", "2026-11-1109:00:00", "x"),
            line("7", "2026-13-1109:00:00", "x"), ("7,short",), ("",)]
    cells, rejects = latest_cells.activity_cells(spark.createDataFrame(rows, "line string"))
    assert [(r.row_key, r.qualifier, r.value) for r in cells.collect()] == [("7", "song", "old")]
    assert rejects.count() == 4


@pytest.mark.parametrize("folder", ["sf0001", "odd", "sf001"])
def test_shared_audiences_are_close(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, rows = duck_rows(activity_sql.SHARED_USERS_SQL, tables_dir)
    expected = {(a, b): (either[1], both[1]) for a, b, either, both in rows}
    got = {(r.province_a, r.province_b): r for r in activity.audience_overlap(spark, tables_dir).collect()}
    assert got.keys() == expected.keys() and got
    for pair, (either, both) in expected.items():
        assert abs(got[pair].users_either - either) <= 0.05 * either
        assert abs(got[pair].users_both - both) <= 0.05 * either


def test_periods_follow_the_greatest_offset_known_at_each_moment(spark):
    # made-up events: an older state arrives late, a repeat of the same state, a return to an earlier one
    events = spark.createDataFrame([("a", 1, 5, "x"), ("a", 2, 3, "late"), ("a", 3, 6, "x"), ("a", 4, 7, None),
                                    ("a", 4, 8, "y"), ("a", 9, 9, "x"), ("b", 1, 1, None)], "k string, t long, o long, s string")
    got = sorted(map(tuple, periods(events, "k", "t", "o", ["s"]).collect()))
    assert got == [("a", 1, 4, "x"), ("a", 4, 9, "y"), ("a", 9, None, "x"), ("b", 1, None, None)]


def test_open_periods_match_looking_at_every_moment(spark):
    # made-up spans: members come and go, some at the same moment, with equal and missing values
    spans = [("g", k % 9, 10 * (k // 9) + k % 4, None if k >= 36 and k % 2 else 10 * (k // 9) + 4 + k % 5, k % 3 > 0,
              None if k % 7 == 0 else k % 5) for k in range(45)] + [("h", 1, 5, 6, True, 2)]
    table = spark.createDataFrame(spans, "group string, member long, since long, until long, counts boolean, value long")
    stretches = open_periods(table)
    moments = spark.createDataFrame([(g, t) for g in "ghi" for t in range(60)], "group string, t long")
    for slot in (7, 1000):
        for r in as_of(moments, stretches, "group", "t", slot, (0, 59)).collect():
            there = [s for s in spans if s[0] == r.group and s[2] <= r.t and (s[3] is None or r.t < s[3])]
            best = min(((s[5], s[1]) for s in there if s[4] and s[5] is not None), default=(None, None))
            assert (r.members or 0, r.counted or 0, r.lowest, r.lowest_member) == (len(there), sum(s[4] for s in there), *best)


def test_quantiles_of_skewed_groups_are_exact(spark):
    # made-up values: a large group with many equal values, a tiny one, a null group
    values = [("big", float((k * k) % 977 if k % 3 else 5)) for k in range(5000)] + [("one", 3.0), (None, 1.0), (None, 2.0), ("one", None)]
    table = spark.createDataFrame(values, "name string, v double")
    got = {r.name: (r.q1, r.q3) for r in exact_quantiles(table, ["name"], "v", {"q1": 0.25, "q3": 0.75}, 50).collect()}
    for name, quartiles in got.items():
        ordered = sorted(v for n, v in values if n == name and v is not None)
        assert quartiles == tuple(ordered[-(-len(ordered) * k // 4) - 1] for k in (1, 3))
    assert len(got) == 3


def test_counts_between_moments(spark):
    times = [(k * 7) % 100 for k in range(300)] + [-30, 205]
    ranges = [(0, a, b) for a in (-40, -1, 0, 33, 99) for b in (0, 34, 100, 300) if a <= b]
    got = counted_between(spark.createDataFrame(ranges, "x int, a long, b long"), "a", "b",
                          spark.createDataFrame([(t,) for t in times], "t long"), "t", 10, "n").collect()
    assert sorted(map(tuple, got)) == sorted((x, a, b, sum(a <= t < b for t in times)) for x, a, b in ranges)


def test_counts_between_missing_and_repeated_moments(spark):
    # made-up rows: events without a time, many at one time, a range that comes twice, ranges without a start or an end
    events = spark.createDataFrame([(t,) for t in [None, None, 5, 12, 31] + [14] * 50], "t long")
    ranges = spark.createDataFrame([(1, 12, 15), (1, 12, 15), (2, 14, 14), (3, None, 9), (4, 9, None), (5, 13, 99)], "x int, a long, b long")
    got = lambda events: sorted((r.x, r.n) for r in counted_between(ranges, "a", "b", events, "t", 10, "n").collect() if r.n is not None)
    assert got(events) == [(1, 51), (1, 51), (2, 0), (5, 51)]
    assert got(events.limit(0)) == [(1, 0), (1, 0), (2, 0), (5, 0)]
    assert counted_between(ranges, "a", "b", events, "t", 10, "n").where("n IS NULL").count() == 2


@pytest.mark.parametrize("job", [outages.hits_during_silences])
def test_silences_go_through_the_logs_once(spark, odd, job):
    # What is needed several times comes from the tables written on the way, not from decoding a log again.
    assert not [f for f in job(spark, odd).inputFiles() if "_log.parquet" in f]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_influence_solves_the_equations(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    _, rows = duck_rows(activity_sql.TITLE_STEPS_SQL, tables_dir)
    titles = sorted({a for a, _, _ in rows})
    place = {title: k for k, title in enumerate(titles)}
    links = np.zeros((len(titles), len(titles)))
    for a, b, users in rows:
        if b is not None:
            links[place[a], place[b]] = users[1]
    into = links.sum(0)
    passed = np.where(into > 0, links / np.maximum(into, 1), 1 / len(titles))
    exact = np.linalg.solve(np.eye(len(titles)) - 0.85 * passed, np.full(len(titles), 0.15 / len(titles)))
    got = {r.title: r for r in activity.title_influence(spark, tables_dir).collect()}
    assert sorted(got) == titles
    assert [got[t].leads_to for t in titles] == (links > 0).sum(1).tolist()
    assert np.allclose([got[t].score for t in titles], exact, rtol=5e-4, atol=0)
