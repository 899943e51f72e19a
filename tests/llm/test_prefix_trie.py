"""The prefix tree, held against walking every conversation."""

import hashlib
import zlib
from collections import defaultdict

import numpy as np
import pytest

from flashtally.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, pos string, node int"


def made_up_turns() -> list:
    """Invented dialogues: shared starts, a long one, copies, null and repeated turns, gaps in the ids."""
    rng = np.random.default_rng(9)
    rows = []
    for conv in [*range(0, 60), 81, 85, 100, 101]:
        for turn in range(int(rng.integers(1, 7)) if conv != 40 else 90):
            text = ["hello there", "how are  you", "", None, "x " * 40][rng.integers(0, 5)] if turn < 3 else f"t{turn} {conv % 7}"
            rows.append((conv, turn, ["user", "assistant", None][turn % 3], text, "p", 1))
    for conv in range(200, 230):
        rows += [(conv, None, "system", "same", "p", 1), (conv, 5, "user", "same words here", "p", 1)]
    return [*rows, rows[3], (7, 0, "user", "zz", "p", 1), (7, 0, "user", "aa", "p", 1), (None, 1, "user", "no id", "p", 1)]


def expected_tree(rows: list) -> list:
    own = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    members, end = defaultdict(list), defaultdict(list)
    for conv in sorted(own):
        taken = zlib.crc32(str(conv).encode()) % 4
        path = tuple(own.get(conv - conv % 20, [])[:taken] + own[conv][taken:])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        end[path].append(str(conv))
    below = lambda path: [p for p in members if p[:len(path)] == path]
    children = lambda path: [p for p in members if len(p) == len(path) + 1 and p[:-1] == path]
    return sorted((ids[0], len(path), members[path[:-1]][0] if path else -1, len(ids), len(children(path)),
                   sum(not children(p) for p in below(path)),
                   sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below(path) if p),
                   hashlib.sha256(",".join(end[path]).encode()).hexdigest()) for path, ids in members.items())


def built(turns):
    names = turns.select("conv_id").where("conv_id is not null").distinct()
    rows = trie.prefix_trie(trie.with_shared_starts(trie.ordered_turns(turns), names), names).collect()
    return sorted(tuple(-1 if v is None else v for v in r) for r in rows)


@pytest.mark.parametrize("piece", [4, 4096])
def test_tree_equals_walking_every_conversation(spark, monkeypatch, piece):
    monkeypatch.setattr(trie, "PIECE_TURNS", piece)
    monkeypatch.setattr(trie, "PIECE_IDS", piece)
    rows = made_up_turns()
    assert built(spark.createDataFrame(rows, SCHEMA).repartition(4)) == expected_tree(rows)


def test_totals_of_chains_stars_and_forests(spark):
    up = {k: k - 1 for k in range(1, 70)} | {k: 30 for k in range(100, 140)} | {0: None, 500: None, 501: 500}
    depth = lambda k: 0 if up[k] is None else 1 + depth(up[k])
    tree = spark.createDataFrame([(k, p, depth(k), k % 5 + 1) for k, p in up.items()],
                                 "node long, parent long, depth long, weight long")
    sums = defaultdict(int)
    for k in up:
        at = k
        while at is not None:
            sums[at] += k % 5 + 1
            at = up[at]
    assert dict(map(tuple, trie.subtree_totals(tree, ["weight"]).collect())) == dict(sums)


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert built(none) == []
    names = spark.createDataFrame([(4,), (12,)], "conv_id long")
    root, = trie.prefix_trie(trie.ordered_turns(none), names).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,12").hexdigest())
