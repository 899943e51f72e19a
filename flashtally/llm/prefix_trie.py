"""The tree of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share a path of the tree. Prefixes
are named by hashes that add up turn by turn, so that a conversation of any length
is worked on in pieces.

Totals are found by contracting the tree. Each round rakes off all leaves, adding
their totals to their parents, and compresses unary chains by taking out every
other node of them. After a few rounds nothing is left; the nodes taken out of
chains are then put back, last ones first, and get their totals from the node
below. The number of rounds grows with the logarithm of the tree, not its depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashtally.llm.source_mix import WORD
from flashtally.llm.storage import stored

#: Turns of one conversation that are worked on together, and ids that are joined into one text.
PIECE_TURNS, PIECE_IDS = 4096, 1024



def numbered(turns: DataFrame, group: str, order: list[Column], piece: Column) -> DataFrame:
    """Add ``pos``, the place of each row in its group from 1, piece by piece.

    ``piece`` has to rise with ``order``. Only groups of several pieces need offsets.
    """
    rows = turns.withColumn("_piece", piece)
    sizes = rows.groupBy(group, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    offsets = (sizes.withColumn("_before", F.sum("_n").over(_earlier(group)))
               .where("_before > 0").select(group, "_piece", "_before"))
    place = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(*order))
    return (rows.withColumn("pos", place.cast("long")).join(offsets, [group, "_piece"], "left")
            .withColumn("pos", F.col("pos") + F.coalesce("_before", F.lit(0))).drop("_piece", "_before"))


def _earlier(group: str):
    return Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)


def prefixes(turns: DataFrame) -> DataFrame:
    """Add ``a`` and ``b``, which name the turns up to each one, and ``pa`` and ``pb`` for those before it.

    ``turns`` has ``conv_id, pos, turn_key``. A prefix is the exclusive or of one
    hash per turn and place: 128 bits that pieces of a conversation can add up apart.
    """
    rows = (turns.withColumn("_piece", F.floor(F.col("pos") / PIECE_TURNS))
            .withColumn("_a", F.xxhash64(F.lit(1), "pos", "turn_key")).withColumn("_b", F.xxhash64("turn_key", "pos", F.lit(2))))
    pieces = rows.groupBy("conv_id", "_piece").agg(F.bit_xor("_a").alias("_xa"), F.bit_xor("_b").alias("_xb"))
    earlier = _earlier("conv_id")
    before = (pieces.withColumn("_before_a", F.bit_xor("_xa").over(earlier))
              .withColumn("_before_b", F.bit_xor("_xb").over(earlier)).where("_before_a is not null")
              .select("conv_id", "_piece", "_before_a", "_before_b"))
    upto = Window.partitionBy("conv_id", "_piece").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("a", F.bit_xor("_a").over(upto)).withColumn("b", F.bit_xor("_b").over(upto))
            .join(before, ["conv_id", "_piece"], "left")
            .withColumn("a", F.col("a").bitwiseXOR(F.coalesce("_before_a", F.lit(0))))
            .withColumn("b", F.col("b").bitwiseXOR(F.coalesce("_before_b", F.lit(0)))))
    return (rows.withColumn("pa", F.col("a").bitwiseXOR(F.col("_a"))).withColumn("pb", F.col("b").bitwiseXOR(F.col("_b")))
            .drop("_piece", "_a", "_b", "_before_a", "_before_b"))


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum ``values`` over the subtree of every node of ``tree(node, parent, depth, *values)``.

    The roots have a null parent. Returns ``node`` and the sums, its own included.
    """
    total = lambda: [F.sum(v).alias(f"_{v}") for v in values]
    added = lambda: [(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    live = stored(tree.join(children, "node", "left").select(
        "node", "parent", "depth", F.coalesce("kids", F.lit(0)).alias("kids"), *values), "live_nodes")
    bits = int(live.agg(F.max("depth")).first()[0] or 1).bit_length()
    raked, taken_out = [], []
    while not live.isEmpty():
        leaves = live.where("kids = 0")
        raked.append(leaves.select("node", *values))
        gains = (leaves.where("parent is not null").groupBy(F.col("parent").alias("node"))
                 .agg(F.count(F.lit(1)).alias("_kids"), *total()))
        live = stored(live.where("kids > 0").join(gains, "node", "left").select(
            "node", "parent", "depth", (F.col("kids") - F.coalesce("_kids", F.lit(0))).alias("kids"), *added()), "raked_nodes")

        # Of two neighbours in a chain only the lower one may go. Whose turn it is depends on one bit of the
        # depth, the next one each round: of a chain of consecutive depths half the nodes go every time.
        chosen = ((F.col("kids") == 1) & F.col("parent").isNotNull()
                  & (F.shiftright("depth", len(taken_out) % bits).bitwiseAND(F.lit(1)) == 1))
        only = (live.where("parent is not null").groupBy(F.col("parent").alias("node"))
                .agg(F.count(F.lit(1)).alias("_n"), F.max("node").alias("child"),
                     F.max(chosen).alias("_child_chosen")).where("_n = 1"))
        out = stored(live.where(chosen).join(only, "node").where("not _child_chosen")
                     .select("node", "parent", "child", *values), "chain_nodes")
        taken_out.append(out)
        up = out.groupBy(F.col("parent").alias("node")).agg(*total())
        bridged = out.select(F.col("child").alias("node"), F.col("parent").alias("_parent"))
        live = stored(live.join(out.select("node"), "node", "left_anti")
                      .join(up, "node", "left").join(bridged, "node", "left")
                      .select("node", F.coalesce("_parent", "parent").alias("parent"), "depth", "kids", *added()), "live_nodes")

    known = None
    for leaves, out in zip(reversed(raked), reversed(taken_out), strict=True):
        if known is not None:
            below = known.select(F.col("node").alias("child"), *[F.col(v).alias(f"_{v}") for v in values])
            known = known.union(stored(out.join(below, "child").select("node", *added()), "chain_totals"))
        known = leaves if known is None else known.union(leaves)
    return tree.select("node", *values) if known is None else known


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas; they arrive in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for of, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if of == node:
                digest.update(b"," + text.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = of, hashlib.sha256(text.encode())
        yield _digest_rows(done)
    if digest:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                       pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def ordered_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                  text_col: str = "text") -> DataFrame:
    """The turns of each conversation in order: ``conv_id, pos`` (from 1), ``turn_key, words``.

    Null turn numbers come first. Turns that share a number follow each other by role,
    then text (its first 64 characters, then its digest). Null role and text count as
    empty. Every row is a turn, repeated ones too. Rows without a conversation id are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = stored(turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"), F.substring(text, 1, 64).alias("_head"), F.unhex(F.md5(text)).alias("_text"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    piece = F.coalesce(F.floor(F.col("turn") / PIECE_TURNS), F.lit(-(1 << 62)))
    order = [F.asc_nulls_first("turn"), F.col("role"), F.col("_head"), F.col("_text")]
    key = F.unhex(F.md5(F.concat("_text", F.col("role").cast("binary"))))
    return numbered(rows, "conv_id", order, piece).select("conv_id", "pos", key.alias("turn_key"), "words")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns.

    ``turns`` has ``conv_id, pos, turn_key, words``, places counted from 1 without
    gaps; ``conversations`` lists every ``conv_id``, those without turns too.
    Returns ``conv_id`` (the smallest one that starts so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``
    (ends of the tree below), ``saved_tokens`` (words that need not be processed
    again below when prefixes are shared) and ``ends_sha256`` (a digest of the ids
    that end here, in order). Without conversations there are no rows.
    """
    paths = stored(prefixes(turns), "prefixes")
    nodes = paths.groupBy("pos", "a", "b", "pa", "pb").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
    root = conversations.agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")).where(
        "n_convs > 0").select(F.lit(0).cast("long").alias("pos"), F.lit(0).cast("long").alias("a"),
                              F.lit(0).cast("long").alias("b"), *[F.lit(None).cast("long").alias(c) for c in ("pa", "pb")],
                              "n_convs", "conv_id", F.lit(0).cast("long").alias("words"))
    nodes = stored(nodes.unionByName(root).withColumn("node", F.monotonically_increasing_id()), "nodes")

    above = nodes.select((F.col("pos") + 1).alias("pos"), F.col("a").alias("pa"), F.col("b").alias("pb"),
                         F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = stored(nodes.join(above, ["pos", "pa", "pb"], "left").select(
        "node", "parent", "conv_id", F.col("pos").alias("depth"), "parent_conv_id", "n_convs",
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree")
    children = stored(tree.where("parent is not null").groupBy(F.col("parent").alias("node"))
                      .agg(F.count(F.lit(1)).alias("n_children")), "children")
    leaf = F.col("n_children").isNull().cast("long").alias("n_leaves")
    totals = subtree_totals(tree.join(children, "node", "left").select("node", "parent", "depth", leaf, "saved_tokens"),
                            ["n_leaves", "saved_tokens"])
    return (tree.drop("saved_tokens", "parent").join(children, "node", "left").join(totals, "node")
            .join(ends(paths, conversations, nodes), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def ends(paths: DataFrame, conversations: DataFrame, nodes: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node, in ascending order.

    Ids are first joined in ranges, so that a node where very many end is read as few long texts.
    """
    last = paths.groupBy("conv_id").agg(F.max("pos").alias("pos"), *[F.max_by(c, "pos").alias(c) for c in ("a", "b")])
    nothing = F.lit(0).cast("long")
    last = conversations.join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, nothing).alias(c) for c in ("pos", "a", "b")])
    ranges = (last.withColumn("_range", F.floor(F.col("conv_id") / PIECE_IDS)).groupBy("pos", "a", "b", "_range")
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("_ids")))
    return (ranges.join(nodes.select("pos", "a", "b", "node"), ["pos", "a", "b"]).select("node", "_range", "_ids")
            .repartition("node").sortWithinPartitions("node", "_range").select("node", "_ids")
            .mapInArrow(_digests, "node long, ends_sha256 string"))


def with_shared_starts(turns: DataFrame, conversations: DataFrame, every: int = 20, most: int = 3) -> DataFrame:
    """Let conversations begin with the first turns of the one that heads their range of ids.

    Conversation ``c`` takes the first ``h`` turns of ``c - c % every`` (all if there
    are fewer, none if it is missing) and goes on with its own after its first ``h``;
    ``h`` is the checksum of the id's digits modulo ``most + 1``.
    """
    own = conversations.select("conv_id", (F.col("conv_id") - F.col("conv_id") % every).alias("_first"),
                               (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most + 1)).alias("_taken"))
    starts = stored(turns.where((F.col("pos") <= most) & (F.col("conv_id") % every == 0))
                    .select(F.col("conv_id").alias("_first"), "pos", "turn_key", "words"), "first_turns")
    taken = own.join(starts, "_first").where("pos <= _taken").select("conv_id", "pos", "turn_key", "words")
    there = starts.groupBy("_first").agg(F.max("pos").alias("_there"))
    # How far a conversation's own turns move up is only needed where the first one is too short.
    own = own.join(there, "_first", "left").select(
        "conv_id", "_taken", F.greatest(F.col("_taken") - F.coalesce("_there", F.lit(0)), F.lit(0)).alias("_up"))
    rest = (turns.join(own, "conv_id").where("pos > _taken")
            .select("conv_id", (F.col("pos") - F.col("_up")).alias("pos"), "turn_key", "words"))
    return taken.union(rest)
