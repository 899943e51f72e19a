"""Items that the same users have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashtally.operators.ranking import top_n
from flashtally.sinks.folder import delivered

#: Items of one user that are paired with each other in one piece of work, and users who share a piece.
BLOCK_ITEMS, BLOCK_USERS = 128, 128
#: Pairs that one task makes, and so the most counts that it can hold.
TASK_PAIRS = BLOCK_USERS * BLOCK_ITEMS ** 2


def met_blocks(seen: DataFrame, block_items: int = BLOCK_ITEMS, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Deal out distinct rows of ``_user, _item`` as pairs of blocks: ``_a, _b, _these, _those``.

    The number of a user's blocks is a power of two, so users of similar size have the
    same blocks. Up to about ``BLOCK_USERS`` of them bring the same two blocks to one task,
    where most of their pairs are the same. There is a task for every ``task_pairs`` pairs.
    """
    sizes = seen.groupBy("_user").agg(F.count(F.lit(1)).alias("_n"))
    halvings = F.greatest(F.lit(0), F.ceil(F.log2(F.col("_n") / F.lit(block_items))))
    sizes = sizes.withColumn("_blocks", F.pow(F.lit(2), halvings).cast("int"))
    # One row per number of blocks, so a few dozen at most.
    levels = delivered(sizes.groupBy("_blocks").agg(F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_USERS)).alias("_groups"),
                                                    F.sum(F.col("_n") * F.col("_n") / 2).alias("_pairs")), "user_sizes")
    tasks = 1 + int((levels.agg(F.sum("_pairs")).first()[0] or 0) / task_pairs)
    users = sizes.join(F.broadcast(levels), "_blocks").select(
        "_user", "_blocks", F.pmod(F.xxhash64("_user"), "_groups").alias("_group"))
    blocks = (seen.join(users, "_user")
              .groupBy("_user", "_blocks", "_group", F.pmod(F.xxhash64("_item"), "_blocks").alias("_block"))
              .agg(F.collect_list("_item").alias("_items")))
    a = blocks.select("_user", "_blocks", "_group", F.col("_block").alias("_a"), F.col("_items").alias("_these"))
    b = blocks.select("_user", F.col("_block").alias("_b"), F.col("_items").alias("_those"))
    return a.join(b, "_user").where("_a <= _b").repartition(tasks, "_blocks", "_group", "_a", "_b").select(
        "_a", "_b", "_these", "_those")


def companions(seen: DataFrame, user: str, item: str, n: int, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For each item the ``n`` others that most of its users also have: ``item, rank, other, users``.

    Equal numbers take separate ranks, smaller item first. Every user counts. The
    items of a user with very many are dealt out in blocks, and blocks meet in
    pairs, so that such a user's pairs are made by many tasks. Each pair is made
    once and counted before the shuffle. There are far more pairs than items, so
    pairs consist of numbers, which are given in the order of the items.
    """
    seen = delivered(seen.select(F.col(user).alias("_user"), F.col(item).alias("_name")).distinct(), "seen_items")
    names = delivered(seen.select("_name").distinct().orderBy("_name")
                      .select("_name", F.monotonically_increasing_id().alias("_item")), "item_numbers")
    met = met_blocks(seen.join(names, "_name").select("_user", "_item"), block_items)
    pairs = (met.select("_a", "_b", "_those", F.explode("_these").alias("_this"))
             .select("_a", "_b", "_this", F.explode("_those").alias("_that")).where("_a < _b OR _this < _that")
             .groupBy(F.least("_this", "_that").alias("_low"), F.greatest("_this", "_that").alias("_high"))
             .agg(F.count(F.lit(1)).alias("users")))
    both = F.explode(F.array(F.struct(F.col("_low").alias("item"), F.col("_high").alias("other")),
                             F.struct(F.col("_high").alias("item"), F.col("_low").alias("other"))))
    ranked = top_n(pairs.select(both.alias("_p"), "users").select("_p.*", "users"), ["item"], "users", ["other"], n)
    named = lambda number, name: names.select(F.col("_item").alias(number), F.col("_name").alias(name))
    return (ranked.join(named("item", "_a"), "item").join(named("other", "_b"), "other")
            .select(F.col("_a").alias("item"), F.col("rank").cast("int"), F.col("_b").alias("other"), "users"))
