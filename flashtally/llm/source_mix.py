"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all rates at which its documents
could be taken to reach it, entropy balancing picks those with the smallest relative
entropy against taking each document once. They are exponentially tilted by size: a
document of ``z`` times the average size has the rate ``exp(x * z)``, at most 2.
Newton's method finds each source's multiplier ``x`` from the convex dual; every step
sums over all documents, grouped by size, for all sources side by side.

Rates are then rounded into copies. Every document gets the whole part of its rate.
One more copy goes to documents in a fixed random order, those with a larger rest
earlier on the whole, while they fit into what the source still lacks; several
passes fill what is left with ever smaller documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashtally.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
#: Steps end when every source is this close to its target.
NEWTON_STEPS, EXACT = 60, 1e-6
PASSES, BUCKETS = 4, 4096


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST_COPIES) -> DataFrame:
    """Add ``no`` and ``target`` to ``source, source_size``.

    Sources in the order of their code points, null last, take the ``weights`` in
    turn. They share ``share`` times all words; no target exceeds ``most`` times
    its source, and what is above goes to the others by weight. Sorted by the
    level at which they fill up, the sources filled first fix the level of the rest.
    """
    every = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("no") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(most))
    up_to = Window.orderBy("_fills", "no").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("_full").over(up_to), F.lit(0.0))) \
        / (F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(up_to), F.lit(0.0)))
    return (sources.withColumn("no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
            .withColumn("_weight", weight).withColumn("_full", full).withColumn("_fills", full / weight)
            .withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_fills") >= F.col("_level"), F.struct("_fills", "no", "_level")))
                        .over(every)["_level"])
            .withColumn("target", F.least("_full", F.coalesce(F.col("_level") * F.col("_weight"), "_full")))
            .select("no", "source", "source_size", "target"))


def _rate() -> Column:
    return F.least(F.exp(F.col("x") * F.col("size") / F.col("mean")), F.lit(float(MOST_COPIES)))


def multipliers(plan: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``mean`` (words of a document) and ``x`` to the sources of ``plan(no, source_size, target, ...)``.

    ``sizes`` has ``no, size, docs``. A step that leaves the interval known to hold the
    solution is replaced by its middle.
    """
    known = sizes.groupBy("no").agg(F.sum("docs").alias("_docs"), F.min("size").alias("_least"))
    mean = F.col("source_size") / F.col("_docs")
    # Beyond these bounds even the smallest document is taken in full, or practically never.
    plan = stored(plan.join(known, "no", "left").withColumn("mean", mean).withColumn("x", F.lit(0.0))
                  .withColumn("_low", -60 * F.col("mean") / F.col("_least"))
                  .withColumn("_high", F.col("mean") / F.col("_least")).drop("_docs", "_least"), "mix_multipliers")
    for _ in range(NEWTON_STEPS):
        words = F.col("docs") * F.col("size")
        slope = F.when(_rate() < MOST_COPIES, words * _rate() * F.col("size") / F.col("mean")).otherwise(0.0)
        sums = sizes.join(plan.select("no", "mean", "x"), "no").groupBy("no").agg(
            F.sum(words * _rate()).alias("_sum"), F.sum(slope).alias("_slope"))
        off = F.col("_sum") - F.col("target")
        done = F.coalesce(F.abs(off) <= EXACT * F.col("target"), F.lit(True))
        low, high = F.when(off < 0, F.col("x")).otherwise(F.col("_low")), F.when(off > 0, F.col("x")).otherwise(F.col("_high"))
        step = F.col("x") - off / F.col("_slope")
        middle = (F.col("_low") + F.col("_high")) / 2
        plan = (plan.join(sums, "no", "left").withColumn("_done", done).withColumns({"_low": low, "_high": high})
                .withColumn("_next", F.when(F.col("_slope") > 0, step))
                .withColumn("_next", F.when((F.col("_next") > F.col("_low")) & (F.col("_next") < F.col("_high")), F.col("_next"))
                            .otherwise(middle))
                .withColumn("x", F.when(F.col("_done"), F.col("x")).otherwise(F.col("_next"))))
        plan = stored(plan.drop("_sum", "_slope", "_next"), "mix_multipliers")
        if plan.where("not _done").isEmpty():
            break
        plan = plan.drop("_done")
    return plan.drop("_low", "_high", "_done")


def _place(k: int) -> Column:
    """The place of a document in the order of pass ``k``; in the first one larger rests come earlier."""
    chance = F.pmod(F.xxhash64("_id", "size", F.lit(k)), F.lit(1 << 20)) / F.lit(1 << 20)
    return F.floor((chance + 1 - (F.col("rate") - F.col("base") if k == 0 else F.lit(0.0))) / 2 * BUCKETS)


def _more(passes: int) -> Column:
    """Whether a document got another copy in one of the first passes."""
    took = [(F.col("size") <= F.col(f"room{k}")) & (_place(k) < F.col(f"cut{k}")) for k in range(passes)]
    return (F.col("base") < MOST_COPIES) & (F.col("size") > 0) & reduce(Column.__or__, took, F.lit(False))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, id_col: str = "doc_id",
          text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Add to each document how often the mix takes it.

    New columns: ``size`` (words), ``source_size``, ``target`` (of its source),
    ``rate`` and ``copies`` (0 to 2); columns already called so are replaced.
    Null and blank texts have size 0 and are taken once. Documents without a source
    form a source. Copies depend on id and size alone: runs agree, and repeated rows
    are treated alike.
    """
    new = ["size", "source_size", "target", "rate", "copies"]
    docs = docs.select(*[c for c in docs.columns if c not in new], F.col(id_col).alias("_id"),
                       F.col(source_col).alias("_source"),
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = stored(docs.select("_id", "_source", "size"), "sizes")
    by_size = stored(sizes.groupBy(F.col("_source").alias("source"), "size").agg(F.count(F.lit(1)).alias("docs")), "size_counts")
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    plan = stored(targets(totals, weights, share), "mix_targets")
    of = plan.select("no", F.col("source").alias("_of"))
    by_size = stored(by_size.where("size > 0").join(of, F.col("source").eqNullSafe(F.col("_of"))).select("no", "size", "docs"),
                     "size_counts")
    plan = multipliers(plan, by_size)

    rated = lambda df: df.withColumn("rate", F.when(F.col("size") > 0, _rate()).otherwise(1.0)).withColumn("base", F.floor(F.col("rate") + 1e-9))
    whole = rated(by_size.join(plan.select("no", "mean", "x"), "no")).groupBy("no").agg(
        F.sum(F.col("base") * F.col("size") * F.col("docs")).alias("_whole"))
    plan = (plan.join(whole, "no", "left")
            .withColumn("room0", F.col("target") - F.coalesce("_whole", F.lit(0))).drop("_whole"))
    for k in range(PASSES):
        plan = stored(plan, "mix_plan")
        open_ = (rated(sizes.join(plan, F.col("_source").eqNullSafe(F.col("source"))))
                 .where((F.col("base") < MOST_COPIES) & ~_more(k) & (F.col("size") > 0) & (F.col("size") <= F.col(f"room{k}"))))
        sums = open_.groupBy("no", _place(k).alias("place")).agg(F.sum("size").alias("words"),
                                                                 F.first(f"room{k}").alias("room"))
        taken = (sums.withColumn("words", F.sum("words").over(Window.partitionBy("no").orderBy("place")))
                 .where("words <= room").groupBy("no").agg((F.max("place") + 1).alias(f"cut{k}"),
                                                           F.max("words").alias("_taken")))
        plan = (plan.join(taken, "no", "left").withColumn(f"cut{k}", F.coalesce(f"cut{k}", F.lit(0)))
                .withColumn(f"room{k + 1}", F.col(f"room{k}") - F.coalesce("_taken", F.lit(0))).drop("_taken"))
    rule = stored(plan.withColumnsRenamed({"source": "_from"}), "mix_plan")
    copies = F.col("base") + _more(PASSES).cast("long")
    return (rated(docs.join(rule, F.col("_source").eqNullSafe(F.col("_from"))))
            .withColumn("copies", copies.cast("int"))
            .select(*[c for c in docs.columns if c not in ("_id", "_source", "size")], *new))


def repeated(docs: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    return docs.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy")
