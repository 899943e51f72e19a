"""Ranking texts by how well they answer short queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flashtally.operators.ranking import top_n
from flashtally.sinks.folder import delivered

#: How soon repeats of a word stop counting, and how much longer texts are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75
DIGITS = 6
#: Scores that differ by less may be equal once rounded.
MARGIN = 2 * 10.0 ** -DIGITS
#: Queries with more known words than this are compared with single texts.
SHARED_WORDS = 8


def words_of(text: Column | str) -> Column:
    """Runs of letters and numbers of any script, in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}]+)")), F.lower)


def best_texts(texts: DataFrame, queries: DataFrame, n: int) -> DataFrame:
    """The ``n`` most relevant of ``texts(doc_id, text)`` for each query: ``query, rank, doc_id, score``.

    Relevance is BM25: rare words count more, repeats less and less, and long texts
    are marked down. Texts without a word of the query never appear; equal scores go
    by the smaller id.

    Queries and texts that share words are not paired one by one. A text answers a
    query through the set of words they share, and only the ``n`` best texts of each
    set can be among the query's best. So every set of words that some query has is
    ranked once, for all queries that contain it, and a query then picks from the
    short lists of its sets. Queries of more than ``SHARED_WORDS`` known words have
    too many sets; their rarest words give a score to beat, and only texts that can
    reach it are scored for them.
    """
    asked = queries.select("query").distinct().select("query", F.explode(F.array_distinct(words_of("query"))).alias("word"))
    known = delivered(word_gains(texts, asked.select("word").distinct()), "search_words")
    single = known.select("doc_id", "has", F.posexplode("has").alias("_at", "_w")).select(
        F.array("_w.word").alias("set"), "doc_id", F.col("_w.gain").alias("total"), F.col("_w.n").alias("_n"),
        F.slice("has", F.col("_at") + 2, F.size("has")).alias("rest"))
    best_of_word = best_of_sets(single.drop("rest"), n)
    limits = best_of_word.groupBy(F.col("set")[0].alias("word"), "_n").agg(
        F.max("total").alias("top"), F.when(F.count(F.lit(1)) == n, F.min("total")).otherwise(0.0).alias("floor"))
    forms = delivered(asked.join(limits, "word").groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct("_n", "word", "top", "floor"))).alias("_w")).select(
        "query", F.col("_w.word").alias("words"), F.col("_w.top").alias("tops"),
        F.array_max("_w.floor").alias("floor")), "search_queries")

    sets = useful_sets(forms.drop("query").dropDuplicates(["words"]))
    wanted = delivered(sets.select("set").distinct(), "search_sets")
    lists = delivered(ranked_sets(single.drop("_n"), wanted, n), "search_lists")
    found = sets.join(lists, "set").groupBy("words", "doc_id").agg(F.max("score").alias("score"))
    best = top_n(found, ["words"], "score", ["doc_id"], n)
    if not forms.where(F.size("words") > SHARED_WORDS).isEmpty():
        long = F.size("words") > SHARED_WORDS
        best = best.where(~long).unionByName(
            best_for_long(known, forms.where(long).select("words", "tops").dropDuplicates(["words"]), best.where(long), n))
    return forms.select("query", "words").join(best, "words").select("query", F.col("rank").cast("int"), "doc_id", "score")


def word_gains(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """``doc_id, has``: what each asked ``word`` adds to a text's score, words of the fewest texts (``n``) first."""
    split = texts.select("doc_id", words_of(F.coalesce("text", F.lit(""))).alias("_words")).select(
        "doc_id", "_words", F.size("_words").alias("_length"))
    every, mean = split.agg(F.count(F.lit(1)), F.avg("_length")).first()
    found = delivered(split.select("doc_id", "_length", F.explode("_words").alias("word"))
                      .join(asked, "word", "left_semi")
                      .groupBy("doc_id", "_length", "word").agg(F.count(F.lit(1)).alias("_f")), "search_counts")
    in_texts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(every) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    marked = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("_length") / F.lit(mean or 1.0))
    gain = rarity * (SATURATION + 1) * F.col("_f") / (F.col("_f") + marked)
    return (found.join(in_texts, "word").select("doc_id", "word", "n", gain.alias("_gain")).repartition("doc_id")
            .groupBy("doc_id", "word", "n").agg(F.sum("_gain").alias("gain"))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "word", "gain"))).alias("has")))


def best_of_sets(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` best texts for each ``set``, by rounded ``total``."""
    return top_n(rows.withColumn("score", F.round("total", DIGITS)), ["set"], "score", ["doc_id"], n).drop("rank")


def useful_sets(forms: DataFrame) -> DataFrame:
    """``words, set``: the sets of a query's rarest words through which a text can reach the query's ``floor``.

    ``floor`` is a score that enough texts reach by one word alone, ``tops`` the most each word can add.
    """
    size = F.least(F.size("words"), F.lit(SHARED_WORDS))
    masks = F.sequence(F.lit(1), (F.pow(F.lit(2), size) - 1).cast("int"))
    chosen = lambda column: F.filter(F.slice(column, 1, SHARED_WORDS), lambda _, i: F.getbit("_mask", i) == 1)
    reach = F.aggregate(chosen("tops"), F.lit(0.0), lambda a, x: a + x)
    return (forms.withColumn("_mask", F.explode(masks))
            .where(reach + MARGIN >= F.col("floor")).select("words", chosen("words").alias("set")))


def ranked_sets(single: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """``set, doc_id, score``: the ``n`` best texts that hold all words of each ``wanted`` set.

    Sets grow word by word, rarest first, so a text only meets sets whose first words it holds.
    """
    longest = wanted.agg(F.max(F.size("set"))).first()[0] or 1
    steps = (wanted.select("set", F.explode(F.sequence(F.lit(1), F.size("set"))).alias("_i")).where("_i > 1")
             .groupBy(F.slice("set", 1, F.col("_i") - 1).alias("set"))
             .agg(F.collect_set(F.element_at("set", F.col("_i"))).alias("_next")))
    steps = delivered(steps, "search_steps")
    level, lists = single, []
    for size in range(1, longest + 1):
        if size > 1:
            grown = (level.join(steps.where(F.size("set") == size - 1), "set")
                     .withColumn("_word", F.explode(F.array_intersect("rest.word", "_next")))
                     .withColumn("_at", F.array_position("rest.word", F.col("_word")).cast("int")))
            level = delivered(grown.select(
                F.array_append("set", F.col("_word")).alias("set"), "doc_id",
                (F.col("total") + F.element_at("rest", F.col("_at"))["gain"]).alias("total"),
                F.slice("rest", F.col("_at") + 1, F.size("rest")).alias("rest")), "search_level")
        lists.append(best_of_sets(level.drop("rest").join(wanted, "set", "left_semi"), n).select("set", "doc_id", "score"))
    return reduce(DataFrame.unionByName, lists)


def best_for_long(known: DataFrame, forms: DataFrame, so_far: DataFrame, n: int) -> DataFrame:
    """The ``n`` best texts for long queries, given the best by their rarest words (``so_far``).

    The words that add least can't reach the score to beat even together; a text must hold one of the others.
    """
    beat = so_far.groupBy("words").agg(F.when(F.count(F.lit(1)) == n, F.min("score")).otherwise(0.0).alias("_beat"))
    lightest = Window.partitionBy("words").orderBy("_w.tops", "_w.words").rowsBetween(Window.unboundedPreceding, 0)
    needed = (forms.join(beat, "words").select("words", "_beat", F.explode(F.arrays_zip("words", "tops")).alias("_w"))
              .withColumn("_sum", F.sum("_w.tops").over(lightest)).where(F.col("_sum") + MARGIN >= F.col("_beat"))
              .select("words", F.col("_w.words").alias("word")))
    shared = F.filter("has", lambda x: F.array_contains("words", x["word"]))
    total = F.aggregate(shared, F.lit(0.0), lambda a, x: a + x["gain"])
    scores = (known.select("doc_id", "has", F.explode("has.word").alias("word")).join(needed, "word")
              .select("words", "doc_id", F.round(total, DIGITS).alias("score")).distinct())
    return top_n(scores, ["words"], "score", ["doc_id"], n)
