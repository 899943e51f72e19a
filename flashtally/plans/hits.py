"""Jobs over the book-hit topic export (``hit_log``).

Every job reads the envelope columns it needs, dedupes records on
``(topic, partition, offset)`` and works on the hit item, the record value as
UTF-8 text exactly as written. Rankings break equal counts by item ascending
(binary order), each taking its own place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import times
from flashtally.operators.keyed import last_window_counts, running_max_before
from flashtally.operators.ranking import leaderboard, top_n
from flashtally.operators.windows import sliding_counts, sliding_top_n, tumbling_counts
from flashtally.session import scratch_dir
from flashtally.sinks.folder import delivered
from flashtally.sources import topics
from flashtally.streaming.state import BatchTable
from flashtally.tables import read_table

# The live board: 600 s windows sliding by 5 s, top 3 (the ranking as coded).
BOARD_SIZE_S = 600
BOARD_SLIDE_S = 5
BOARD_TOP_N = 3
# The stated requirement: clicks over the last hour, refreshed every 5 s.
HOURLY_SIZE_S = 3600
# Fixed hash name of the hash-field export.
HASH_NAME = "HASH_NAME"
# Start of the replay, and the per-partition start shift of the offset read.
REPLAY_FROM = "2026-11-11 00:00:00"
START_OFFSET_SHIFT = 1000
MAIN_TOPIC = "book-hits"
NUMBERED_TOPIC_PATTERN = "book-hits-[0-9]+"
# A hit is late when stamped more than this before an earlier offset.
LATE_AFTER_MS = 5000


def _hit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hit_log")


def hit_items(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """Deduplicated hits with a value, as ``item, timestamp, *extra``."""
    return topics.hits(_hit_log(spark, tables_dir), *extra)


# --- windowed counts and rankings -------------------------------------------

def item_sliding_counts(hits: DataFrame, size_s: int = BOARD_SIZE_S,
                        slide_s: int = BOARD_SLIDE_S) -> DataFrame:
    return sliding_counts(hits, "timestamp", ["item"], size_s, slide_s)


def rank_windows(counts: DataFrame, n: int = BOARD_TOP_N) -> DataFrame:
    ranked = top_n(counts, ["window_start"], "count", ["item"], n)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "item", "count")


def sliding_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit count per title in every 600 s window sliding by 5 s."""
    return item_sliding_counts(hit_items(spark, tables_dir))


def board_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 titles of every 600 s / 5 s window, computed over the whole table."""
    return sliding_top_n(hit_items(spark, tables_dir), "timestamp", "item", BOARD_SIZE_S,
                         BOARD_SLIDE_S, BOARD_TOP_N)


def hourly_click_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 s, the 3 titles with the most clicks over the last hour."""
    clicks = (topics.hits(_hit_log(spark, tables_dir).where(topics.key_is("click")))
                    .select("item", "timestamp"))
    return sliding_top_n(clicks, "timestamp", "item", HOURLY_SIZE_S, BOARD_SLIDE_S, BOARD_TOP_N)


def windowed_top_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 titles of each one-minute tumbling window."""
    counts = tumbling_counts(hit_items(spark, tables_dir), "timestamp", ["item"], 60)
    return rank_windows(counts)


def board_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sliding window with its ordered top-3 items and counts."""
    ranked = board_ranking(spark, tables_dir)
    return leaderboard(ranked, ["window_start", "window_end"], "rank", "item", "count")


def board_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles that entered, left or moved on the live board at each refresh.

    Every place is told twice: as the new one at its own refresh and as the old one
    at the next. Where both agree, nothing changed.
    """
    board = board_ranking(spark, tables_dir)
    none = F.lit(None).cast("int")
    later = F.timestamp_micros(F.unix_micros("window_start") + F.lit(BOARD_SLIDE_S * 1_000_000))
    told = board.select("item", F.explode(F.array(
        F.struct(F.col("window_start").alias("at"), none.alias("old"), F.col("rank").alias("new")),
        F.struct(later.alias("at"), F.col("rank").alias("old"), none.alias("new")))).alias("_t"))
    return (told.groupBy(F.col("_t.at").alias("window_start"), "item")
            .agg(F.max("_t.old").alias("old_rank"), F.max("_t.new").alias("new_rank"))
            .where(~F.col("old_rank").eqNullSafe(F.col("new_rank"))))


def daily_top_titles(spark: SparkSession, tables_dir: str,
                     zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """The 3 most-hit titles of each local calendar day."""
    daily = (hit_items(spark, tables_dir)
             .groupBy(times.local_date("timestamp", zone).alias("day"), "item")
             .agg(F.count(F.lit(1)).alias("hits")))
    ranked = top_n(daily, ["day"], "hits", ["item"], BOARD_TOP_N)
    return ranked.select("day", F.col("rank").cast("int"), "item", "hits")


# --- keyed exports of the latest window count --------------------------------

def latest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's count in the last 600 s / 5 s window that holds it."""
    return last_window_counts(hit_items(spark, tables_dir), "timestamp", "item",
                              BOARD_SIZE_S, BOARD_SLIDE_S)


def book_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_tally").select("name", "count")


def tally_table(folder: str) -> BatchTable:
    """A stored tally: per title the count that the last batch wrote."""
    return BatchTable(folder, "name string, count long, batch long", lambda rows: rows.groupBy("name").agg(
        F.max_by("count", "batch").alias("count"), F.max("batch").alias("batch")))


def write_counts(table: BatchTable, counts: DataFrame, batch_id: int, insert: bool) -> None:
    """Overwrite the counts of titles in the table; with ``insert`` new titles come in too.

    Writing the same batch again replaces it, and the same counts in a later batch change nothing.
    """
    if not insert:
        counts = counts.join(table.read(counts.sparkSession, batch_id).select("name"), "name", "left_semi")
    table.write(counts.select("name", "count", F.lit(batch_id).cast("long").alias("batch")), batch_id)


def _written_tally(spark: SparkSession, tables_dir: str, insert: bool) -> DataFrame:
    table = tally_table(scratch_dir(spark, "book_tally"))
    write_counts(table, book_tally(spark, tables_dir), 0, insert=True)
    write_counts(table, latest_counts(spark, tables_dir).withColumnRenamed("item", "name"), 1, insert)
    return table.read(spark, 2).select("name", "count")


def book_tally_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tally after every window count is written, updating only."""
    return _written_tally(spark, tables_dir, insert=False)


def book_tally_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored tally after every window count is written, inserting new titles."""
    return _written_tally(spark, tables_dir, insert=True)


def kv_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-value pairs: each title and its latest window count as decimal text."""
    return delivered(latest_counts(spark, tables_dir).select(
        F.col("item").alias("key"), F.col("count").cast("string").alias("value")), "kv_pairs")


def kv_hash_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash fields under one fixed hash: each title and its latest window count."""
    return delivered(latest_counts(spark, tables_dir).select(
        F.lit(HASH_NAME).alias("hash"), F.col("item").alias("field"),
        F.col("count").cast("string").alias("value")), "kv_hash")


# --- record reads -------------------------------------------------------------

def topic_string_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit records as text with their envelope, each record once."""
    env = topics.records_once(_hit_log(spark, tables_dir).drop("timestampType"))
    return env.select("topic", "partition", "offset", "timestamp",
                      topics.utf8_text("key").alias("behaviour"),
                      topics.utf8_text("value").alias("text"))


def click_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click hits only, ahead of a ranking."""
    env = topics.records_once(_hit_log(spark, tables_dir)
                              .select("key", "value", *topics.RECORD_ID, "timestamp")
                              .where(topics.key_is("click")))
    return env.select("topic", "partition", "offset", "timestamp",
                      topics.item_of("value").alias("item"))


def kafka_replay_from_time(spark: SparkSession, tables_dir: str,
                           at: str = REPLAY_FROM) -> DataFrame:
    """Replay every partition from its first offset stamped at or after ``at``."""
    env = topics.records_once(_hit_log(spark, tables_dir)
                              .select("value", *topics.RECORD_ID, "timestamp"))
    return (topics.seek_from_time(env, at)
                  .select("topic", "partition", "offset", "timestamp",
                          topics.utf8_text("value").alias("text")))


def main_topic_starts(envelopes: DataFrame, shift: int = START_OFFSET_SHIFT) -> DataFrame:
    """A start map built from the data: each partition's first offset plus ``shift``."""
    return (envelopes.groupBy("topic", "partition")
                     .agg((F.min("offset") + F.lit(shift)).alias("start")))


def kafka_start_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the main topic from given offsets per partition, inclusive."""
    env = topics.records_once(_hit_log(spark, tables_dir)
                              .select("value", *topics.RECORD_ID, "timestamp")
                              .where(F.col("topic") == MAIN_TOPIC))
    return (topics.from_offsets(env, main_topic_starts(env))
                  .select("partition", "offset", "timestamp",
                          topics.utf8_text("value").alias("text")))


def kafka_topic_pattern(spark: SparkSession, tables_dir: str,
                        pattern: str = NUMBERED_TOPIC_PATTERN) -> DataFrame:
    """Records of every topic whose whole name matches the pattern."""
    env = topics.topics_matching(_hit_log(spark, tables_dir)
                                 .select("value", *topics.RECORD_ID, "timestamp"), pattern)
    return (topics.records_once(env)
                  .select("topic", "partition", "offset", "timestamp",
                          topics.utf8_text("value").alias("text")))


# --- time labels --------------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.records_once(_hit_log(spark, tables_dir).select(*topics.RECORD_ID, "timestamp"))


def format_time_columns(spark: SparkSession, tables_dir: str,
                        zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Each hit's time rendered in the seven supported patterns in ``zone``."""
    recs = _records(spark, tables_dir)
    return recs.select(*topics.RECORD_ID, *[
        times.format_local("timestamp", pattern, zone).alias(f"f_{name}")
        for name, pattern in times.PATTERNS.items()])


def day_bounds(spark: SparkSession, tables_dir: str, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Start and end labels of each hit's local day in ``zone``."""
    return _records(spark, tables_dir).select(
        *topics.RECORD_ID,
        times.day_start_label("timestamp", zone).alias("day_start"),
        times.day_end_label("timestamp", zone).alias("day_end"))


# --- hourly and per-title statistics -----------------------------------------

def hourly_distinct_titles_approx(spark: SparkSession, tables_dir: str,
                                  rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles and exact hits per UTC hour (HyperLogLog++)."""
    return (hit_items(spark, tables_dir)
            .groupBy(times.hour_utc("timestamp").alias("hour"))
            .agg(F.approx_count_distinct("item", rsd).cast("double").alias("titles_estimate"),
                 F.count(F.lit(1)).alias("hits")))


def title_behaviour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title: clicks, cart additions, purchases, other and total hits."""
    counts = (hit_items(spark, tables_dir, "key")
              .groupBy("item")
              .agg(F.count_if(topics.key_is("click")).alias("clicks"),
                   F.count_if(topics.key_is("cart")).alias("carts"),
                   F.count_if(topics.key_is("buy")).alias("buys"),
                   F.count(F.lit(1)).alias("total")))
    other = F.col("total") - F.col("clicks") - F.col("carts") - F.col("buys")
    return counts.select("item", "clicks", "carts", "buys", other.alias("other"), "total")


def late_hits(spark: SparkSession, tables_dir: str, late_after_ms: int = LATE_AFTER_MS,
              block_offsets: int | None = None) -> DataFrame:
    """Hits stamped more than ``late_after_ms`` before an earlier offset of their partition."""
    recs = _records(spark, tables_dir)
    seen = running_max_before(recs, ["topic", "partition"], "offset", "timestamp", "seen",
                              block=block_offsets)
    lateness = F.unix_millis("seen") - F.unix_millis("timestamp")
    return (seen.withColumn("lateness_ms", lateness)
                .where(F.col("lateness_ms") > late_after_ms)
                .select(*topics.RECORD_ID, "timestamp", "lateness_ms"))
