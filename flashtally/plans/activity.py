"""Jobs over the user activity log (``activity_lines``).

Lines count for time-based jobs when field 28 is a valid local time in
Asia/Shanghai; each occurrence of a repeated line counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flashtally.functions import text, times
from flashtally.operators import activity as act
from flashtally.operators.companions import companions
from flashtally.operators.gaps import in_sessions, sessions
from flashtally.operators.influence import influence, steps
from flashtally.operators.paths import common_paths
from flashtally.operators.ranking import top_n
from flashtally.operators.windows import sliding_counts
from flashtally.session import scratch_dir
from flashtally.sinks.folder import delivered
from flashtally.sinks.topics import topic_records
from flashtally.tables import read_table

USER_WINDOW_S, USER_SLIDE_S = 5, 2
GATHER_WINDOW_S = 2
ACTIVITY_TOPIC = "activity"
SESSION_IDLE_S = 30 * 60
RECOMMENDED = 3
# Paths of titles: their greatest length, and one in how many visits has to contain them.
PATH_TITLES, PATH_VISITS = 5, 20_000
# The sale's day in Asia/Shanghai.
SALE_DAY = ("2026-11-10 16:00:00", "2026-11-11 16:00:00")
# Binary logarithm of the entries that a user summary keeps: errors of about 0.6%, 256 KB at most.
SUMMARY_SIZE = 15


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_lines").select("line")


def split_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line with its fields: at most 46, empty ones kept, surplus in the last."""
    return lines(spark, tables_dir).select(
        "line", text.split_fields("line", act.FIELD_COUNT).alias("fields"))


def key_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-empty line keyed by its user id, with weight 1."""
    return (lines(spark, tables_dir).where(F.col("line") != "")
            .select(F.substring_index("line", ",", 1).alias("user_id"),
                    F.lit(1).cast("int").alias("weight")))


def user_activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per user in 5 s windows sliding every 2 s of event time."""
    timed = act.timed_lines(lines(spark, tables_dir)).where(F.col("user_id") != "")
    return sliding_counts(timed.select("user_id", "ts"), "ts", ["user_id"],
                          USER_WINDOW_S, USER_SLIDE_S)


def tumbling_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids of every line in each 2 s window, duplicates kept, sorted.

    Lines are first counted per window and user id (partial aggregation before
    the shuffle), so the list gathered per window holds one entry per distinct
    user with its count; the full list with repeats is expanded from it.
    """
    timed = act.timed_lines(lines(spark, tables_dir))
    size_us = GATHER_WINDOW_S * 1_000_000
    start = F.floor(F.unix_micros("ts") / F.lit(size_us)).cast("long") * F.lit(size_us)
    per_user = (timed.groupBy(start.alias("_s"), "user_id")
                     .agg(F.count(F.lit(1)).alias("_n")))
    users = F.sort_array(F.collect_list(F.struct("user_id", "_n")))
    expanded = F.flatten(F.transform("_u", lambda u: F.array_repeat(u["user_id"], u["_n"].cast("int"))))
    return (per_user.groupBy("_s").agg(users.alias("_u"))
                    .select(F.timestamp_micros("_s").alias("window_start"),
                            F.timestamp_micros(F.col("_s") + F.lit(size_us)).alias("window_end"),
                            expanded.alias("user_ids")))


def activity_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed activity table and the rejected lines (not exactly 46 fields)."""
    return act.typed(lines(spark, tables_dir))


def write_activity_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the typed table and the reject table as Parquet under ``out_dir``."""
    typed, rejects = activity_tables(spark, tables_dir)
    typed_path, reject_path = f"{out_dir}/activity", f"{out_dir}/activity_rejects"
    typed.write.mode("errorifexists").parquet(typed_path)
    rejects.write.mode("errorifexists").parquet(reject_path)
    return typed_path, reject_path


def activity_typed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed and reject tables, and return the typed table as written."""
    typed_path, _ = write_activity_tables(spark, tables_dir, scratch_dir(spark, "activity_typed"))
    return spark.read.parquet(typed_path)


def province_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct users per UTC hour and province code, with the province name."""
    timed = act.timed_lines(lines(spark, tables_dir))
    user = F.when(F.col("user_id") != "", F.col("user_id"))
    counts = (timed.groupBy(times.hour_utc("ts").alias("hour"),
                            act.f(act.PROVINCE_CODE).alias("province_code"))
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.count_distinct(user).alias("users")))
    names = read_table(spark, tables_dir, "province_codes").select(
        F.col("province_code").alias("_code"), F.col("name").alias("province_name"))
    joined = counts.join(names, counts["province_code"] == names["_code"], "left")
    return joined.select("hour", "province_code", "province_name", "lines", "users")


def hourly_distinct_users_approx(spark: SparkSession, tables_dir: str,
                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users (HyperLogLog++) and exact lines per UTC hour."""
    timed = act.timed_lines(lines(spark, tables_dir)).where(F.col("user_id") != "")
    return (timed.groupBy(times.hour_utc("ts").alias("hour"))
                 .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"),
                      F.count(F.lit(1)).alias("lines")))


def parse_time_columns(spark: SparkSession, tables_dir: str,
                       zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Field 28 of lines with at least 29 fields, as text, timestamp and epoch ms."""
    rows = act.with_fields(lines(spark, tables_dir)).where(F.size("_f") > act.PLAY_TIME)
    ts = times.parse_local_time(act.f(act.PLAY_TIME), times.ACTIVITY_TIME_PATTERN, zone)
    return rows.select(act.f(act.PLAY_TIME).alias("raw"), ts.alias("ts"),
                       times.epoch_millis(ts).alias("epoch_ms"))


def time_validity(lines_df: DataFrame) -> DataFrame:
    """Each line with ``valid``: fields 28 and 34 both exist and are real times."""
    rows = act.with_fields(lines_df)
    valid = (times.is_valid_time(act.f(act.PLAY_TIME), times.ACTIVITY_TIME_PATTERN)
             & times.is_valid_time(act.f(act.END_TIME), times.ACTIVITY_TIME_PATTERN))
    return rows.select("line", valid.alias("valid"))


def validate_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag every line's time validity and write the invalid lines to a quarantine table."""
    flagged = time_validity(lines(spark, tables_dir))
    out_dir = scratch_dir(spark, "time_quarantine")
    flagged.write.mode("errorifexists").parquet(f"{out_dir}/flagged")
    result = spark.read.parquet(f"{out_dir}/flagged")
    result.where(~F.col("valid")).select("line").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine")
    return result


def province_top_titles(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The 3 titles in most well-formed lines of each province code."""
    rows = act.with_fields(lines(spark, tables_dir)).where(F.size("_f") == act.FIELD_COUNT)
    counts = (rows.select(act.f(act.PROVINCE_CODE).alias("province_code"),
                          act.f(act.TITLE).alias("title"))
                  .where(F.col("title") != "")
                  .groupBy("province_code", "title")
                  .agg(F.count(F.lit(1)).alias("lines")))
    return (top_n(counts, ["province_code"], "lines", ["title"], n)
            .select("province_code", F.col("rank").cast("int"), "title", "lines"))


def _title_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users' lines with their times in microseconds and their titles, null where empty."""
    return act.timed_lines(lines(spark, tables_dir)).where(F.col("user_id") != "").select(
        "user_id", F.unix_micros("ts").alias("us"), text.empty_to_null(act.f(act.TITLE)).alias("titles"))


def user_sessions(spark: SparkSession, tables_dir: str, idle_s: int = SESSION_IDLE_S) -> DataFrame:
    """Each user's visits, separated by more than 30 idle minutes, with their lines and distinct titles."""
    found = sessions(_title_views(spark, tables_dir), "user_id", "us", idle_s * 1_000_000, ["titles"])
    return found.select("user_id", F.timestamp_micros("first").alias("session_start"),
                        F.timestamp_micros("last").alias("session_end"), F.col("rows").alias("lines"), "titles")


def title_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of 2 to 5 titles that at least 2 visits, and one in 20,000, contain in that order."""
    views = in_sessions(_title_views(spark, tables_dir).distinct(), "user_id", "us", SESSION_IDLE_S * 1_000_000)
    views = delivered(views.select(F.struct("user_id", "first").alias("visit"), "us", "titles"), "visits")
    least = max(2, -(-views.select("visit").distinct().count() // PATH_VISITS))
    return common_paths(views.where("titles IS NOT NULL"), "visit", "us", "titles", least, PATH_TITLES)


def also_viewed_titles(spark: SparkSession, tables_dir: str, n: int = RECOMMENDED) -> DataFrame:
    """For each title the 3 others that most of its users viewed too, from well-formed lines."""
    viewed = (act.with_fields(lines(spark, tables_dir)).where(F.size("_f") == act.FIELD_COUNT)
              .select(act.f(act.USER).alias("user_id"), act.f(act.TITLE).alias("title"))
              .where((F.col("user_id") != "") & (F.col("title") != "")))
    found = companions(viewed, "user_id", "title", n)
    return found.select(F.col("item").alias("title"), "rank", F.col("other").alias("also_viewed"), "users")


def kafka_string_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records published for each non-empty line: no key, the line as value."""
    non_empty = lines(spark, tables_dir).where(F.col("line") != "")
    published = delivered(topic_records(non_empty, F.col("line"), ACTIVITY_TOPIC), "activity_topic")
    return published.select("topic", "key", F.col("value").cast("string").alias("value"))


def region_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct users of every town, district, city and province, and of the whole log.

    Lines are counted per town and user first, so the five levels are computed from
    one row for each of these rather than from the log.
    """
    codes = list(act.CODE_FIELDS)
    rows = act.with_fields(lines(spark, tables_dir)).where(F.size("_f") == act.FIELD_COUNT).select(
        *[act.f(i).alias(name) for name, i in act.CODE_FIELDS.items()], text.empty_to_null(act.f(act.USER)).alias("user"))
    seen = rows.groupBy(*codes, "user").agg(F.count(F.lit(1)).alias("lines"))
    level = F.lit(len(codes)) - F.bit_count(F.grouping_id())
    return seen.rollup(*codes).agg(level.cast("int").alias("level"), F.sum("lines").alias("lines"),
                                   F.count_distinct("user").alias("users")).where("lines > 0").select(
        "level", *codes, "lines", "users")


def store_audiences(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write one summary of the users of each province and hour: ``province_code, hour, users``."""
    timed = act.timed_lines(lines(spark, tables_dir)).where(F.col("user_id") != "")
    (timed.groupBy(act.f(act.PROVINCE_CODE).alias("province_code"), times.hour_utc("ts").alias("hour"))
     .agg(F.theta_sketch_agg("user_id", SUMMARY_SIZE).alias("users")).write.parquet(folder))


def shared_audiences(audiences: DataFrame, start: str, end: str) -> DataFrame:
    """Estimate the users that each two provinces have together and in common from ``start`` to ``end`` (UTC hours).

    Reads the stored summaries only. There is one row per pair of provinces, as asked for.
    """
    span = (F.col("hour") >= F.lit(start).cast("timestamp")) & (F.col("hour") < F.lit(end).cast("timestamp"))
    whole = audiences.where(span).groupBy("province_code").agg(F.theta_union_agg("users", SUMMARY_SIZE).alias("users"))
    a = whole.select(F.col("province_code").alias("province_a"), F.col("users").alias("_a"))
    b = whole.select(F.col("province_code").alias("province_b"), F.col("users").alias("_b"))
    return a.join(b, F.col("province_a") < F.col("province_b")).select(
        "province_a", "province_b",
        F.theta_sketch_estimate(F.theta_union("_a", "_b", SUMMARY_SIZE)).cast("double").alias("users_either"),
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("users_both"))


def audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users that each two provinces shared on the day of the sale, from stored hourly summaries."""
    folder = scratch_dir(spark, "audiences")
    store_audiences(spark, tables_dir, folder)
    return shared_audiences(spark.read.parquet(folder), *SALE_DAY)


def title_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles scored by how strongly they lead readers on to others, directly and through further ones."""
    timed = act.timed_lines(lines(spark, tables_dir)).where(F.size("_f") == act.FIELD_COUNT)
    views = timed.select("user_id", "ts", act.f(act.TITLE).alias("title")).where("user_id != '' AND title != ''")
    return influence(views.select(F.col("title").alias("item")), steps(views, "user_id", "ts", "title")).withColumnRenamed(
        "item", "title")
