import pytest
from pyspark.sql import functions as F

from flashtally.functions.text import split_fields
from flashtally.plans import activity, activity_sql
from tests.oracle import assert_matches

CASES = [
    (activity.split_log_fields, activity_sql.SPLIT_LOG_FIELDS_SQL),
    (activity.key_events, activity_sql.KEY_EVENTS_SQL),
    (activity.user_activity_count, activity_sql.USER_ACTIVITY_COUNT_SQL),
    (activity.tumbling_all, activity_sql.TUMBLING_ALL_SQL),
    (activity.activity_typed_table, activity_sql.ACTIVITY_TYPED_TABLE_SQL),
    (activity.province_hourly_activity, activity_sql.PROVINCE_HOURLY_ACTIVITY_SQL),
    (activity.parse_time_columns, activity_sql.PARSE_TIME_COLUMNS_SQL),
    (activity.validate_time_columns, activity_sql.VALIDATE_TIME_COLUMNS_SQL),
    (activity.province_top_titles, activity_sql.PROVINCE_TOP_TITLES_SQL),
    (activity.kafka_string_sink, activity_sql.KAFKA_STRING_SINK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_activity_jobs_match_expected_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_matches(job(spark, tables_dir), sql, tables_dir)


def test_distinct_users_estimate_within_five_percent(spark, sf001):
    got = {r["hour"]: (r["users_estimate"], r["lines"])
           for r in activity.hourly_distinct_users_approx(spark, sf001).collect()}
    exact = (activity.user_activity_count.__globals__["act"]
             .timed_lines(activity.lines(spark, sf001)).where(F.col("user_id") != "")
             .groupBy(F.date_trunc("hour", "ts").alias("hour"))
             .agg(F.count_distinct("user_id").alias("u"), F.count(F.lit(1)).alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        est, lines = got[r["hour"]]
        assert lines == r["n"]
        assert abs(est - r["u"]) <= 0.05 * r["u"]


def test_split_log_fields_edge_lines(spark):
    df = spark.createDataFrame([("",), ("a",), (",,",), ("x" + ",y" * 50,)], "line string")
    rows = {r["line"]: r["fields"] for r in
            df.select("line", split_fields("line", 46).alias("fields")).collect()}
    assert rows[""] == [""] and rows["a"] == ["a"] and rows[",,"] == ["", "", ""]
    assert len(rows["x" + ",y" * 50]) == 46 and rows["x" + ",y" * 50][-1] == ",".join(["y"] * 6)
