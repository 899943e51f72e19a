import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from flashtally.functions import times
from flashtally.sources import topics


def test_patterns_render_local_time_truncating_seconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 10, 16, 5, 9, 999000),)], "ts timestamp")
    row = df.select(*[times.format_local("ts", p).alias(n) for n, p in times.PATTERNS.items()]).first()
    assert row.asDict() == {
        "date": "2026-11-11", "compact_date": "20261111", "compact": "20261111000509",
        "datetime": "2026-11-11 00:05:09", "datetime_0": "2026-11-11 00:05:09.0",
        "minute": "2026-11-11 00:05", "slash": "2026/11/11 00:05:09"}


def test_day_labels_and_today_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 11, 10, 16, 30),)], "ts timestamp")
    row = df.select(times.day_start_label("ts").alias("s"), times.day_end_label("ts").alias("e"),
                    *[c.alias(n) for c, n in zip(times.today_bounds(), ["ts0", "ts1"])]).first()
    assert (row["s"], row["e"]) == ("2026-11-11 00:00:00", "2026-11-11 23:59:59")
    assert len(row["ts0"]) == 14 and row["ts0"].endswith("000000") and row["ts1"].endswith("235959")
    assert row["ts0"][:8] == row["ts1"][:8]


def test_strict_parsing_rejects_lenient_forms(spark):
    texts = ["2026-11-1022:21:05", "2026-1-1022:21:05", "2026-11-1025:21:05", "", None,
             "2026-11-10 22:21:05"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(times.parse_local_time("t", times.ACTIVITY_TIME_PATTERN)).collect()]
    assert got[0] == dt.datetime(2026, 11, 10, 14, 21, 5) and got[1:] == [None] * 5
    valid = [r[0] for r in df.select(times.is_valid_time("t", times.ACTIVITY_TIME_PATTERN)).collect()]
    assert valid == [True, False, False, False, False, False]


def test_kafka_options():
    by_time = topics.kafka_options("b:9092", topic="book-hits", starting_timestamp_ms=1000)
    assert by_time["subscribe"] == "book-hits" and by_time["startingTimestamp"] == "1000"
    assert by_time["startingOffsetsByTimestampStrategy"] == "latest"
    fixed = topics.kafka_options("b:9092", pattern="orders-(a|b)",
                                 starting_offsets={"orders-a": {0: 5, 4: 17}})
    assert fixed["subscribePattern"] == "orders-(a|b)"
    assert json.loads(fixed["startingOffsets"]) == {"orders-a": {"0": 5, "4": 17}}
    with pytest.raises(ValueError):
        topics.kafka_options("b:9092")


def test_seek_is_an_offset_seek_not_a_time_filter(spark):
    # offsets 0-3 stamped 10, 30, 20 and 40 seconds; replay from 25 s
    rows = [(None, b"x", "t", 0, o, dt.datetime(2026, 1, 1, 0, 0, s), 0)
            for o, s in [(0, 10), (1, 30), (2, 20), (3, 40)]]
    env = spark.createDataFrame(rows, topics.ENVELOPE_SCHEMA)
    got = sorted(r["offset"] for r in topics.seek_from_time(env, F.lit(
        dt.datetime(2026, 1, 1, 0, 0, 25))).collect())
    assert got == [1, 2, 3]


def test_topic_pattern_matches_whole_names(spark):
    rows = [(None, b"x", t, 0, 0, dt.datetime(2026, 1, 1), 0)
            for t in ["book-hits", "book-hits-2", "book-hits-12", "book-hits-eu", "xbook-hits-3"]]
    env = spark.createDataFrame(rows, topics.ENVELOPE_SCHEMA)
    got = sorted(r["topic"] for r in topics.topics_matching(env, "book-hits-[0-9]+").collect())
    assert got == ["book-hits-12", "book-hits-2"]
