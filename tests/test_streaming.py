import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from flashtally.plans import hits
from flashtally.sources.topics import ENVELOPE_SCHEMA, read_envelope_files
from flashtally.streaming.archive import HitArchive
from flashtally.streaming.relay import MetricRelay, parquet_publisher
from flashtally.streaming.rising import RisingTitles
from flashtally.streaming.traffic import MetricTraffic
from flashtally.streaming.watermark import start_counts

T0 = dt.datetime(2026, 11, 10, 14, 0, 0)


def hit(item, second, partition, offset, topic="book-hits", key=b"click"):
    value = None if item is None else item.encode("utf-8")
    return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=second), 0)


# made-up hits: repeats across portions, late rows, a null value, offsets out of order
PORTIONS = [
    [hit("a", 1, 0, 0), hit("a", 2, 0, 1), hit("b", 3, 1, 0), hit("c", 4, 1, 1), hit("d", 4, 0, 2),
     hit("b", 7, 0, 3), hit("b", 8, 1, 2), hit("a ", 9, 1, 5)],
    [hit("a", 30, 0, 10), hit("b", 8, 1, 2), hit("A", 31, 1, 6), hit(None, 32, 0, 11)],
    [hit("d", 2, 1, 3), hit("a", 700, 0, 12), hit("c", 5, 0, 7), hit("e", 701, 1, 4)],
]


def write_portions(spark, folder, portions):
    paths = []
    for i, rows in enumerate(portions):
        path = f"{folder}/portion={i:04d}"
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def run_portions(spark, folder, portions, start):
    for i, rows in enumerate(portions):
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(
            f"{folder}/source/portion={i:04d}")
        start(read_envelope_files(spark, f"{folder}/source/portion=*", stream=True)).awaitTermination()


def all_rows(portions):
    return [r for p in portions for r in p]


def as_set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def folder(spark):
    return f"{spark.conf.get('spark.checkpoint.dir')}/streamtest-{uuid.uuid4().hex}"


def test_archive_keeps_each_record_once(spark, folder):
    job = HitArchive(f"{folder}/archive")
    run_portions(spark, folder, PORTIONS, lambda s: job.start(s, f"{folder}/ckpt"))
    got = job.content(spark)
    ids = {(r[2], r[3], r[4]) for r in all_rows(PORTIONS)}
    assert got.count() == len(ids)
    assert got.where(F.col("item").isNull()).count() == 1
    hours = {r["hour"] for r in got.select("hour").collect()}
    assert hours == {dt.datetime(2026, 11, 10, 14, 0)}


def metric(payload, partition, offset, second, topic="metrics"):
    value = None if payload is None else payload.encode("utf-8")
    return (b"h", value, topic, partition, offset, T0 + dt.timedelta(seconds=second), 0)


def test_relay_encodes_points_without_nulls(spark, folder):
    # made-up monitoring payloads, one malformed
    portions = [[metric('{"name":"c<","timestamp":1,"fields":{"a":1,"b":"x","c":{"d":[1.5]},"n":null},'
                        '"tags":{"host":"h1","z":null}}', 0, 0, 1),
                 metric('{"name":"x","timestamp":"2"', 0, 1, 2),
                 metric(None, 0, 2, 3)],
                [metric('{"name":"c<","timestamp":1,"fields":{"a":1}}', 0, 0, 1),
                 metric('{"timestamp":3}', 1, 0, 4)]]
    rejects = f"{folder}/rejects"
    job = MetricRelay("metrics-out", parquet_publisher(f"{folder}/out"),
                      parquet_publisher(rejects))
    run_portions(spark, folder, portions, lambda s: job.start(s, f"{folder}/ckpt"))
    import json

    out = {(r[0], r[1]): json.loads(r[3]) for r in spark.read.parquet(f"{folder}/out").collect()}
    assert out == {(0, 0): {"name": "c<", "timestamp": 1, "fields": {"a": 1, "b": "x", "c": {"d": [1.5]}},
                            "tags": {"host": "h1"}},
                   (1, 0): {"timestamp": 3}}
    assert spark.read.parquet(rejects).count() == 2


def test_watermark_drops_points_for_closed_windows(spark, folder):
    def m(second, offset):
        return metric(json_point(second), 0, offset, second)

    def json_point(second):
        ms = int((T0 + dt.timedelta(seconds=second)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return '{"name":"n","timestamp":%d,"fields":{"value":1}}' % ms

    portions = [[m(1, 0), m(2, 1), m(1, 0)], [m(130, 2), m(2, 1)], [m(131, 3)], [m(3, 4)], [m(900, 5)]]
    run_portions(spark, folder, portions,
                 lambda s: start_counts(s, f"{folder}/sink", f"{folder}/ckpt"))
    got = {(r["window_start"], r["count"]) for r in spark.read.parquet(f"{folder}/sink").collect()}
    assert got == {(T0, 2), (T0 + dt.timedelta(seconds=120), 2)}


def test_alerts_follow_late_hits_and_resume(spark, folder):
    # made-up hits: "a" rises in the third window until late hits fill the one before
    second = iter(range(10**6))
    many = lambda item, start, n: [hit(item, start + k / 10, 0, next(second)) for k in range(n)]
    portions = [many("a", 0, 2), many("a", 20, 6) + many("b", 12, 2), many("a", 10, 3) + [hit("a", 0, 0, 0)], many("b", 25, 4)]
    sent = []
    job = lambda: RisingTitles(f"{folder}/state", lambda df: sent.append(as_set(df)), window_s=10, least=3, times=3, fan=2)
    run_portions(spark, folder, portions, lambda s: job().start(s, f"{folder}/ckpt"))
    at = lambda s: T0 + dt.timedelta(seconds=s)
    assert sent == [[], [(at(20), "a", 6, 0)], [], []]
    assert as_set(job().rising(spark)) == []


def test_points_show_the_traffic_of_their_second(spark, folder):
    # made-up points and hits; both streams stop and go on, and repeat records
    ms = lambda s: int((T0 + dt.timedelta(seconds=s)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    point = lambda s, o: metric('{"name":"n","timestamp":%d,"fields":{"value":"7"},"tags":{}}' % ms(s), 0, o, s)
    parts = [([hit("a", 1, 0, 0), hit(None, 1, 0, 1)], [point(1, 0), point(3, 1), metric("{}", 0, 2, 0)]),
             ([hit("b", 1.9, 0, 2), hit("a", 1, 0, 0), hit("b", 3, 0, 3)], [point(1.5, 3), point(1, 0), point(9, 4)])]
    for k, (hit_part, point_part) in enumerate(parts):
        for name, rows in (("h", hit_part), ("m", point_part)):
            spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{folder}/{name}/portion={k}")
        streams = [read_envelope_files(spark, f"{folder}/{name}/portion=*", stream=True) for name in "hm"]
        for query in MetricTraffic(f"{folder}/state").start(*streams, f"{folder}/ckpt"):
            query.awaitTermination()
    got = sorted((r.offset, r.second_ms, r.value, r.hits) for r in MetricTraffic(f"{folder}/state").view(spark).collect())
    assert got == [(0, ms(1), None, 2), (1, ms(3), None, 1), (3, ms(1), None, 2), (4, ms(9), None, 0)]
