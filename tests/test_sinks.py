import json

import pytest
from flashtally.sinks import keyvalue
from flashtally.sinks.documents import append_json_lines


def derby(name):
    return f"jdbc:derby:memory:{name};create=true"


def test_key_value_writes_are_batched_and_last_write_wins(spark):
    rows = spark.createDataFrame([(f"k{i % 7}", str(i), i) for i in range(40)],
                                 "key string, value string, seq long").repartition(4)
    pairs = keyvalue.latest_pairs(rows, ["key"], "seq")
    sent = spark.sparkContext.accumulator(0)

    class Client:
        def set_many(self, batch):
            assert 0 < len(batch) <= 3
            sent.add(len(batch))

        def close(self):
            pass

    keyvalue.set_keys(pairs, Client, batch_size=3)
    assert sent.value == 7
    latest = {r["key"]: r["value"] for r in pairs.collect()}
    assert latest == {f"k{j}": str(max(i for i in range(40) if i % 7 == j)) for j in range(7)}


def test_hash_fields_use_one_client_per_partition(spark):
    rows = spark.createDataFrame([("H", f"f{i}", str(i)) for i in range(10)],
                                 "hash string, field string, value string").repartition(2)
    opened = spark.sparkContext.accumulator(0)

    class Client:
        def __init__(self):
            opened.add(1)

        def hset_many(self, batch):
            assert all(h == "H" for h, _, _ in batch)

        def close(self):
            pass

    keyvalue.set_hash_fields(rows, Client)
    assert opened.value == 2


def test_document_append_keeps_duplicates(spark, tmp_path):
    # made-up access documents for the test
    docs = spark.createDataFrame([("203.0.113.1", "2026-11-11 00:00:00")] * 2 + [(None, "x")],
                                 "IP string, Time string")
    append_json_lines(docs, str(tmp_path / "docs"))
    lines = [json.loads(r[0]) for r in spark.read.text(str(tmp_path / "docs")).collect()]
    assert len(lines) == 3 and {"Time": "x"} in lines
