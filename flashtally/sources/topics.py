"""Topic records: the envelope a Kafka reader yields, live or archived.

Envelope columns: ``key BINARY, value BINARY, topic STRING, partition INT,
offset BIGINT, timestamp TIMESTAMP, timestampType INT``. A record is named by
``(topic, partition, offset)``; an archive may repeat records exactly, so jobs
dedupe on those three columns before counting.

Live reads go through Spark's ``kafka`` source (``kafka_options`` builds its
options); archived exports are Parquet files with the same columns, and the
start-position semantics of the live source are reproduced as filters on them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flashtally.functions.text import utf8_text
from flashtally.tables import stream_path

RECORD_ID = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])


def records_once(df: DataFrame) -> DataFrame:
    """One row per record ``(topic, partition, offset)``.

    Rows that agree on the record id are exact copies, so among columns that
    include the id, distinct rows are distinct records. ``distinct`` is planned
    as a hash aggregate on the selected columns (``dropDuplicates`` on the id
    would carry the other columns through ``first()``, which falls back to a
    sort-based aggregate for text and binary), partial per task and final after
    a shuffle that spreads evenly whatever the item skew. Filters on the
    selected columns are pushed below it, into the scan.
    """
    missing = [c for c in RECORD_ID if c not in df.columns]
    if missing:
        raise ValueError(f"records_once needs the record id columns, missing {missing}")
    return df.distinct()


def item_of(value: Column | str = "value") -> Column:
    """The item of a hit: the whole value as UTF-8 text, exactly as written."""
    return utf8_text(value)


def hits(envelopes: DataFrame, *extra: str) -> DataFrame:
    """Deduplicated records with a non-null value as ``item, timestamp, *extra``."""
    cols = ["value", "timestamp", *RECORD_ID, *[c for c in extra if c not in RECORD_ID]]
    return (records_once(envelopes.select(*dict.fromkeys(cols)))
            .where(F.col("value").isNotNull())
            .select(item_of("value").alias("item"), "timestamp", *extra))


def key_is(key: str, col: str = "key") -> Column:
    """True when the record key is exactly the UTF-8 bytes of ``key``; null without a key."""
    return F.col(col) == F.lit(bytearray(key.encode("utf-8")))


def seek_from_time(envelopes: DataFrame, at: Column | str) -> DataFrame:
    """Records from each partition's first offset stamped at or after ``at``.

    This is an offset seek, not a time filter: later offsets stamped before
    ``at`` are kept. Partitions with nothing at or after ``at`` give no rows.
    """
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    starts = (envelopes.where(F.col("timestamp") >= at_col)
                       .groupBy("topic", "partition")
                       .agg(F.min("offset").alias("start")))
    return from_offsets(envelopes, starts)


def from_offsets(envelopes: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after a start offset per partition, inclusive.

    ``starts`` holds ``topic, partition, start``; partitions absent from it are
    not read. It has one row per topic partition and is computed first, so that
    the planner knows its size in bytes when it chooses the join.
    """
    table = starts.select("topic", "partition", F.col("start").alias("_start")).persist()
    table.count()
    return (envelopes.join(table, ["topic", "partition"])
            .where(F.col("offset") >= F.col("_start"))
            .drop("_start"))


def topics_matching(envelopes: DataFrame, pattern: str) -> DataFrame:
    """Records of every topic whose whole name matches ``pattern`` (case-sensitive)."""
    anchored = f"^(?:{pattern})$"
    re.compile(anchored)
    return envelopes.where(F.col("topic").rlike(anchored))


def kafka_options(bootstrap_servers: str, *, topic: str | None = None,
                  pattern: str | None = None, starting_offsets: str | Mapping | None = None,
                  starting_timestamp_ms: int | None = None,
                  extra: Mapping[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's ``kafka`` source.

    ``starting_offsets`` is ``"earliest"``, ``"latest"`` or a mapping
    ``{topic: {partition: offset}}`` (inclusive). ``starting_timestamp_ms``
    seeks every partition to its first offset at or after that time; a
    partition with no such offset starts at the end.
    """
    import json

    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if topic is not None:
        opts["subscribe"] = topic
    else:
        opts["subscribePattern"] = pattern
    if starting_timestamp_ms is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp_ms))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    elif isinstance(starting_offsets, Mapping):
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()})
    elif starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    opts.update(extra or {})
    return opts


def read_kafka(spark: SparkSession, options: Mapping[str, str], stream: bool = True) -> DataFrame:
    """Read topics through Spark's ``kafka`` source (needs its package on the classpath)."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**options).load()


def read_envelope_files(spark: SparkSession, path: str, stream: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Read archived envelopes (Parquet) as a batch or as a file stream.

    ``path`` is one file or a folder of part files. A stream picks up new files
    as they arrive.
    """
    if not stream:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))
