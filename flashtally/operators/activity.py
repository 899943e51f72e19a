"""The comma-separated user activity log: 46 positional fields, no quoting.

Field meanings (zero-based): 0 user id, 7-10 province, city, district and town
codes, 11-14 their names, 25 a title, 28 and 34 local play and end times
written ``yyyy-MM-ddHH:mm:ss``, 29-30 song and artist, 31 an image URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashtally.functions import text, times

FIELD_COUNT = 46
USER, PROVINCE_CODE, TITLE, PLAY_TIME, END_TIME = 0, 7, 25, 28, 34
CODE_FIELDS = {"province_code": 7, "city_code": 8, "district_code": 9, "town_code": 10}
NAME_FIELDS = {"province": 11, "city": 12, "district": 13, "town": 14}
MEDIA_FIELDS = {"song": 29, "artist": 30, "image_url": 31}


def fields_of(line: Column | str = "line") -> Column:
    """All comma-separated fields of a line (no limit)."""
    return text.split_fields(line)


def with_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    return lines.withColumn("_f", fields_of(line_col))


def f(index: int) -> Column:
    return text.field("_f", index)


def play_time(zone: str = times.DEFAULT_ZONE) -> Column:
    return times.parse_local_time(f(PLAY_TIME), times.ACTIVITY_TIME_PATTERN, zone)


def timed_lines(lines: DataFrame, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Lines whose field 28 is a valid local time: ``user_id, ts, _f``."""
    return (with_fields(lines)
            .withColumn("ts", play_time(zone))
            .where(F.col("ts").isNotNull())
            .withColumn("user_id", f(USER)))


def typed(lines: DataFrame, zone: str = times.DEFAULT_ZONE) -> tuple[DataFrame, DataFrame]:
    """Split lines into the typed table (exactly 46 fields) and the rejects."""
    with_f = with_fields(lines)
    good = F.size("_f") == FIELD_COUNT
    rows = with_f.where(good)
    rejects = with_f.where(~good).select("line")

    def txt(i: int) -> Column:
        return text.empty_to_null(f(i))

    def name(i: int) -> Column:
        return text.empty_to_null(text.trim_control(f(i)))

    out = rows.select(
        txt(USER).alias("user_id"),
        *[txt(i).alias(n) for n, i in CODE_FIELDS.items()],
        *[name(i).alias(n) for n, i in NAME_FIELDS.items()],
        txt(TITLE).alias("title"),
        times.parse_local_time(f(PLAY_TIME), times.ACTIVITY_TIME_PATTERN, zone).alias("play_time"),
        times.parse_local_time(f(END_TIME), times.ACTIVITY_TIME_PATTERN, zone).alias("end_time"),
        *[txt(i).alias(n) for n, i in MEDIA_FIELDS.items()],
    )
    return out, rejects
