"""Column expressions for local times, patterns and epoch milliseconds.

Sessions run in UTC. A local wall-clock text is parsed strictly with a
pattern and converted from its zone to an instant; an instant is rendered in a
zone by shifting it to that zone's wall clock first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

# The seven supported text patterns, in Spark's datetime pattern syntax; the
# literal ".0" suffix is quoted.
PATTERNS = {
    "date": "yyyy-MM-dd",
    "compact_date": "yyyyMMdd",
    "compact": "yyyyMMddHHmmss",
    "datetime": "yyyy-MM-dd HH:mm:ss",
    "datetime_0": "yyyy-MM-dd HH:mm:ss'.0'",
    "minute": "yyyy-MM-dd HH:mm",
    "slash": "yyyy/MM/dd HH:mm:ss",
}

# Layout of the activity log's times: date and time with no separator.
ACTIVITY_TIME_PATTERN = "yyyy-MM-ddHH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_local_time(col: Column | str, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Strictly parse wall-clock text in ``zone``; null when invalid or empty.

    Lenient inputs (single-digit fields, hour 25, trailing text) give null.
    """
    local = F.try_to_timestamp(_c(col), F.lit(pattern))
    return F.to_utc_timestamp(local, zone)


def is_valid_time(col: Column | str, pattern: str) -> Column:
    """True when the text is a real date and time in ``pattern``; never null."""
    return F.coalesce(F.try_to_timestamp(_c(col), F.lit(pattern)).isNotNull(), F.lit(False))


def format_local(col: Column | str, pattern: str, zone: str = DEFAULT_ZONE) -> Column:
    """Render an instant as wall-clock text of ``zone`` (seconds truncated)."""
    return F.date_format(F.from_utc_timestamp(_c(col), zone), pattern)


def local_date(col: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date of an instant in ``zone``."""
    return F.to_date(F.from_utc_timestamp(_c(col), zone))


def epoch_millis(col: Column | str) -> Column:
    return F.unix_millis(_c(col))


def floor_millis(col: Column | str, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms``."""
    c = _c(col)
    return c - F.pmod(c, F.lit(unit_ms))


def hour_utc(col: Column | str) -> Column:
    return F.date_trunc("hour", _c(col))


# Layout of the "today" bounds: compact date and time.
TODAY_PATTERN = "yyyyMMddHHmmss"


def day_start_label(col: Column | str, zone: str = DEFAULT_ZONE,
                    pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Start of the instant's local day (00:00:00) rendered with ``pattern``."""
    return F.date_format(F.date_trunc("day", F.from_utc_timestamp(_c(col), zone)), pattern)


def day_end_label(col: Column | str, zone: str = DEFAULT_ZONE,
                  pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """End of the instant's local day as a label (23:59:59, no fraction).

    A label only: it is one second short of the next day and must not be used
    as a range bound.
    """
    start = F.date_trunc("day", F.from_utc_timestamp(_c(col), zone))
    return F.date_format(start + F.expr("INTERVAL 86399 SECONDS"), pattern)


def today_bounds(zone: str = DEFAULT_ZONE) -> tuple[Column, Column]:
    """Start and end labels of the current local day, as ``yyyyMMddHHmmss``."""
    now = F.current_timestamp()
    return day_start_label(now, zone, TODAY_PATTERN), day_end_label(now, zone, TODAY_PATTERN)
