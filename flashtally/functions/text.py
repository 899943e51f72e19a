"""Column expressions for delimited text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, stripped from both ends the way Java's
# String.trim does (Spark's trim only strips spaces).
CONTROL_OR_SPACE_RUN_AT_ENDS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# One run of characters other than ASCII letters, digits and underscore, the
# ASCII-only meaning of the regex class \W.
NON_WORD_RUN = r"[^A-Za-z0-9_]+"


def trim_control(col: Column | str) -> Column:
    """Strip every character up to U+0020 (spaces, tabs, newlines) at both ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col,
                            CONTROL_OR_SPACE_RUN_AT_ENDS, "")


def split_fields(col: Column | str, limit: int = -1, sep: str = ",") -> Column:
    """Split at each separator, keeping empty fields, with no quoting.

    With ``limit`` > 0 at most ``limit`` strings are returned and the rest of
    the text, separators included, stays in the last one.
    """
    return F.split(F.col(col) if isinstance(col, str) else col, sep, limit)


def field(fields: Column | str, index: int) -> Column:
    """Zero-based element of an array of fields; null when the array is shorter."""
    return F.get(F.col(fields) if isinstance(fields, str) else fields, index)


def empty_to_null(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None)).otherwise(c)


def field_count(col: Column | str, sep: str = ",") -> Column:
    """Number of fields a separator splits the text into (one more than separators)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.size(F.split(c, sep, -1))


def utf8_text(col: Column | str) -> Column:
    """Decode a binary column as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
