"""Column expressions over JSON text held as Spark VARIANT values.

Payloads are parsed once with ``try_parse_json`` (null when malformed,
truncated or followed by more text). Member accessors check the JSON type of the member, so a string
member is never confused with a number rendered as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def with_parsed(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Add column ``name``: JSON text as a VARIANT; null for null, empty or malformed text.

    The text is parsed as the first item of a list that ends with 0, so anything
    after its value makes the list different and the result null. The parser
    alone would ignore such text. ``explode`` keeps filters from being pushed
    below the parsing, where they would repeat it.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(",0]")))
    alone = ((F.try_variant_get("_listed", "$[1]", "string") == "0")
             & F.try_variant_get("_listed", "$[2]", "variant").isNull())
    return (df.withColumn("_listed", F.explode(F.array(listed)))
            .withColumn(name, F.when(alone, F.try_variant_get("_listed", "$[0]", "variant"))).drop("_listed"))


def is_object(v: Column | str) -> Column:
    """True when the variant holds a JSON object; false for null or other values."""
    return F.coalesce(F.schema_of_variant(_c(v)).startswith("OBJECT"), F.lit(False))


def member(v: Column | str, path: str) -> Column:
    """The member at a JSON path as a variant (null when missing)."""
    return F.try_variant_get(_c(v), path, "variant")


def member_type(v: Column | str, path: str) -> Column:
    """Spark type name of the member: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN,
    VOID (JSON null), OBJECT<..> or ARRAY<..>; null when missing."""
    return F.schema_of_variant(member(v, path))


def string_member(v: Column | str, path: str) -> Column:
    """The member when it is a JSON string, else null."""
    return F.when(member_type(v, path) == "STRING", F.try_variant_get(_c(v), path, "string"))


def integer_member(v: Column | str, path: str, target: str = "bigint",
                   digit_strings: bool = True) -> Column:
    """The member as an integer when it is a JSON integer (or a string of decimal
    digits, when allowed), else null."""
    t = member_type(v, path)
    is_int = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    if digit_strings:
        is_int = is_int | ((t == "STRING")
                           & F.try_variant_get(_c(v), path, "string").rlike(r"^-?[0-9]+$"))
    return F.when(is_int, F.try_variant_get(_c(v), path, target))


def number_member(v: Column | str, path: str) -> Column:
    """The member as a double when it is a JSON number (integer or decimal), else null."""
    t = member_type(v, path)
    numeric = t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(_c(v), path, "double"))


def string_list_member(v: Column | str, path: str) -> Column:
    """The member as a list of strings when it is a JSON array, else null."""
    return F.when(member_type(v, path).startswith("ARRAY"),
                  F.try_variant_get(_c(v), path, "array<string>"))


def render(v: Column | str) -> Column:
    """JSON text of a variant."""
    return F.to_json(_c(v))
