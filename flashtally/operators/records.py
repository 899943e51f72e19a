"""Typed records decoded from, and encoded to, JSON payloads.

Payloads are UTF-8 JSON objects. Decoding parses once to VARIANT and reads
each member with a type check, so a bad member gives null rather than a wrong
value; a payload that is not a JSON object (null, empty, truncated, a list or
a scalar) is rejected with its envelope. Encoding leaves out null members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flashtally.functions import json as J

# Members of a product change event, in payload order, with their types.
PRODUCT_FIELDS = [
    ("id", "bigint"), ("categoryId", "bigint"), ("code", "string"), ("shopId", "bigint"),
    ("shopName", "string"), ("brandId", "bigint"), ("brandName", "string"), ("name", "string"),
    ("imageUrl", "string"), ("status", "int"), ("type", "int"), ("tags", "array<string>"),
    ("price", "bigint"),
]

# Members of a metric point.
METRIC_MEMBERS = ["name", "timestamp", "fields", "tags"]


def text_member(v: Column | str, path: str) -> Column:
    """A string member as is; a number or boolean member as its text; else null."""
    t = J.member_type(v, path)
    scalar = (t == "STRING") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE",
                                     "FLOAT", "BOOLEAN") | t.startswith("DECIMAL")
    return F.when(scalar, F.try_variant_get(F.col(v) if isinstance(v, str) else v, path, "string"))


def member_as(v: str, name: str, kind: str) -> Column:
    path = f"$.{name}"
    if kind in ("bigint", "int"):
        return J.integer_member(v, path, kind)
    if kind == "string":
        return text_member(v, path)
    if kind == "array<string>":
        return J.string_list_member(v, path)
    raise ValueError(kind)


def parse_payloads(envelopes: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``v`` (the payload parsed to VARIANT) and ``_ok`` (it is a JSON object)."""
    return J.with_parsed(envelopes, F.col(value_col).cast("string"), "v").withColumn("_ok", J.is_object("v"))


def decode_products(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Typed product rows from parsed payloads that are objects."""
    return parsed.where("_ok").select(
        *keep, *[member_as("v", name, kind).alias(name) for name, kind in PRODUCT_FIELDS])


def decode_metrics(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """Typed metrics: name, timestamp (epoch ms), fields map of VARIANT, tags map."""
    fields_map = F.when(J.member_type("v", "$.fields").startswith("OBJECT"),
                        F.try_variant_get("v", "$.fields", "map<string,variant>"))
    tags_map = F.when(J.member_type("v", "$.tags").startswith("OBJECT"),
                      F.try_variant_get("v", "$.tags", "map<string,string>"))
    return parsed.where("_ok").select(
        *keep,
        J.string_member("v", "$.name").alias("name"),
        J.integer_member("v", "$.timestamp").alias("timestamp"),
        fields_map.alias("fields"),
        tags_map.alias("tags"),
        F.col("v"),
    )


def rejects(parsed: DataFrame, envelope_cols: list[str]) -> DataFrame:
    """Records whose payload is not a JSON object, with their envelope."""
    return parsed.where(~F.col("_ok")).select(*envelope_cols)


def encode(df: DataFrame, members: list[str]) -> Column:
    """A JSON object of the given columns; null members are left out."""
    return F.to_json(F.struct(*[F.col(m) for m in members]), {"ignoreNullFields": "true"})
