"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import tempfile
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return ("num", float(f"{f:.9g}"))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return ("num", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    ts_cols = {f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))}
    for row in df.select(*cols).collect():
        out.append(tuple(("ts", row[i]) if (name in ts_cols and row[i] is not None) else _norm(row[i])
                         for i, name in enumerate(df.columns)))
    return out


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = _connect(tables_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


_FLAT = ("BIGINT", "INTEGER", "SMALLINT", "TINYINT", "HUGEINT", "UBIGINT", "DOUBLE", "FLOAT",
         "VARCHAR", "BOOLEAN", "DATE", "TIMESTAMP", "TIMESTAMP WITH TIME ZONE", "BLOB")


def _duck_norm(col: str, typ: str, side: str) -> str:
    c = f'"{col}"'
    if typ.startswith("TIMESTAMP"):
        return f"CAST({c} AS BIGINT)" if side == "spark" else f"epoch_us({c})"
    if typ == "DATE":
        return f"CAST({c} AS VARCHAR)"
    if typ in ("DOUBLE", "FLOAT") or typ.startswith("DECIMAL"):
        return f"round(CAST({c} AS DOUBLE), 6)"
    if "INT" in typ:
        return f"CAST({c} AS BIGINT)"
    return c


def _matches_in_duckdb(df: DataFrame, sql: str, tables_dir: str, max_report: int) -> int | None:
    """Exact multiset comparison inside DuckDB for flat results; None if not flat."""
    con = _connect(tables_dir)
    rel = con.sql(sql)
    types = [str(t) for t in rel.types]
    if not all(t in _FLAT or t.startswith("DECIMAL") for t in types):
        return None
    cols = rel.columns
    assert list(df.columns) == list(cols), (df.columns, cols)
    out = tempfile.mkdtemp(prefix="oracle-")
    spark_cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            spark_cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            spark_cols.append(F.col(f.name))
    df.select(*spark_cols).write.parquet(f"{out}/got")
    got = ", ".join(f"{_duck_norm(c, t, 'spark')} AS \"{c}\"" for c, t in zip(cols, types))
    exp = ", ".join(f"{_duck_norm(c, t, 'oracle')} AS \"{c}\"" for c, t in zip(cols, types))
    con.sql(f"CREATE TEMP TABLE expected AS SELECT {exp} FROM ({sql})")
    con.sql(f"CREATE TEMP TABLE got AS SELECT {got} FROM read_parquet('{out}/got/*.parquet')")
    missing = con.sql("SELECT * FROM (SELECT * FROM expected EXCEPT ALL SELECT * FROM got)").fetchall()
    extra = con.sql("SELECT * FROM (SELECT * FROM got EXCEPT ALL SELECT * FROM expected)").fetchall()
    assert not missing and not extra, (
        f"missing {len(missing)} e.g. {missing[:max_report]}; extra {len(extra)} e.g. {extra[:max_report]}")
    return con.sql("SELECT count(*) FROM got").fetchall()[0][0]


def _connect(tables_dir: str):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_matches(df: DataFrame, sql: str, tables_dir: str, max_report: int = 5) -> int:
    n = _matches_in_duckdb(df, sql, tables_dir, max_report)
    if n is not None:
        return n
    cols, expected = duck_rows(sql, tables_dir)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing = ce - cg
    extra = cg - ce
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:max_report]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:max_report]}")
    return len(got)
