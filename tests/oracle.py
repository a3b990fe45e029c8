"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 6) -> Counter:
    return Counter(tuple(norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    cols = ", ".join(f'"{c}"' for c in columns)
    rows = con.sql(f"SELECT {cols} FROM rel").fetchall()
    return Counter(tuple(norm(x, digits) for x in r) for r in rows)


def assert_same(df, sql: str, data_dir: str, digits: int = 6, show: int = 5):
    con = duck(data_dir)
    expected = duck_rows(con, sql, df.columns, digits)
    got = spark_rows(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra of {sum(expected.values())}\n"
        f"missing: {list(missing)[:show]}\nextra: {list(extra)[:show]}")
