"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
import decimal
import glob
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A zone other than UTC, so that statements which depend on the session zone show up as failures.
    con.execute("SET TimeZone='Asia/Shanghai'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=key)


def assert_same(df, con, sql: str, columns: list[str] | None = None):
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if columns is not None:
        assert df.columns == columns, df.columns
    if got != want:
        have, need = Counter(got), Counter(want)
        extra = list((have - need).elements())[:5]
        missing = list((need - have).elements())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
