"""Comparison helpers: DuckDB views over the same tables, and bag equality."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duck_bag(con, sql: str) -> Counter:
    return bag(con.sql(sql).fetchall())


def assert_same_bag(df, con, sql: str) -> None:
    left, right = spark_bag(df), duck_bag(con, sql)
    if left != right:
        extra = list((left - right).items())[:5]
        missing = list((right - left).items())[:5]
        raise AssertionError(
            f"spark rows {sum(left.values())}, oracle rows {sum(right.values())}; "
            f"only in spark: {extra}; only in oracle: {missing}")
