"""Helpers for tests: run DuckDB SQL over the Parquet tables and compare results.

Rows are compared as multisets of canonical values: structs become tuples in
field order, lists become tuples, floats are rounded to 9 significant digits
and timestamps become naive UTC datetimes.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb
from pyspark.sql import Row


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(v):
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, float):
        if v != v:
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return canon(v.item())
    return v


def multiset(rows) -> Counter:
    return Counter(canon(r) for r in rows)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = multiset(spark_df.collect())
    want = multiset(duckdb_rows(sql, tables_dir))
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())}; "
            f"unexpected {extra}; missing {missing}"
        )
