"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import os
from decimal import Decimal

import duckdb
from pyspark.sql import Row


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, float):
        return round(v, 5)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    if isinstance(v, (dict, Row)):
        return [_norm(x) for x in (v.values() if isinstance(v, dict) else v)]
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_matches(df, con, sql: str, ordered: bool = False) -> None:
    rel = con.sql(sql)
    want = [tuple(r) for r in rel.fetchall()]
    got = [tuple(r) for r in df.collect()]
    assert list(df.columns) == list(rel.columns)
    if ordered:
        assert [tuple(_norm(x) for x in r) for r in got] == [tuple(_norm(x) for x in r) for r in want]
    else:
        assert rows(got) == rows(want)
