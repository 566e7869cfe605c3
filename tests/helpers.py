"""Comparison helpers: DuckDB reference SQL against Spark results, as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


TABLES = ("postings", "posting_updates", "industry_map", "denied_postings")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def spark_rows(df, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in df.collect())


def duck_rows(con, sql, digits=6):
    return Counter(tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, digits=6):
    cols = list(con.execute(sql).description)
    assert [c[0] for c in cols] == df.columns, (df.columns, [c[0] for c in cols])
    a, b = spark_rows(df, digits), duck_rows(con, sql, digits)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (list(only_spark.items())[:5], list(only_duck.items())[:5])
