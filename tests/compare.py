"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from meterlens.sources.tables import table_path

TABLES = [
    "bill_imports",
    "usage_items",
    "line_attributes",
    "line_attribute_updates",
    "import_deletions",
    "raw_csv_lines",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        if os.path.exists(table_path(tables_dir, t)):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str):
    columns, expected = duck(tables_dir, sql)
    got = spark_df.collect()
    assert list(spark_df.columns) == list(columns), (spark_df.columns, columns)
    a, b = rows(got), rows(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
