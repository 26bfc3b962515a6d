"""Comparison of a Spark result with the same query run by DuckDB over the same tables."""

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("view_lines", "wiki_page", "link_target", "category_link", "dump_index_lines",
          "dump_pages", "news_entries", "model_replies", "verdicts", "gold_labels",
          "ledger_events", "claims")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(norm(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df):
    return Counter(norm(r) for r in df.collect())


def duck_rows(root: str, sql: str):
    return Counter(norm(r) for r in duck(root).execute(sql).fetchall())


def assert_same(df, root: str, sql: str):
    got, want = spark_rows(df), duck_rows(root, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
    return sum(got.values())
