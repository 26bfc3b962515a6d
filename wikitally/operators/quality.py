"""Key, uniqueness and reference checks that a database would enforce on write."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _report(df: DataFrame, table: str, column: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                     F.lit(rule).alias("rule"), F.col("key_value").cast("string").alias("key_value"),
                     F.col("row_count").cast("bigint").alias("row_count"))


def duplicate_keys(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with the number of rows holding them."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).filter("row_count > 1")
    key_value = (F.col(keys[0]).cast("string") if len(keys) == 1
                 else F.concat_ws(":", *[F.col(k).cast("string") for k in keys]))
    return _report(counts.select(key_value.alias("key_value"), "row_count"), table,
                   ",".join(keys), "duplicate")


def orphan_references(df: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_key: str) -> DataFrame:
    """Non-null references to no parent row, counted per value.

    References are counted per value before the anti-join, so the big child table
    is folded to its distinct values map-side before it is shuffled.
    """
    counts = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    missing = counts.join(keys, column, "left_anti")
    return _report(missing.select(F.col(column).alias("key_value"), "row_count"), table, column,
                   "orphan")


def check_constraints(pages: DataFrame, link_targets: DataFrame, links: DataFrame,
                      lines: DataFrame, news: DataFrame) -> DataFrame:
    """Every duplicate key and orphan reference in the wiki tables, one row per value."""
    checks = [
        duplicate_keys(pages, "wiki_page", ["page_id"]),
        duplicate_keys(link_targets, "link_target", ["lt_id"]),
        duplicate_keys(links, "category_link", ["cl_from", "cl_target_id"]),
        orphan_references(links, "category_link", "cl_from", pages, "page_id"),
        orphan_references(links, "category_link", "cl_target_id", link_targets, "lt_id"),
        orphan_references(news, "news_entries", "page_id", pages, "page_id"),
        orphan_references(lines, "view_lines", "page_id", pages, "page_id"),
    ]
    return reduce(DataFrame.unionByName, checks)
