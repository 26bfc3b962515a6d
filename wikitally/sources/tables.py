"""Scans of the relational inputs: a folder of Parquet tables, catalog tables or JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIKI_TABLES = (
    "view_lines", "wiki_page", "link_target", "category_link", "dump_index_lines",
    "dump_pages", "news_entries", "model_replies", "verdicts", "gold_labels",
    "ledger_events", "claims",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """A database table read in parallel slices of ``partition_column`` when it is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()
