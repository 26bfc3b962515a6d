"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: What separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_RUN = "[ \\t-\\r]+"


#: Keys up to which a set of them is sent to every task; 8 MB of numbers.
MOST_SENT_KEYS = 1_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    parts = F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")
    return F.size(parts).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body's lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in the one column of ``keys``.

    If the keys are few the rows stay where they are; otherwise both sides are shuffled.
    """
    listed = keys.toDF("_listed")
    if listed.limit(MOST_SENT_KEYS + 1).count() <= MOST_SENT_KEYS:
        listed = F.broadcast(listed)
    return rows.join(listed, F.col(key) == F.col("_listed"), "left_semi")


def in_few_parts(df: DataFrame, n_rows: int) -> DataFrame:
    """The same rows in one partition for every 100,000 of ``n_rows``, or as many as there are.

    Loops over small tables would otherwise write a tiny file per partition and step.
    """
    return df.coalesce(1 + n_rows // 100_000)


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply a batch function inside each task; ``make`` prepares it once for the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(run, schema)
