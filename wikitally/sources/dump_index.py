"""Reader of multistream index files: UTF-8 lines ``offset:page_id:title``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.operators.dumps import parse_index_lines


def read_index_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw index lines with the file they came from (``source_file``, ``line``)."""
    paths = [path] if isinstance(path, str) else path
    return (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("_metadata.file_name").alias("source_file"), F.col("value").alias("line")))


def read_dump_index(spark: SparkSession, path: str | list[str],
                    keep_colon_titles: bool = False) -> DataFrame:
    """``stream_offset, page_id, title`` from index files (see ``parse_index_lines``)."""
    return parse_index_lines(read_index_lines(spark, path), keep_colon_titles)
