"""Reader of pageview files: headerless, space-separated, six fields, plain or bz2."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wikitally.functions.names import month_from_filename

FIELDS = ("project", "page_title", "page_id", "access_method", "view_count", "view_sequence")


def _parse(raw: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), " ", -1)
    well_formed = F.size(parts) == len(FIELDS)
    page_id_text = F.get(parts, F.lit(2))
    page_id = F.when(page_id_text == "null", F.lit(None).cast("bigint")).otherwise(
        F.when(page_id_text.rlike(r"^-?[0-9]+$"), page_id_text.try_cast("bigint")))
    count_text = F.get(parts, F.lit(4))
    view_count = F.when(count_text.rlike(r"^-?[0-9]+$"), count_text.try_cast("bigint"))
    malformed = (~well_formed
                 | ((page_id_text != "null") & page_id.isNull())
                 | view_count.isNull())
    return raw.select(
        F.when(well_formed, F.get(parts, F.lit(0))).alias("project"),
        F.when(well_formed, F.get(parts, F.lit(1))).alias("page_title"),
        F.when(well_formed, page_id).alias("page_id"),
        F.when(well_formed, F.get(parts, F.lit(3))).alias("access_method"),
        F.when(well_formed, view_count).alias("view_count"),
        F.when(well_formed, F.get(parts, F.lit(5))).alias("view_sequence"),
        month_from_filename(F.col("_metadata.file_name")).alias("ds"),
        F.col("_metadata.file_name").alias("file_name"),
        malformed.alias("malformed"),
    )


def read_pageview_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Every line with its six typed fields, ``ds``, ``file_name`` and a ``malformed`` flag.

    Fields are split on single spaces with no quote or escape character, so a title
    that starts with ``"`` or holds ``%`` stays one field.  The literal ``null`` is a
    missing page id.  Lines are split on ``\\n`` only.  bz2 files are decompressed by
    Hadoop's splittable codec, so one large file is read by many tasks.
    """
    paths = [path] if isinstance(path, str) else path
    raw = spark.read.option("lineSep", "\n").text(paths)
    return _parse(raw)


def read_pageviews(spark: SparkSession, path: str | list[str], counts: Observation | None = None) -> DataFrame:
    """Well-formed lines: the six fields and the month ``ds`` named by each file.

    ``counts`` receives the number of ``lines`` and of ``malformed`` ones among them, counted while the lines
    are read for whatever is done with them first.
    """
    lines = read_pageview_lines(spark, path)
    if counts is not None:
        lines = lines.observe(counts, F.count(F.lit(1)).alias("lines"), F.count_if("malformed").alias("malformed"))
    return lines.filter(~F.col("malformed")).select(*FIELDS, "ds")


def malformed_counts(lines: DataFrame) -> DataFrame:
    """Per file, the number of lines that do not carry six well-typed fields."""
    return (lines.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("malformed").alias("malformed")))
