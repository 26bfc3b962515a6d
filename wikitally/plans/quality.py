"""Jobs that check the wiki tables and plan which source files to land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.functions import names
from wikitally.operators import landing
from wikitally.operators.quality import check_constraints as run_checks
from wikitally.sources.tables import read_table

LANDED_BEFORE = "2025-12-15"


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys and orphan references across the wiki tables."""
    return run_checks(read_table(spark, root, "wiki_page"), read_table(spark, root, "link_target"),
                      read_table(spark, root, "category_link"), read_table(spark, root, "view_lines"),
                      read_table(spark, root, "news_entries"))


def landed_pageview_keys(lines: DataFrame, landed_before: str) -> DataFrame:
    """Keys of the pageview files that had landed before ``landed_before``."""
    return (lines.filter(F.col("landed_at") < F.lit(landed_before).cast("timestamp_ntz"))
            .select(names.pageview_key("source_file").alias("key")).distinct())


def new_files(spark: SparkSession, root: str, landed_before: str = LANDED_BEFORE) -> DataFrame:
    """Pageview files named in the lines whose key had not landed by ``landed_before``."""
    lines = read_table(spark, root, "view_lines")
    files = lines.select(names.basename("source_file").alias("file_name"))
    return landing.new_files(files, landed_pageview_keys(lines, landed_before))


_ORPHAN = """
SELECT '{t}' AS table_name, '{c}' AS column_name, 'orphan' AS rule,
       CAST({c} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p}) GROUP BY {c}
"""

_DUPLICATE = """
SELECT '{t}' AS table_name, '{name}' AS column_name, 'duplicate' AS rule,
       {value} AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM {t} GROUP BY {cols} HAVING count(*) > 1
"""

CHECK_CONSTRAINTS_SQL = " UNION ALL ".join([
    _DUPLICATE.format(t="wiki_page", name="page_id", value="CAST(page_id AS VARCHAR)", cols="page_id"),
    _DUPLICATE.format(t="link_target", name="lt_id", value="CAST(lt_id AS VARCHAR)", cols="lt_id"),
    _DUPLICATE.format(t="category_link", name="cl_from,cl_target_id",
                      value="CAST(cl_from AS VARCHAR) || ':' || CAST(cl_target_id AS VARCHAR)",
                      cols="cl_from, cl_target_id"),
    _ORPHAN.format(t="category_link", c="cl_from", pk="page_id", p="wiki_page"),
    _ORPHAN.format(t="category_link", c="cl_target_id", pk="lt_id", p="link_target"),
    _ORPHAN.format(t="news_entries", c="page_id", pk="page_id", p="wiki_page"),
    _ORPHAN.format(t="view_lines", c="page_id", pk="page_id", p="wiki_page"),
])

NEW_FILES_SQL = """
SELECT DISTINCT regexp_extract(source_file, '([^/]*)$', 1) AS file_name,
       'pageviews/' || regexp_extract(source_file, '([^/]*)$', 1) AS key
FROM view_lines
WHERE 'pageviews/' || regexp_extract(source_file, '([^/]*)$', 1) NOT IN (
  SELECT 'pageviews/' || regexp_extract(source_file, '([^/]*)$', 1) FROM view_lines
  WHERE landed_at < TIMESTAMP '2025-12-15')
"""
