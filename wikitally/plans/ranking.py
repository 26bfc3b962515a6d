"""Jobs: pageview totals, category members and the popularity ranking of targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.functions import names
from wikitally.operators import popularity as pop
from wikitally.operators.redirects import credit_redirects
from wikitally.sources import sinks, storage
from wikitally.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "view_lines")


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    return pop.line_rollup(_lines(spark, root))


def _members(spark: SparkSession, root: str, category: str = pop.DEFAULT_CATEGORY) -> DataFrame:
    return pop.category_members(read_table(spark, root, "category_link"),
                                read_table(spark, root, "link_target"),
                                read_table(spark, root, "wiki_page"), category)


def rank_category(spark: SparkSession, root: str, category: str = pop.DEFAULT_CATEGORY,
                  top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """The plan ranking the members of ``category`` by total views, first ``top_n`` kept."""
    members = _members(spark, root, category).select("page_id")
    return pop.top_targets(pop.attach_popularity(members, _rollup(spark, root)), top_n)


def ranked_targets(spark: SparkSession, root: str, category: str = pop.DEFAULT_CATEGORY,
                   top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """The ranked targets, materialised once for jobs that read them from several branches.

    At most ``top_n`` rows; those jobs read the checkpoint instead of re-running the
    scan and aggregation of every pageview line in each branch.
    """
    return storage.materialize(rank_category(spark, root, category, top_n))


def monthly_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Views per (month, page) over every pageview line with a page id."""
    return pop.monthly_pageviews(_lines(spark, root))


def pageview_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Views per page over all months."""
    return _rollup(spark, root)


def project_pageviews(spark: SparkSession, root: str, project: str = "en.wikipedia") -> DataFrame:
    """Page id and count of the lines of one project."""
    return pop.project_pageviews(_lines(spark, root), project)


def drop_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Pageview lines that carry a page id, unchanged."""
    return pop.drop_missing(_lines(spark, root), "page_id")


def project_rollup(spark: SparkSession, root: str, project: str = "en.wikipedia") -> DataFrame:
    """Total views per page of one project."""
    return pop.project_rollup(_lines(spark, root), project)


def month_from_filename(spark: SparkSession, root: str) -> DataFrame:
    """The month each pageview file covers."""
    files = _lines(spark, root).select("source_file").distinct()
    return files.select("source_file", names.month_from_filename("source_file").alias("ds"))


def view_file_quality(spark: SparkSession, root: str) -> DataFrame:
    """Line, missing-id, zero-count and repeat counts per pageview file."""
    return pop.view_file_quality(_lines(spark, root))


def category_members(spark: SparkSession, root: str,
                     category: str = pop.DEFAULT_CATEGORY) -> DataFrame:
    """Direct article members of ``category``."""
    return _members(spark, root, category)


def attach_popularity(spark: SparkSession, root: str,
                      category: str = pop.DEFAULT_CATEGORY) -> DataFrame:
    """Members of ``category`` with their total views; members without views dropped."""
    members = _members(spark, root, category).select("page_id")
    return pop.attach_popularity(members, _rollup(spark, root))


def top_targets(spark: SparkSession, root: str, category: str = pop.DEFAULT_CATEGORY,
                top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` most viewed members of ``category`` as entity type 1."""
    return rank_category(spark, root, category, top_n)


def target_monthly_views(spark: SparkSession, root: str,
                         category: str = pop.DEFAULT_CATEGORY,
                         top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """Monthly views of each ranked target.

    The monthly totals are computed once and materialised; the ranking (through
    the rollup of those totals) and the series both read them, so the pageview
    lines are scanned a single time.
    """
    monthly = storage.materialize(pop.monthly_pageviews(_lines(spark, root)))
    members = _members(spark, root, category).select("page_id")
    targets = pop.top_targets(pop.attach_popularity(members, pop.pageview_rollup(monthly)), top_n)
    return pop.target_monthly_views(monthly, targets)


def redirect_pageviews(spark: SparkSession, root: str) -> DataFrame:
    """Views per page, those of redirect pages counted for the article they lead to."""
    return credit_redirects(_rollup(spark, root), read_table(spark, root, "dump_pages"))


def category_views(spark: SparkSession, root: str) -> DataFrame:
    """Members, views and most viewed member of every category, to choose which to rank next."""
    memberships = pop.category_memberships(read_table(spark, root, "category_link"), read_table(spark, root, "link_target"),
                                           read_table(spark, root, "wiki_page"))
    return pop.category_views(memberships, _rollup(spark, root))


def ranking_changes(spark: SparkSession, root: str, category: str = pop.DEFAULT_CATEGORY,
                    top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """The most viewed members of ``category`` in each month, with their rank in the month before."""
    return pop.ranking_changes(monthly_pageviews(spark, root), _members(spark, root, category), top_n)


def pageview_rollup_refresh(spark: SparkSession, root: str, monthly_path: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Rebuild the rollup table in full from the monthly table.

    Without ``monthly_path`` the monthly totals are computed from the lines.
    """
    monthly = (spark.read.parquet(monthly_path) if monthly_path
               else pop.monthly_pageviews(_lines(spark, root)))
    out = out or storage.work_area(spark, "pageview_rollup")
    sinks.replace_table(pop.pageview_rollup(monthly), out)
    return spark.read.parquet(out)


def target_entities_refresh(spark: SparkSession, root: str, rollup_path: str | None = None,
                            out: str | None = None, category: str = pop.DEFAULT_CATEGORY,
                            top_n: int = pop.DEFAULT_TOP_N) -> DataFrame:
    """Rank the category's members and replace the target entities table in full."""
    rollup = spark.read.parquet(rollup_path) if rollup_path else _rollup(spark, root)
    members = _members(spark, root, category).select("page_id")
    out = out or storage.work_area(spark, "target_entities")
    sinks.replace_table(pop.top_targets(pop.attach_popularity(members, rollup), top_n), out)
    return spark.read.parquet(out)


_MONTH_SQL = "CAST(try_strptime(nullif(regexp_extract(source_file, 'pageviews-([0-9]{6})', 1), ''), '%Y%m') AS DATE)"

MONTHLY_PAGEVIEWS_SQL = f"""
SELECT {_MONTH_SQL} AS ds, page_id, CAST(sum(view_count) AS BIGINT) AS view_count
FROM view_lines WHERE page_id IS NOT NULL GROUP BY 1, 2
"""

PAGEVIEW_ROLLUP_SQL = """
SELECT page_id, CAST(sum(view_count) AS BIGINT) AS view_count
FROM view_lines WHERE page_id IS NOT NULL GROUP BY page_id
"""

PROJECT_PAGEVIEWS_SQL = """
SELECT page_id, view_count FROM view_lines WHERE project = 'en.wikipedia'
"""

DROP_MISSING_IDS_SQL = """
SELECT * FROM view_lines WHERE page_id IS NOT NULL
"""

PROJECT_ROLLUP_SQL = """
SELECT page_id, CAST(sum(view_count) AS BIGINT) AS view_count
FROM view_lines WHERE project = 'en.wikipedia' AND page_id IS NOT NULL GROUP BY page_id
"""

MONTH_FROM_FILENAME_SQL = f"""
SELECT DISTINCT source_file, {_MONTH_SQL} AS ds FROM view_lines
"""

VIEW_FILE_QUALITY_SQL = f"""
WITH d AS (SELECT *, count(*) AS n FROM view_lines GROUP BY ALL)
SELECT source_file, {_MONTH_SQL} AS ds,
       CAST(sum(n) AS BIGINT) AS lines,
       CAST(coalesce(sum(n) FILTER (WHERE page_id IS NULL), 0) AS BIGINT) AS missing_id,
       CAST(coalesce(sum(n) FILTER (WHERE view_count = 0), 0) AS BIGINT) AS zero_views,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM d GROUP BY source_file
"""

CATEGORY_MEMBERS_SQL = """
SELECT p.page_id, p.page_title FROM wiki_page p
WHERE p.page_namespace = 0 AND p.page_id IN (
  SELECT cl.cl_from FROM category_link cl JOIN link_target lt ON cl.cl_target_id = lt.lt_id
  WHERE cl.cl_type = 'page' AND lt.lt_title = CAST('Living_people' AS BLOB))
"""

ATTACH_POPULARITY_SQL = f"""
SELECT m.page_id, r.view_count
FROM ({CATEGORY_MEMBERS_SQL}) m JOIN ({PAGEVIEW_ROLLUP_SQL}) r USING (page_id)
"""

TOP_TARGETS_SQL = f"""
SELECT page_id, view_count, CAST(1 AS INTEGER) AS entity_type
FROM ({ATTACH_POPULARITY_SQL}) a
ORDER BY view_count DESC, page_id LIMIT 10000
"""

TARGET_MONTHLY_VIEWS_SQL = f"""
SELECT m.ds, m.page_id, m.view_count
FROM ({MONTHLY_PAGEVIEWS_SQL}) m WHERE m.page_id IN (SELECT page_id FROM ({TOP_TARGETS_SQL}) t)
"""

REDIRECT_PAGEVIEWS_SQL = f"""
WITH RECURSIVE links AS (
  SELECT d.id, t.next FROM dump_pages d
  JOIN (SELECT title, min(id) AS next FROM dump_pages GROUP BY title) t ON t.title = d.redirect_title),
reached AS (
  SELECT id, next FROM links
  UNION
  SELECT r.id, l.next FROM reached r JOIN links l ON l.id = r.next),
finals AS (SELECT id, next AS final FROM reached WHERE next NOT IN (SELECT id FROM links))
SELECT coalesce(f.final, r.page_id) AS page_id, CAST(sum(r.view_count) AS BIGINT) AS view_count,
       count(f.final) AS redirects
FROM ({PAGEVIEW_ROLLUP_SQL}) r LEFT JOIN finals f ON f.id = r.page_id GROUP BY 1
"""

# Titles that are not valid UTF-8 cannot be decoded here; the tables hold only a few.
CATEGORY_VIEWS_SQL = f"""
WITH m AS (
  SELECT DISTINCT decode(lt_title) AS category, p.page_id
  FROM category_link c JOIN link_target t ON t.lt_id = c.cl_target_id JOIN wiki_page p ON p.page_id = c.cl_from
  WHERE c.cl_type = 'page' AND p.page_namespace = 0)
SELECT m.category, count(*) AS members, CAST(coalesce(sum(r.view_count), 0) AS BIGINT) AS view_count,
       first(m.page_id ORDER BY r.view_count DESC, m.page_id) FILTER (WHERE r.view_count IS NOT NULL) AS top_page_id
FROM m LEFT JOIN ({PAGEVIEW_ROLLUP_SQL}) r USING (page_id) GROUP BY m.category
"""

RANKING_CHANGES_SQL = f"""
WITH r AS (
  SELECT v.ds, v.page_id, v.view_count, row_number() OVER (PARTITION BY v.ds ORDER BY v.view_count DESC, v.page_id) AS rank
  FROM ({MONTHLY_PAGEVIEWS_SQL}) v WHERE v.ds IS NOT NULL AND v.page_id IN (SELECT page_id FROM ({CATEGORY_MEMBERS_SQL}) m)
  QUALIFY rank <= 10000)
SELECT r.ds, r.page_id, r.view_count, r.rank, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.page_id = r.page_id AND b.ds = r.ds - INTERVAL 1 MONTH
"""
