"""Pageview aggregation, category membership and popularity ranking.

All aggregations are plain ``groupBy``s, so Spark combines partial sums on the
map side before the shuffle: a page that holds a large share of all lines costs
one row per map task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikitally.functions import names
from wikitally.functions.text import decode_title

DEFAULT_CATEGORY = "Living_people"
DEFAULT_TOP_N = 10_000
PERSON_ENTITY = 1


def project_pageviews(lines: DataFrame, project: str | None = None) -> DataFrame:
    """Page id and count of each line, optionally of one project only (exact match)."""
    if project is not None:
        lines = lines.filter(F.col("project") == project)
    return lines.select("page_id", "view_count")


def drop_missing(df: DataFrame, column: str = "page_id") -> DataFrame:
    """Rows whose ``column`` is not null; empty strings and zero counts stay."""
    return df.filter(F.col(column).isNotNull())


def with_month(lines: DataFrame, file_column: str = "source_file") -> DataFrame:
    return lines.withColumn("ds", names.month_from_filename(file_column))


def monthly_pageviews(lines: DataFrame) -> DataFrame:
    """Views per (month, page) across projects, access methods and files.

    ``lines`` carries ``ds`` or a ``source_file`` to derive it from.  Lines without a
    page id are dropped; repeated lines count each time.
    """
    if "ds" not in lines.columns:
        lines = with_month(lines)
    return (drop_missing(lines.select("ds", "page_id", "view_count"))
            .groupBy("ds", "page_id")
            .agg(F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("view_count")))


def pageview_rollup(monthly: DataFrame) -> DataFrame:
    """Views per page across all months (pages of every project merged by id)."""
    return (monthly.groupBy("page_id")
            .agg(F.sum("view_count").cast("bigint").alias("view_count")))


def line_rollup(lines: DataFrame) -> DataFrame:
    """Views per page straight from the lines: the same totals as the monthly route
    with one aggregation (and one shuffle) instead of two."""
    return (drop_missing(lines.select("page_id", "view_count"))
            .groupBy("page_id").agg(F.sum("view_count").cast("bigint").alias("view_count")))


def project_rollup(lines: DataFrame, project: str) -> DataFrame:
    """Views per page of one project only, so other wikis sharing an id are not merged."""
    return pageview_rollup(drop_missing(project_pageviews(lines, project)))


def category_targets(link_targets: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Link targets whose title, decoded as UTF-8, equals ``category`` exactly.

    Decoding with replacement is one-to-one on valid UTF-8 and never yields a valid
    title from invalid bytes, so the test is a byte comparison that Parquet can push
    down; string titles are compared after the same decoding.
    """
    title_type = dict(link_targets.dtypes)["lt_title"]
    if title_type == "binary":
        cond = F.col("lt_title") == F.lit(bytearray(category.encode("utf-8")))
    else:
        cond = decode_title(F.col("lt_title").cast("binary")) == category
    return link_targets.filter(cond).select("lt_id")


def category_members(links: DataFrame, link_targets: DataFrame, pages: DataFrame,
                     category: str = DEFAULT_CATEGORY, namespace: int = 0,
                     link_type: str = "page") -> DataFrame:
    """Direct members of a category: ``page_id, page_title`` of pages in ``namespace``.

    No descent into subcategories.  A page linked through several matching targets
    appears once.  The category's targets are a filtered slice of ``link_targets``;
    adaptive execution broadcasts it when it is small and keeps a shuffle join when
    it is not, so no size is assumed.
    """
    targets = category_targets(link_targets, category)
    member_ids = (links.filter(F.col("cl_type") == link_type)
                  .join(targets, links.cl_target_id == targets.lt_id, "left_semi")
                  .select(F.col("cl_from").alias("page_id")))
    return (pages.filter(F.col("page_namespace") == namespace)
            .select("page_id", "page_title")
            .join(member_ids, "page_id", "left_semi"))


#: Parts into which the links of every category are split when they meet the category's title.
CATEGORY_PARTS = 16


def category_memberships(links: DataFrame, link_targets: DataFrame, pages: DataFrame, namespace: int = 0,
                         link_type: str = "page", parts: int = CATEGORY_PARTS) -> DataFrame:
    """(category, page_id) for the direct members of every category, each page once.

    A few categories hold most of the links.  The titles are therefore repeated ``parts`` times and the links
    of a category dealt to that many tasks.  The repeated titles are merged, not broadcast: Spark judges their
    size without the repeats, and every executor would hold them all.
    """
    titles = link_targets.select(F.col("lt_id"), decode_title(F.col("lt_title").cast("binary")).alias("category"),
                                 F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    articles = pages.where(F.col("page_namespace") == namespace).select("page_id")
    linked = (links.where(F.col("cl_type") == link_type).select(F.col("cl_from").alias("page_id"), "cl_target_id")
              .join(articles, "page_id", "left_semi")
              .withColumn("_own", F.pmod(F.xxhash64("page_id"), F.lit(parts)).cast("int")))
    return (linked.join(titles.hint("merge"), (F.col("cl_target_id") == F.col("lt_id")) & (F.col("_own") == F.col("_part")))
            .select("category", "page_id").distinct())


def category_views(memberships: DataFrame, rollup: DataFrame) -> DataFrame:
    """Per category: members, their views and the most viewed member (ties to the smaller id).

    Sums, counts and the top member all merge, so a large category costs one row per task.
    """
    viewed = memberships.join(rollup, "page_id", "left")
    top = F.max(F.when(F.col("view_count").isNotNull(), F.struct("view_count", (-F.col("page_id")).alias("minus"))))
    return (viewed.groupBy("category")
            .agg(F.count("*").alias("members"), F.coalesce(F.sum("view_count"), F.lit(0)).cast("bigint").alias("view_count"),
                 top.alias("_top"))
            .select("category", "members", "view_count", (-F.col("_top.minus")).alias("top_page_id")))


def ranking_changes(monthly: DataFrame, members: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` most viewed members of each month with their rank there and in the month before.

    Ranks beyond ``top_n`` are dropped in every task before the months are put together.
    """
    order = Window.partitionBy("ds").orderBy(F.desc("view_count"), "page_id")
    ranked = (monthly.where("ds IS NOT NULL").join(members.select("page_id"), "page_id", "left_semi")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
              .select("ds", "page_id", "view_count", F.col("rank").cast("bigint").alias("rank")))
    earlier = Window.partitionBy("page_id").orderBy("ds")
    previous = F.when(F.lag("ds").over(earlier) == F.add_months("ds", -1), F.lag("rank").over(earlier))
    return ranked.withColumn("previous_rank", previous)


def attach_popularity(members: DataFrame, rollup: DataFrame) -> DataFrame:
    """Total views of each member; members without views disappear."""
    return members.join(rollup, "page_id", "inner")


def top_targets(ranked: DataFrame, top_n: int = DEFAULT_TOP_N,
                entity_type: int = PERSON_ENTITY) -> DataFrame:
    """The ``top_n`` most viewed rows, ties by smaller page id, tagged with ``entity_type``.

    Planned as a per-partition top-k followed by one merge of at most ``top_n`` rows
    per partition, never a global sort.
    """
    return (ranked.orderBy(F.col("view_count").desc(), F.col("page_id").asc())
            .limit(top_n)
            .select("page_id", "view_count", F.lit(entity_type).cast("int").alias("entity_type")))


def target_monthly_views(monthly: DataFrame, targets: DataFrame) -> DataFrame:
    """Monthly series of each target; ``targets`` holds at most ``top_n`` rows."""
    return (monthly.join(F.broadcast(targets.select("page_id")), "page_id", "left_semi")
            .select("ds", "page_id", "view_count"))


def view_file_quality(lines: DataFrame) -> DataFrame:
    """Per source file: lines, lines without page id, zero counts and exact repeats.

    Exact repeats are counted by grouping identical rows first; partial aggregation
    folds repeats on the map side, so the shuffle carries each distinct row once.
    """
    distinct_rows = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("source_file")
            .agg(F.sum("n").alias("lines"),
                 F.sum(F.when(F.col("page_id").isNull(), F.col("n")).otherwise(0)).alias("missing_id"),
                 F.sum(F.when(F.col("view_count") == 0, F.col("n")).otherwise(0)).alias("zero_views"),
                 (F.sum("n") - F.count(F.lit(1))).alias("repeated"))
            .select("source_file", names.month_from_filename("source_file").alias("ds"),
                    *[F.col(c).cast("bigint").alias(c)
                      for c in ("lines", "missing_id", "zero_views", "repeated")]))
