"""Views of redirect pages, credited to the article that readers end up on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.sources.storage import materialize


def redirect_links(dump_pages: DataFrame) -> DataFrame:
    """(id, next): where each redirect page leads; none for a title that no page bears.

    Titles are compared exactly; of several pages with the title, the one with the smallest id is meant.
    """
    sources = dump_pages.where("redirect_title IS NOT NULL").select("id", "redirect_title")
    wanted = sources.select(F.col("redirect_title").alias("title")).distinct()
    targets = (dump_pages.select("id", "title").join(wanted, "title", "left_semi")
               .groupBy(F.col("title").alias("redirect_title")).agg(F.min("id").alias("next")))
    return sources.join(targets, "redirect_title").select("id", "next")


def final_pages(links: DataFrame) -> DataFrame:
    """(id, final): the last page on the way from each page of ``links`` (id, next).

    Every turn doubles the steps taken, so chains of n redirects take about log2(n) turns.  Chains have pages
    at every distance from their end: once a turn brings no page to an end, the rest runs in circles and is
    left out.
    """
    ways = materialize(links.withColumn("open", F.lit(True)))
    waiting = ways.count()
    while waiting:
        onward = ways.select(F.col("id").alias("_at"), F.col("next").alias("_next"), F.col("open").alias("_open"))
        ways = materialize(ways.where("open").join(onward, F.col("next") == F.col("_at"), "left").select(
            "id", F.coalesce("_next", "next").alias("next"), F.coalesce("_open", F.lit(False)).alias("open"))
            .unionByName(ways.where("NOT open")))
        before, waiting = waiting, ways.where("open").count()
        if waiting == before:
            break
    return ways.where("NOT open").select("id", F.col("next").alias("final"))


def credit_redirects(rollup: DataFrame, dump_pages: DataFrame) -> DataFrame:
    """page_id, view_count and redirects (pages added) of every page that ends up with views.

    No view is lost: pages without a redirect, and those whose redirects run in a circle, keep their own.
    """
    finals = final_pages(redirect_links(dump_pages))
    owner = F.coalesce("final", "page_id")
    return (rollup.join(finals, F.col("page_id") == F.col("id"), "left")
            .groupBy(owner.alias("page_id"))
            .agg(F.sum("view_count").cast("bigint").alias("view_count"),
                 F.count("final").cast("bigint").alias("redirects")))
