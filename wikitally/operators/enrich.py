"""From ranked targets to labelling contexts: bodies, news, rendered prompts and order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.functions.keys import seeded_order
from wikitally.functions.prompts import build_messages
from wikitally.functions.text import display_title, render_context
from wikitally.operators.dumps import last_revision_text

PERSON = "person"


def _bounded_ids(targets: DataFrame) -> DataFrame:
    """Target ids to broadcast: the ranking keeps at most ``top_n`` rows."""
    return F.broadcast(targets.select("page_id"))


def inference_targets(targets: DataFrame, pages: DataFrame, dump_pages: DataFrame,
                      namespace: int = 0) -> DataFrame:
    """Id, title and current body of each article target that has a non-null body.

    The body is the dump page of the same id; targets without one are dropped.  Both
    the wiki pages and the dump are filtered against the broadcast target ids before
    anything is shuffled.
    """
    ids = _bounded_ids(targets)
    titles = (pages.filter(F.col("page_namespace") == namespace)
              .join(ids, "page_id", "left_semi").select("page_id", "page_title"))
    bodies = (dump_pages.select(F.col("id").alias("page_id"), "revision")
              .join(ids, "page_id", "left_semi")
              .select("page_id", last_revision_text().alias("page_body"))
              .filter(F.col("page_body").isNotNull()))
    return titles.join(bodies, "page_id", "inner")


def enrich_bodies(targets: DataFrame, pages: DataFrame, dump_pages: DataFrame) -> DataFrame:
    """Attach a body to each target by title; targets without a body are dropped.

    The target's display title must equal a dump page title exactly; among several
    matching dump pages the smallest id is used.  Dump pages are cut down to the
    broadcast set of target titles before the ``min`` per title.
    """
    keyed = (pages.join(_bounded_ids(targets), "page_id", "left_semi")
             .select("page_id", "page_title", display_title("page_title").alias("_title")))
    wanted = F.broadcast(keyed.select(F.col("_title").alias("title")).distinct())
    first_match = (dump_pages.select("id", "title", last_revision_text().alias("_body"))
                   .join(wanted, "title", "left_semi")
                   .groupBy("title").agg(F.min(F.struct("id", "_body")).alias("_m"))
                   .select(F.col("title").alias("_title"), F.col("_m._body").alias("page_body")))
    return (keyed.join(first_match, "_title", "inner")
            .filter(F.col("page_body").isNotNull())
            .select("page_id", "page_title", "page_body"))


def build_contexts(targets_with_body: DataFrame, page_type: str = PERSON) -> DataFrame:
    """Context rows: display title, a constant type, an empty news list and the body."""
    return targets_with_body.select(
        "page_id", display_title("page_title").alias("page_title"),
        F.lit(page_type).alias("page_type"),
        F.array().cast("array<string>").alias("recent_news"),
        F.col("page_body").alias("wikipedia_body"))


def news_titles(contexts: DataFrame, news: DataFrame, bounded: bool = True) -> DataFrame:
    """``page_id, recent_news``: titles of every news row about the page, by news id.

    Every row counts, copies and blank titles included.  The news are cut to the
    context pages first; each page's list is assembled by partial aggregation.
    Labelling contexts come from the ranked targets (at most ``top_n`` rows), so by
    default their ids are broadcast and the news table is never shuffled whole;
    pass ``bounded=False`` for an unbounded set of contexts.
    """
    ids = contexts.select("page_id")
    cut = F.broadcast(ids) if bounded else ids
    lists = (news.join(cut, "page_id", "left_semi")
             .groupBy("page_id")
             .agg(F.array_sort(F.collect_list(F.struct("id", "title"))).alias("_n"))
             .select("page_id", F.transform("_n", lambda n: n.getField("title")).alias("recent_news")))
    return (ids.join(lists, "page_id", "left")
            .select("page_id", F.coalesce("recent_news", F.array().cast("array<string>"))
                    .alias("recent_news")))


def attach_news(contexts: DataFrame, news: DataFrame) -> DataFrame:
    """Contexts with ``recent_news`` filled from the news table."""
    return (contexts.drop("recent_news").join(news_titles(contexts, news), "page_id", "left")
            .select("page_id", "page_title", "page_type", "recent_news", "wikipedia_body"))


def render_contexts(contexts: DataFrame) -> DataFrame:
    return contexts.select("page_id", render_context("page_title", "wikipedia_body",
                                                     "recent_news").alias("context"))


def apply_rubric(rendered: DataFrame, system: str, task: str) -> DataFrame:
    """Messages for every context under one rubric given as plain texts."""
    return rendered.select("page_id", build_messages(F.lit(system), F.lit(task),
                                                     F.col("context")).alias("messages"))


def apply_rubrics(rendered: DataFrame, rubrics: DataFrame) -> DataFrame:
    """One row per (context, rubric) with its messages, tagged by dimension.

    The rubric table is caller configuration (a handful of rows) and is broadcast to
    pair with every context; the output is exactly contexts × rubrics.
    """
    paired = rendered.join(F.broadcast(rubrics.select("dimension", "system", "task")),
                           how="cross")
    return paired.select("page_id", "dimension",
                         build_messages("system", "task", "context").alias("messages"))


def shuffle_contexts(contexts: DataFrame, seed: str) -> DataFrame:
    """Contexts in a pseudo-random order reproducible from ``seed``, each exactly once.

    The order key is MD5 of ``seed:page_id``; the sort is a distributed range sort.
    """
    return (contexts.withColumn("shuffle_key", seeded_order(seed, "page_id"))
            .orderBy("shuffle_key", "page_id"))
