"""Queries over the stored verdict list: search, pick, audit, statistics and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.functions import verdicts as vf
from wikitally.functions.keys import seeded_order
from wikitally.functions.text import display_title, title_key

VERDICT_COLUMNS = ("id", "title", "canceled", "revocable", "confidence", "rationale",
                   "penance", "dimension")
UPDATE_FIELDS = ("canceled", "revocable", "confidence", "rationale", "penance", "dimension")


def _like_prefix(term: str) -> str:
    """A LIKE prefix pattern; ``%`` and ``_`` in ``term`` keep their wildcard meaning.

    The pattern uses ``!`` as its escape character, so a backslash or ``!`` in the
    term is matched as itself.
    """
    return term.lower().replace("!", "!!") + "%"


def _literal_prefix(term: str) -> str:
    lowered = term.lower()
    return "".join("!" + ch if ch in "!%_" else ch for ch in lowered) + "%"


def search_titles(verdicts: DataFrame, term: str | None, dimension: str | None = None,
                  literal: bool = False) -> DataFrame:
    """Verdicts whose lower-cased title starts with the lower-cased ``term``.

    By default ``%`` and ``_`` in the term are wildcards, as the public search has
    always treated them; ``literal=True`` matches them as plain characters.  An empty
    or missing term finds nothing.  ``dimension`` restricts the match when given.
    """
    if not term:
        return verdicts.filter(F.lit(False))
    pattern = _literal_prefix(term) if literal else _like_prefix(term)
    cond = F.like(F.lower(F.col("title")), F.lit(pattern), F.lit("!"))
    if dimension is not None:
        cond = cond & (F.col("dimension") == dimension)
    return verdicts.filter(cond)


def audit_verdicts(verdicts: DataFrame) -> DataFrame:
    """Verdicts that are not canceled yet carry a penance (an empty one counts)."""
    return verdicts.filter((F.col("canceled") == F.lit(False)) & F.col("penance").isNotNull())


def verdict_pages(verdicts: DataFrame, pages: DataFrame) -> DataFrame:
    """Each verdict with every article whose title is the same but for its way of writing.

    ``exact`` tells whether the titles are equal as they stand; verdicts without an article keep one row.
    """
    articles = (pages.where("page_namespace = 0")
                .select("page_id", display_title("page_title").alias("_title"))
                .withColumn("_key", title_key("_title")))
    return (verdicts.select("id", "title", title_key("title").alias("_own"))
            .join(articles, F.col("_own") == F.col("_key"), "left")
            .select("id", "page_id", (F.col("title") == F.col("_title")).alias("exact")))


def public_verdicts(verdicts: DataFrame) -> DataFrame:
    """What the public API exposes: every field but ``revocable``."""
    return verdicts.select(*vf.PUBLIC_COLUMNS)


def verdict_stats(verdicts: DataFrame) -> DataFrame:
    """One row: canceled, revocable-and-canceled, mean confidence and total counts."""
    return verdicts.agg(
        F.count_if(F.col("canceled")).cast("bigint").alias("canceled_count"),
        F.count_if(F.col("revocable") & F.col("canceled")).cast("bigint").alias("revocable_count"),
        F.avg("confidence").alias("average_confidence"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"),
    )


def verdict_stats_by(verdicts: DataFrame, *keys: str) -> DataFrame:
    """The verdict counts and ratios per group (for example per rubric dimension)."""
    stats = verdicts.groupBy(*keys).agg(
        F.count_if(F.col("canceled")).cast("bigint").alias("canceled_count"),
        F.count_if(F.col("revocable") & F.col("canceled")).cast("bigint").alias("revocable_count"),
        F.avg("confidence").alias("average_confidence"),
        F.count(F.lit(1)).cast("bigint").alias("total_count"))
    return verdict_ratios(stats)


def verdict_ratios(stats: DataFrame) -> DataFrame:
    """Adds the canceled share of all and the revocable share of canceled, in percent.

    A zero divisor gives null.
    """
    return stats.select(
        "*",
        (F.try_divide(F.col("canceled_count"), F.col("total_count")) * 100)
        .cast("double").alias("cancel_ratio"),
        (F.try_divide(F.col("revocable_count"), F.col("canceled_count")) * 100)
        .cast("double").alias("revocable_ratio"),
    )


def random_flagged(verdicts: DataFrame, dimension: str | None = None,
                   seed: str | None = None) -> DataFrame:
    """One canceled verdict chosen at random; reproducible when ``seed`` is given.

    With a seed the pick is the candidate with the smallest MD5 of ``seed:id``.  The
    plan is a top-1 per partition and one merge, never a sort of all candidates.  No
    candidate gives no row.
    """
    candidates = verdicts.filter(F.col("canceled"))
    if dimension is not None:
        candidates = candidates.filter(F.col("dimension") == dimension)
    order = seeded_order(seed, "id") if seed is not None else F.rand()
    return candidates.orderBy(order, F.col("id")).limit(1).select(*vf.PUBLIC_COLUMNS)


def verdicts_json(verdicts: DataFrame) -> DataFrame:
    """``id`` and the public JSON object of each verdict, nulls kept."""
    return verdicts.select("id", vf.verdict_json(*vf.PUBLIC_COLUMNS).alias("json"))


def search_response(verdicts: DataFrame, term: str | None) -> DataFrame:
    """A title search answered as JSON objects, one row per match."""
    return verdicts_json(search_titles(verdicts, term))


def random_pick_response(verdicts: DataFrame, dimension: str | None, seed: str | None) -> DataFrame:
    """The random pick wrapped as ``{"result": {...}}``; no row when nothing qualifies."""
    picked = random_flagged(verdicts, dimension, seed)
    inner = F.struct(*[F.col(c) for c in vf.PUBLIC_COLUMNS])
    return picked.select(
        F.to_json(F.struct(inner.alias("result")), {"ignoreNullFields": "false"}).alias("json"))


def verdict_status(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("id", vf.verdict_status("canceled", "penance").alias("status"))


def display_defaults(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("id", vf.default_if_blank("title", "Unknown").alias("title"),
                           vf.default_if_blank("rationale", "N/A").alias("rationale"),
                           vf.hide_empty("penance").alias("penance"))


def verdict_cards(verdicts: DataFrame) -> DataFrame:
    """Status, headline and defaulted texts of each verdict card."""
    status = vf.verdict_status("canceled", "penance")
    return verdicts.select(
        "id", status.alias("status"), vf.headline(status).alias("headline"),
        vf.default_if_blank("title", "Unknown").alias("title"),
        vf.default_if_blank("rationale", "N/A").alias("rationale"),
        vf.hide_empty("penance").alias("penance"))


def mask_penance(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("id", vf.mask_penance("revocable", "penance").alias("penance"))


def verdict_summary(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("id", vf.verdict_summary("title", "canceled", "confidence",
                                                    "rationale", "penance").alias("summary"))


def verdict_ids(verdicts: DataFrame) -> DataFrame:
    return verdicts.select("title", vf.verdict_id("title").alias("new_id"))


#: Of several replies about one subject, the latest counts.
LATEST = ("replied_at", "request_id", "content")


def latest_updates(updates: DataFrame, keys: list[str], order: tuple[str, ...] = LATEST) -> DataFrame:
    """One update per key: latest ``replied_at``, then greater ``request_id``, then ``content``.

    Chosen with a ``max`` over a struct whose first fields are the ordering, so
    partial aggregation settles duplicates on the map side and a hot key never
    gathers its rows in one task.  ``order`` names other columns to choose by.
    """
    payload = [c for c in updates.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in (*order, *payload)])).alias("best")
    return updates.groupBy(*keys).agg(best).select(*keys, "best.*")


def upsert_verdicts(current: DataFrame, updates: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge keyed updates into the stored verdicts.

    ``updates`` holds at most one row per key (see :func:`latest_updates`).  A stored
    key with an update keeps ``id`` and its key columns and takes the other fields,
    nulls included; other stored rows stay; new keys get ``md5`` of their key as id,
    so a rerun gives the same rows.  One full outer join on the key.
    """
    keys = keys or ["title"]
    fields = [c for c in VERDICT_COLUMNS if c not in keys and c != "id"]
    cur = current.select(*[F.col(c) for c in VERDICT_COLUMNS]).withColumn("_stored", F.lit(True))
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in fields]).withColumn("_new", F.lit(True))
    merged = cur.join(upd, keys, "full_outer")
    has_update = F.col("_new").isNotNull()
    new_id = vf.verdict_id(*keys)
    return merged.select(
        F.when(F.col("_stored").isNotNull(), F.col("id")).otherwise(new_id).alias("id"),
        *[F.col(k) for k in keys],
        *[F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in fields],
    ).select(*VERDICT_COLUMNS)


def merge_updates(current: DataFrame, updates: DataFrame, keys: list[str], order: tuple[str, ...] = LATEST) -> DataFrame:
    """Merge keyed updates into verdicts that remember the update they come from.

    ``current`` has the verdict columns and those of ``order``, which are null on rows that no update has
    changed yet.  As in :func:`upsert_verdicts`, except that an update only counts if its order is above the
    stored one: the result does not depend on the order in which updates arrive.
    """
    fields = [c for c in (*VERDICT_COLUMNS, *order) if c not in keys and c != "id"]
    new = latest_updates(updates, keys, order).select(*keys, F.struct(*order).alias("_order"), F.struct(*fields).alias("_new"))
    stored = current.withColumn("_stored", F.struct(*order))
    wins = F.col("_new").isNotNull() & (F.col(f"_stored.{order[0]}").isNull() | (F.col("_order") > F.col("_stored")))
    return stored.join(new, keys, "full_outer").select(
        F.when(F.col("_stored").isNull(), vf.verdict_id(*keys)).otherwise(F.col("id")).alias("id"), *keys,
        *[F.when(wins, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in fields],
    ).select(*VERDICT_COLUMNS, *order)


def unlabelled_targets(targets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Targets whose display title has no stored verdict in any dimension."""
    labelled = verdicts.select(F.col("title").alias("_title"))
    keyed = targets.select("page_id", "page_title", display_title("page_title").alias("_title"))
    return keyed.join(labelled, "_title", "left_anti").select("page_id", "page_title")


def target_verdicts(targets: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Targets joined to the verdicts stored under their display title, with statuses.

    ``targets`` (page id, views, page title) holds at most ``top_n`` rows and is
    broadcast; the verdict table is streamed past it.
    """
    keyed = targets.select("page_id", "view_count", display_title("page_title").alias("title"))
    return (verdicts.join(F.broadcast(keyed), "title", "inner")
            .select("page_id", "view_count", "id", "dimension",
                    vf.verdict_status("canceled", "penance").alias("status")))
