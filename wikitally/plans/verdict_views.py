"""Jobs over the stored verdicts: the public search and pick, statistics, cards and upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikitally.operators import replies as rep
from wikitally.operators import verdicts as ver
from wikitally.plans.ranking import TOP_TARGETS_SQL, ranked_targets
from wikitally.plans.dumps import INFERENCE_TARGETS_SQL, labelling_targets
from wikitally.sources import sinks, storage
from wikitally.sources.tables import read_table


def _verdicts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "verdicts")


def search_titles(spark: SparkSession, root: str, term: str = "t_r") -> DataFrame:
    """Verdicts whose title starts with ``term`` (case-insensitive, LIKE wildcards)."""
    return ver.search_titles(_verdicts(spark, root), term)


def search_titles_literal(spark: SparkSession, root: str, term: str = "t",
                          dimension: str = "civility") -> DataFrame:
    """Prefix search with wildcards taken literally, within one dimension."""
    return ver.search_titles(_verdicts(spark, root), term, dimension, literal=True).select(
        "id", "title", "dimension")


def search_api_response(spark: SparkSession, root: str, term: str = "t") -> DataFrame:
    """The public search answer: one JSON object per matching verdict."""
    return ver.search_response(_verdicts(spark, root), term)


def audit_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts not canceled that still carry a penance."""
    return ver.audit_verdicts(_verdicts(spark, root))


def verdict_pages(spark: SparkSession, root: str) -> DataFrame:
    """The articles that each verdict is about, also where the titles are written differently."""
    return ver.verdict_pages(_verdicts(spark, root), read_table(spark, root, "wiki_page"))


def public_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return ver.public_verdicts(_verdicts(spark, root))


def verdict_stats(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_stats(_verdicts(spark, root))


def verdict_ratios(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_ratios(ver.verdict_stats(_verdicts(spark, root)))


def verdict_stats_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Verdict counts and ratios for each rubric dimension."""
    return ver.verdict_stats_by(_verdicts(spark, root), "dimension")


def random_flagged(spark: SparkSession, root: str, dimension: str = "civility",
                   seed: str = "42") -> DataFrame:
    return ver.random_flagged(_verdicts(spark, root), dimension, seed)


def random_pick_response(spark: SparkSession, root: str, dimension: str = "civility",
                         seed: str = "42") -> DataFrame:
    return ver.random_pick_response(_verdicts(spark, root), dimension, seed)


def verdicts_json(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdicts_json(_verdicts(spark, root))


def verdict_status(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_status(_verdicts(spark, root))


def display_defaults(spark: SparkSession, root: str) -> DataFrame:
    return ver.display_defaults(_verdicts(spark, root))


def verdict_cards(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_cards(_verdicts(spark, root))


def mask_penance(spark: SparkSession, root: str) -> DataFrame:
    return ver.mask_penance(_verdicts(spark, root))


def verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_summary(_verdicts(spark, root))


def verdict_id(spark: SparkSession, root: str) -> DataFrame:
    return ver.verdict_ids(_verdicts(spark, root))


def verdict_upsert(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge verdicts from the usable model replies into the stored list, keyed on title.

    The merged table is written as a new snapshot under ``store``; the previous
    snapshot stays readable until the new one is complete.
    """
    store = store or storage.work_area(spark, "verdict_store")
    current = sinks.read_snapshot(spark, store)
    if current is None:
        current = _verdicts(spark, root)
    updates = rep.verdict_updates(read_table(spark, root, "model_replies"))
    snapshot = sinks.write_snapshot(ver.upsert_verdicts(current, updates), store)
    return sinks.read_snapshot(spark, store, snapshot)


def target_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Ranked targets with the verdicts stored under their display titles."""
    targets = ranked_targets(spark, root).join(
        read_table(spark, root, "wiki_page").select("page_id", "page_title"), "page_id")
    return ver.target_verdicts(targets, _verdicts(spark, root))


def unlabelled_targets(spark: SparkSession, root: str) -> DataFrame:
    """Targets with a body and no stored verdict yet: the next ones to label."""
    return ver.unlabelled_targets(labelling_targets(spark, root), _verdicts(spark, root))


_VERDICT_COLS = "id, title, canceled, revocable, confidence, rationale, penance, dimension"
_PUBLIC_COLS = "id, title, confidence, canceled, rationale, penance, dimension"

SEARCH_TITLES_SQL = f"""
SELECT {_VERDICT_COLS} FROM verdicts WHERE lower(title) LIKE 't_r%'
"""

SEARCH_TITLES_LITERAL_SQL = """
SELECT id, title, dimension FROM verdicts
WHERE starts_with(lower(title), 't') AND dimension = 'civility'
"""

AUDIT_VERDICTS_SQL = f"""
SELECT {_VERDICT_COLS} FROM verdicts WHERE canceled = false AND penance IS NOT NULL
"""

PUBLIC_VERDICTS_SQL = f"SELECT {_PUBLIC_COLS} FROM verdicts"

VERDICT_STATS_SQL = """
SELECT CAST(count(*) FILTER (WHERE canceled) AS BIGINT) AS canceled_count,
       CAST(count(*) FILTER (WHERE revocable AND canceled) AS BIGINT) AS revocable_count,
       avg(confidence) AS average_confidence,
       CAST(count(*) AS BIGINT) AS total_count
FROM verdicts
"""

VERDICT_RATIOS_SQL = f"""
SELECT *, CAST(canceled_count AS DOUBLE) / nullif(total_count, 0) * 100 AS cancel_ratio,
       CAST(revocable_count AS DOUBLE) / nullif(canceled_count, 0) * 100 AS revocable_ratio
FROM ({VERDICT_STATS_SQL}) s
"""

RANDOM_FLAGGED_SQL = f"""
SELECT {_PUBLIC_COLS} FROM verdicts WHERE canceled AND dimension = 'civility'
ORDER BY md5('42:' || id), id LIMIT 1
"""

VERDICT_STATUS_SQL = """
SELECT id, CASE WHEN canceled THEN 'canceled' WHEN penance IS NOT NULL THEN 'undetermined'
                ELSE 'safe' END AS status
FROM verdicts
"""

DISPLAY_DEFAULTS_SQL = """
SELECT id, coalesce(nullif(title, ''), 'Unknown') AS title,
       coalesce(nullif(rationale, ''), 'N/A') AS rationale, nullif(penance, '') AS penance
FROM verdicts
"""

VERDICT_CARDS_SQL = """
SELECT id, status,
       CASE status WHEN 'canceled' THEN 'Cancelled' WHEN 'undetermined' THEN 'Do Better...'
                   ELSE 'Slay Queen!' END AS headline,
       coalesce(nullif(title, ''), 'Unknown') AS title,
       coalesce(nullif(rationale, ''), 'N/A') AS rationale, nullif(penance, '') AS penance
FROM (SELECT *, CASE WHEN canceled THEN 'canceled' WHEN penance IS NOT NULL THEN 'undetermined'
                     ELSE 'safe' END AS status FROM verdicts) v
"""

MASK_PENANCE_SQL = """
SELECT id, CASE WHEN revocable THEN penance END AS penance FROM verdicts
"""

VERDICT_ID_SQL = "SELECT title, md5(title) AS new_id FROM verdicts"

TARGET_VERDICTS_SQL_TEMPLATE = """
SELECT t.page_id, t.view_count, v.id, v.dimension,
       CASE WHEN v.canceled THEN 'canceled' WHEN v.penance IS NOT NULL THEN 'undetermined'
            ELSE 'safe' END AS status
FROM ({targets}) t JOIN wiki_page p USING (page_id)
JOIN verdicts v ON v.title = replace(p.page_title, '_', ' ')
"""

TARGET_VERDICTS_SQL = TARGET_VERDICTS_SQL_TEMPLATE.format(targets=TOP_TARGETS_SQL)

VERDICT_SUMMARY_SQL = """
SELECT id, title || ': ' || CASE WHEN canceled THEN 'Canceled' ELSE 'Not Canceled' END
       || ' (confidence: ' || printf('%.2f', round(confidence, 2)) || ')' || chr(10)
       || 'Rationale: ' || rationale
       || CASE WHEN canceled AND penance IS NOT NULL THEN chr(10) || 'Penance: ' || penance ELSE '' END
       || chr(10) || chr(10) AS summary
FROM verdicts
"""

_JSON_OBJECT = """json_object('id', id, 'title', title, 'confidence', confidence,
                   'canceled', canceled, 'rationale', rationale, 'penance', penance,
                   'dimension', dimension)"""

VERDICTS_JSON_SQL = f"SELECT id, CAST({_JSON_OBJECT} AS VARCHAR) AS json FROM verdicts"

SEARCH_API_RESPONSE_SQL = f"""
SELECT id, CAST({_JSON_OBJECT} AS VARCHAR) AS json FROM verdicts WHERE lower(title) LIKE 't%'
"""

RANDOM_PICK_RESPONSE_SQL = f"""
SELECT CAST(json_object('result', {_JSON_OBJECT}) AS VARCHAR) AS json
FROM ({RANDOM_FLAGGED_SQL}) p
"""

UNLABELLED_TARGETS_SQL = f"""
SELECT page_id, page_title FROM ({INFERENCE_TARGETS_SQL}) t
WHERE replace(page_title, '_', ' ') NOT IN (SELECT title FROM verdicts)
"""

VERDICT_STATS_BY_DIMENSION_SQL = """
SELECT dimension, canceled_count, revocable_count, average_confidence, total_count,
       CAST(canceled_count AS DOUBLE) / nullif(total_count, 0) * 100 AS cancel_ratio,
       CAST(revocable_count AS DOUBLE) / nullif(canceled_count, 0) * 100 AS revocable_ratio
FROM (SELECT dimension, CAST(count(*) FILTER (WHERE canceled) AS BIGINT) AS canceled_count,
             CAST(count(*) FILTER (WHERE revocable AND canceled) AS BIGINT) AS revocable_count,
             avg(confidence) AS average_confidence, CAST(count(*) AS BIGINT) AS total_count
      FROM verdicts GROUP BY dimension) s
"""

_TITLE_KEY = r"trim(regexp_replace(nfc_normalize(lower(replace({}, '_', ' '))), '[\s\p{{Z}}]+', ' ', 'g'))"
VERDICT_PAGES_SQL = f"""
WITH p AS (SELECT page_id, replace(page_title, '_', ' ') AS page_title FROM wiki_page WHERE page_namespace = 0)
SELECT v.id, p.page_id, v.title = p.page_title AS exact
FROM verdicts v LEFT JOIN p ON {_TITLE_KEY.format('v.title')} = {_TITLE_KEY.format('p.page_title')}
"""
