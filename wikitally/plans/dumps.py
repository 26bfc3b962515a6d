"""Jobs over the article dump and its index: bodies, contexts, prompts and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally import schemas
from wikitally.functions import names
from wikitally.functions.text import decode_title as decode, display_title as display
from wikitally.functions.wikitext import article_text as lead_summary
from wikitally.operators import dumps as dmp
from wikitally.operators import enrich
from wikitally.plans.ranking import TOP_TARGETS_SQL, ranked_targets
from wikitally.sources import sinks, storage
from wikitally.sources.tables import read_table

RUBRIC_TASK = "Judge the subject below.\n"


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_pages")


def labelling_targets(spark: SparkSession, root: str) -> DataFrame:
    """Id, title and body of each ranked article target that has a body (materialised once)."""
    return storage.materialize(enrich.inference_targets(
        ranked_targets(spark, root), read_table(spark, root, "wiki_page"), _dump(spark, root)))


def contexts(spark: SparkSession, root: str, with_news: bool = True) -> DataFrame:
    base = enrich.build_contexts(labelling_targets(spark, root))
    if with_news:
        base = enrich.attach_news(base, read_table(spark, root, "news_entries"))
    return base


def rubrics_for(dimensions: DataFrame) -> DataFrame:
    """A plain rubric per dimension: ``You judge <dimension>.`` and the shared task text."""
    return dimensions.select(
        "dimension", F.concat(F.lit("You judge "), F.col("dimension"), F.lit(".")).alias("system"),
        F.lit(RUBRIC_TASK).alias("task"))


def stored_rubrics(spark: SparkSession, root: str) -> DataFrame:
    """The prompts of the rubric table, as they are."""
    return read_table(spark, root, "rubrics").select(
        "dimension", F.col("system_prompt").alias("system"), F.col("task_prompt").alias("task"))


def reply_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_replies").select("dimension").distinct()


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    return dmp.latest_revision(_dump(spark, root))


def body_length(spark: SparkSession, root: str) -> DataFrame:
    return dmp.body_lengths(_dump(spark, root))


def article_text(spark: SparkSession, root: str) -> DataFrame:
    return dmp.article_texts(_dump(spark, root))


def article_markdown(spark: SparkSession, root: str) -> DataFrame:
    return dmp.article_markdowns(_dump(spark, root))


def filter_dump_pages(spark: SparkSession, root: str) -> DataFrame:
    return dmp.filter_dump_pages(_dump(spark, root), ranked_targets(spark, root))


def inference_targets(spark: SparkSession, root: str) -> DataFrame:
    return labelling_targets(spark, root)


def enrich_bodies(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_bodies(ranked_targets(spark, root), read_table(spark, root, "wiki_page"),
                                _dump(spark, root))


def build_contexts(spark: SparkSession, root: str) -> DataFrame:
    return contexts(spark, root, with_news=False)


def attach_news(spark: SparkSession, root: str) -> DataFrame:
    return enrich.news_titles(labelling_targets(spark, root), read_table(spark, root, "news_entries"))


def render_context(spark: SparkSession, root: str) -> DataFrame:
    return enrich.render_contexts(contexts(spark, root))


def summary_contexts(spark: SparkSession, root: str) -> DataFrame:
    """The rendered contexts with the article's lead summary in place of its whole wiki text."""
    return enrich.render_contexts(contexts(spark, root).withColumn("wikipedia_body", lead_summary("wikipedia_body")))


def build_messages(spark: SparkSession, root: str, system: str = "You judge civility.",
                   task: str = RUBRIC_TASK) -> DataFrame:
    return enrich.apply_rubric(enrich.render_contexts(contexts(spark, root)), system, task)


def apply_rubrics(spark: SparkSession, root: str) -> DataFrame:
    return enrich.apply_rubrics(enrich.render_contexts(contexts(spark, root)),
                                rubrics_for(reply_dimensions(spark, root)))


def shuffle_contexts(spark: SparkSession, root: str, seed: str = "42") -> DataFrame:
    return enrich.shuffle_contexts(contexts(spark, root), seed)


def _index_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_index_lines")


def split_index_line(spark: SparkSession, root: str) -> DataFrame:
    return dmp.split_index_lines(_index_lines(spark, root))


def read_dump_index(spark: SparkSession, root: str) -> DataFrame:
    return dmp.parse_index_lines(_index_lines(spark, root))


def read_dump_index_colon_titles(spark: SparkSession, root: str) -> DataFrame:
    return dmp.parse_index_lines(_index_lines(spark, root), keep_colon_titles=True)


def dump_index_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse every index line and replace the index table in full (created if absent)."""
    out = out or storage.work_area(spark, "multistream_index")
    sinks.ensure_table(spark, out, schemas.DUMP_INDEX)
    sinks.replace_table(dmp.parse_index_lines(_index_lines(spark, root)), out)
    return spark.read.parquet(out)


def target_stream_offsets(spark: SparkSession, root: str) -> DataFrame:
    index = dmp.parse_index_lines(_index_lines(spark, root), keep_colon_titles=True)
    return dmp.target_stream_offsets(index, ranked_targets(spark, root))


def decode_title(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_target").select("lt_id", decode("lt_title").alias("title"))


def display_title(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_page").select(
        "page_id", display("page_title").alias("display_title"))


def landing_key(spark: SparkSession, root: str) -> DataFrame:
    """Object key of every pageview and dump file named in the tables."""
    from wikitally.operators.landing import landing_keys
    views = read_table(spark, root, "view_lines").select(
        names.basename("source_file").alias("file_name"), F.lit("pageview").alias("kind"))
    dumps = _index_lines(spark, root).select(
        names.basename("source_file").alias("file_name"), F.lit("dump").alias("kind"))
    return landing_keys(views.unionByName(dumps).distinct())


_LAST_TEXT = "revision[len(revision)].text._VALUE"

LATEST_REVISION_SQL = f"""
SELECT id AS page_id, {_LAST_TEXT} AS wiki_text FROM dump_pages WHERE len(revision) > 0
"""

BODY_LENGTH_SQL = f"""
SELECT id AS page_id, CAST(length({_LAST_TEXT}) AS BIGINT) AS n_chars
FROM dump_pages WHERE len(revision) > 0
"""

FILTER_DUMP_PAGES_SQL = f"""
SELECT * FROM dump_pages WHERE id IN (SELECT page_id FROM ({TOP_TARGETS_SQL}) t)
"""

INFERENCE_TARGETS_SQL = f"""
SELECT p.page_id, p.page_title, {_LAST_TEXT} AS page_body
FROM ({TOP_TARGETS_SQL}) t JOIN wiki_page p USING (page_id) JOIN dump_pages d ON d.id = t.page_id
WHERE p.page_namespace = 0 AND {_LAST_TEXT} IS NOT NULL
"""

ENRICH_BODIES_SQL = f"""
WITH t AS (SELECT p.page_id, p.page_title, replace(p.page_title, '_', ' ') AS title
           FROM ({TOP_TARGETS_SQL}) x JOIN wiki_page p USING (page_id))
SELECT t.page_id, t.page_title, d.body AS page_body
FROM t JOIN (SELECT d.title, (SELECT {_LAST_TEXT} FROM dump_pages x
                              WHERE x.title = d.title ORDER BY x.id LIMIT 1) AS body
             FROM (SELECT DISTINCT title FROM dump_pages) d) d ON d.title = t.title
WHERE d.body IS NOT NULL
"""

BUILD_CONTEXTS_SQL = f"""
SELECT page_id, replace(page_title, '_', ' ') AS page_title, 'person' AS page_type,
       CAST([] AS VARCHAR[]) AS recent_news, page_body AS wikipedia_body
FROM ({INFERENCE_TARGETS_SQL}) t
"""

ATTACH_NEWS_SQL = f"""
SELECT t.page_id, coalesce((SELECT list(n.title ORDER BY n.id) FROM news_entries n
                            WHERE n.page_id = t.page_id), CAST([] AS VARCHAR[])) AS recent_news
FROM ({INFERENCE_TARGETS_SQL}) t
"""

RENDER_CONTEXT_SQL = f"""
SELECT c.page_id,
       replace(c.page_title, '_', ' ') || chr(10) || chr(10) || c.page_body || chr(10) || chr(10)
       || '# Recent News:' || chr(10) || array_to_string(n.recent_news, chr(10)) AS context
FROM ({INFERENCE_TARGETS_SQL}) c JOIN ({ATTACH_NEWS_SQL}) n USING (page_id)
"""

BUILD_MESSAGES_SQL = f"""
SELECT page_id, [{{'role': 'system', 'content': 'You judge civility.'}},
                 {{'role': 'user', 'content': 'Judge the subject below.' || chr(10) || context}}]
       AS messages
FROM ({RENDER_CONTEXT_SQL}) r
"""

APPLY_RUBRICS_SQL = f"""
SELECT r.page_id, d.dimension,
       [{{'role': 'system', 'content': 'You judge ' || d.dimension || '.'}},
        {{'role': 'user', 'content': 'Judge the subject below.' || chr(10) || r.context}}] AS messages
FROM ({RENDER_CONTEXT_SQL}) r CROSS JOIN (SELECT DISTINCT dimension FROM model_replies) d
"""

SPLIT_INDEX_LINE_SQL = """
SELECT source_file, line_no,
       CASE WHEN len(string_split(line, ':')) <= 4 THEN string_split(line, ':')
            ELSE list_concat(string_split(line, ':')[1:3],
                             [array_to_string(string_split(line, ':')[4:], ':')]) END AS parts
FROM dump_index_lines
"""

_DIGITS = "regexp_full_match({x}, '[0-9]+') AND TRY_CAST({x} AS BIGINT) IS NOT NULL"

READ_DUMP_INDEX_SQL = f"""
SELECT CAST(p[1] AS BIGINT) AS stream_offset, CAST(p[2] AS BIGINT) AS page_id, p[3] AS title
FROM (SELECT string_split(line, ':') AS p FROM dump_index_lines) s
WHERE len(p) = 3 AND {_DIGITS.format(x='p[1]')} AND {_DIGITS.format(x='p[2]')}
"""

READ_DUMP_INDEX_COLON_TITLES_SQL = f"""
SELECT CAST(p[1] AS BIGINT) AS stream_offset, CAST(p[2] AS BIGINT) AS page_id,
       array_to_string(p[3:], ':') AS title
FROM (SELECT string_split(line, ':') AS p FROM dump_index_lines) s
WHERE len(p) >= 3 AND {_DIGITS.format(x='p[1]')} AND {_DIGITS.format(x='p[2]')}
"""

TARGET_STREAM_OFFSETS_SQL = f"""
SELECT page_id, min(stream_offset) AS stream_offset FROM ({READ_DUMP_INDEX_COLON_TITLES_SQL}) i
WHERE page_id IN (SELECT page_id FROM ({TOP_TARGETS_SQL}) t) GROUP BY page_id
"""

DISPLAY_TITLE_SQL = "SELECT page_id, replace(page_title, '_', ' ') AS display_title FROM wiki_page"

LANDING_KEY_SQL = """
WITH f AS (SELECT DISTINCT regexp_extract(source_file, '([^/]*)$', 1) AS file_name, 'pageview' AS kind
           FROM view_lines
           UNION
           SELECT DISTINCT regexp_extract(source_file, '([^/]*)$', 1), 'dump' FROM dump_index_lines)
SELECT file_name, kind,
       CASE WHEN kind = 'pageview' THEN 'pageviews/' || file_name
            WHEN len(string_split(file_name, '-')) >= 3
            THEN array_to_string(list_concat(string_split(file_name, '-')[1:1],
                                             string_split(file_name, '-')[3:]), '-') END AS key
FROM f
"""
