"""Model calls through a caller-supplied client, and the incremental jobs across restarts."""

import json
import math
import os
import shutil
import tempfile

import pytest

from wikitally.functions.replies import parse_verdict
from wikitally.operators import enrich
from wikitally.operators.inference import infer
from wikitally.plans.labelling import label_entities, stored_replies
from wikitally.sources.files import list_source_files


class EchoModel:
    """A made-up model for the test: judges by the length of the prompt; fails on 'boom'."""

    def chat(self, model, messages, response_schema=None, max_tokens=2048, timeout=600):
        text = messages[-1]["content"]
        if "boom" in text:
            raise TimeoutError("made-up timeout")
        verdict = {"is_toxic": len(text) % 2 == 0, "revocable": True, "rationale": "len",
                   "penance": None}
        return json.dumps(verdict), [-0.1] * 6 + [math.log(0.8)]


def _contexts(spark):
    rows = [(1, "Ada Example", "person", [], "Body one."), (2, "Bo Sample", "person", [], "boom"),
            (3, "Cy Other", "person", ["news"], "Body three!")]
    return spark.createDataFrame(rows, "page_id long, page_title string, page_type string, "
                                       "recent_news array<string>, wikipedia_body string")


def _rubrics(spark):
    return spark.createDataFrame([("civility", "You judge civility.", "Judge.\n"),
                                  ("candor", "You judge candor.", "Judge.\n")],
                                 "dimension string, system string, task string")


def test_messages_and_failures_are_isolated(spark):
    prompts = enrich.apply_rubrics(enrich.render_contexts(_contexts(spark)), _rubrics(spark))
    rows = infer(prompts, EchoModel, "echo").collect()
    assert len(rows) == 6
    failed = [r for r in rows if r.error]
    assert {r.page_id for r in failed} == {2} and all(r.content is None for r in failed)
    first = [r for r in rows if r.page_id == 1 and r.dimension == "civility"][0]
    assert first.messages[0].content == "You judge civility."
    assert first.messages[1].content.startswith("Judge.\nAda Example\n\nBody one.")


def test_labelling_end_to_end_sends_each_request_once(spark):
    store = tempfile.mkdtemp(prefix="labelling-")
    verdicts = spark.createDataFrame([("u1", "Ada Example", False, False, 0.5, "r", None, "a")],
                                     "id string, title string, canceled boolean, revocable boolean, "
                                     "confidence double, rationale string, penance string, dimension string")
    first = label_entities(spark, _contexts(spark), _rubrics(spark), verdicts, EchoModel, "echo",
                           store=store, seed="1")
    rows = {r.title: r for r in first.collect()}
    assert set(rows) == {"Ada Example", "Cy Other"} and rows["Ada Example"].id == "u1"
    replies = stored_replies(spark, store).count()
    again = label_entities(spark, _contexts(spark), _rubrics(spark), verdicts, EchoModel, "echo",
                           store=store, seed="1")
    assert sorted(again.collect()) == sorted(first.collect())
    assert stored_replies(spark, store).count() == replies + 2
    assert spark.read.parquet(f"{store}/failures").count() >= 2


def test_shuffle_keeps_every_context_once(spark):
    contexts = _contexts(spark)
    a = [r.page_id for r in enrich.shuffle_contexts(contexts, "1").collect()]
    b = [r.page_id for r in enrich.shuffle_contexts(contexts, "1").collect()]
    assert a == b and sorted(a) == [1, 2, 3]


def test_incremental_pageviews_equals_batch_after_restarts(spark, sf0001):
    from tests.oracle import duck_rows, spark_rows
    from wikitally.plans.ranking import MONTHLY_PAGEVIEWS_SQL
    from wikitally.streaming import pageviews as stream
    lines = spark.read.parquet(f"{sf0001}/view_lines.parquet")
    work = tempfile.mkdtemp(prefix="incremental-")
    staged, watched = os.path.join(work, "staged"), os.path.join(work, "landing")
    os.makedirs(staged)
    os.makedirs(watched)
    import bz2
    for f in sorted(r.source_file for r in lines.select("source_file").distinct().collect()):
        text = "\n".join(
            " ".join([r.project, r.page_title, "null" if r.page_id is None else str(r.page_id),
                      r.access_method, str(r.view_count), r.view_sequence])
            for r in lines.filter(lines.source_file == f).collect()) + "\n"
        with open(os.path.join(staged, os.path.basename(f)), "wb") as out:
            out.write(bz2.compress(text.encode("utf-8")))
    names = sorted(os.listdir(staged))
    checkpoint, tables = os.path.join(work, "checkpoint"), os.path.join(work, "tables")
    for chunk in (names[:10], names[10:25], names[25:]):
        for name in chunk:
            shutil.move(os.path.join(staged, name), os.path.join(watched, name))
        stream.incremental_pageviews(spark, watched, tables, checkpoint, max_files_per_trigger=5)
        stream.incremental_pageviews(spark, watched, tables, checkpoint)
    assert spark_rows(stream.monthly_table(spark, tables)) == duck_rows(sf0001, MONTHLY_PAGEVIEWS_SQL)
    from wikitally.plans.ranking import PAGEVIEW_ROLLUP_SQL, TOP_TARGETS_SQL
    assert spark_rows(stream.rollup_table(spark, tables)) == duck_rows(sf0001, PAGEVIEW_ROLLUP_SQL)


def test_incremental_targets_follow_the_rollup_and_replays_change_nothing(spark, sf0001):
    from tests.oracle import duck_rows, spark_rows
    from wikitally.plans.ranking import TOP_TARGETS_SQL, _members
    from wikitally.sources.pageviews import read_pageview_lines
    from wikitally.streaming import pageviews as stream
    import bz2
    lines = spark.read.parquet(f"{sf0001}/view_lines.parquet")
    folder = tempfile.mkdtemp(prefix="replay-")
    for i, f in enumerate(sorted(r.source_file for r in lines.select("source_file").distinct().collect())):
        text = "\n".join(
            " ".join([r.project, r.page_title, "null" if r.page_id is None else str(r.page_id),
                      r.access_method, str(r.view_count), r.view_sequence])
            for r in lines.filter(lines.source_file == f).collect()) + "\n"
        with open(os.path.join(folder, os.path.basename(f)), "wb") as out:
            out.write(bz2.compress(text.encode("utf-8")))
    parsed = read_pageview_lines(spark, folder)
    tables = tempfile.mkdtemp(prefix="replay-tables-")
    members = _members(spark, sf0001).select("page_id")
    names = sorted(os.listdir(folder))
    halves = [parsed.filter(parsed.file_name.isin(names[:20])), parsed.filter(~parsed.file_name.isin(names[:20]))]
    stream.refresh_batch(halves[0], 0, tables, members)
    stream.refresh_batch(halves[1], 1, tables, members)
    stream.refresh_batch(halves[1], 1, tables, members)
    assert spark_rows(stream.targets_table(spark, tables)) == duck_rows(sf0001, TOP_TARGETS_SQL)


@pytest.mark.parametrize("tail", [" Hope that helps!", "{}", "\n```", ', "x"', "]"])
def test_text_after_the_object_makes_a_reply_invalid(spark, tail):
    good = '{"is_toxic": true, "revocable": false, "rationale": "r", "penance": null}'
    rows = spark.createDataFrame([(good,), (f" {good}\n",), (good + tail,)], "content string")
    assert [r.v.valid for r in rows.select(parse_verdict("content").alias("v")).collect()] == [True, True, False]


def test_prefix_is_compared_from_the_root(spark, tmp_path):
    for name in ("pageviews-1", "other/pageviews-notes"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")
    found = list_source_files(spark, str(tmp_path), "page").collect()
    assert [r.path.rsplit("/", 1)[1] for r in found] == ["pageviews-1"]
