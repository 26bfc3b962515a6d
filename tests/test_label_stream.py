"""Articles judged as they arrive: any batches, stops and replays give what judging all at once gives."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from wikitally.operators import enrich
from wikitally.operators.replies import FIRST_PAGE
from wikitally.operators.verdicts import VERDICT_COLUMNS
from wikitally.plans import labelling as batch
from wikitally.sources.buckets import BucketTable
from wikitally.streaming import labelling as stream

PAGE = "id long, title string, revision array<struct<text:struct<_VALUE:string>>>"
VERDICT = ("id string, title string, canceled boolean, revocable boolean, confidence double, rationale string, "
           "penance string, dimension string")


class LoggingModel:
    """A made-up model for the test: its verdict follows from the prompt, and it notes every prompt in a file."""

    def __init__(self, log):
        self.log = log

    def chat(self, model, messages, response_schema=None, max_tokens=2048, timeout=600):
        text = messages[0]["content"] + messages[-1]["content"]
        with open(self.log, "a") as out:
            out.write(json.dumps(text) + "\n")
        if "lost" in text:
            raise TimeoutError("made-up timeout")
        if "garbled" in text:
            return "no verdict", [-0.1] * 8
        verdict = {"is_toxic": len(text) % 2 == 0, "revocable": True, "rationale": text[-60:], "penance": None}
        return json.dumps(verdict), [math.log(0.8)] * 7


@pytest.fixture
def world(spark, tmp_path):
    """Made-up pages 1 to 12; 3 and 7 share a title, one article is garbled for the model, one has no text."""
    bodies = {i: f"Body {i}" for i in range(1, 13)} | {5: "garbled", 6: None, 9: "lost"}
    titles = {i: f"Subject_{i}" for i in bodies} | {7: "Subject_3"}
    pages = spark.createDataFrame([(i, t, 0) for i, t in titles.items()], "page_id long, page_title string, page_namespace int")
    dump = [(i, titles[i], [(("old",),), ((text,),)]) for i, text in bodies.items()] + [(99, "No target", [(("x",),)])]
    rubrics = spark.createDataFrame([("a", "One. ", "Judge: "), ("b", "Two. ", "Judge: ")], "dimension string, system string, task string")
    base = spark.createDataFrame([("u1", "Subject 1", False, False, 0.5, "old", "old", "a"),
                                  ("u2", "Other", True, False, 0.5, "stays", None, "a")], VERDICT)
    news = spark.createDataFrame([(1, 2, "News")], "id long, page_id long, title string")
    log = str(tmp_path / "calls")

    def client():
        return LoggingModel(log)

    labeller = stream.Labeller(pages.select("page_id"), pages, news, rubrics, client, "m", options={"parts": 1, "partitions": 1})

    def calls():
        try:
            return [json.loads(line) for line in open(log)]
        except FileNotFoundError:
            return []

    return dump, labeller, base, calls


def verdicts(rows):
    return sorted((r.asDict() | {"id": r.id if r.id.startswith("u") else None} for r in rows.select(*VERDICT_COLUMNS).collect()),
                  key=str)


@pytest.mark.parametrize("keys", [("title",), ("title", "dimension")])
def test_arrival_order_stops_and_replays_do_not_matter(spark, world, tmp_path, keys):
    dump, labeller, base, calls = world
    contexts = enrich.attach_news(enrich.build_contexts(enrich.inference_targets(
        labeller.targets, labeller.pages, spark.createDataFrame(dump, PAGE))), labeller.news)
    want = verdicts(batch.label_entities(spark, contexts, labeller.rubrics, base, labeller.client_factory, "m",
                                         str(tmp_path / "whole"), "stream", partitions=1, keys=keys))
    whole = calls()
    random.Random(len(keys)).shuffle(dump)
    store = str(tmp_path / "store")
    table = stream.verdict_table(spark, store, base, keys, FIRST_PAGE)
    parts = [spark.createDataFrame(dump[i:i + 4], PAGE) for i in range(0, len(dump), 4)]
    for number, part in enumerate(parts):
        stream.label_batch(part, number, labeller, table, store)
        if number == 1:  # a stop before the checkpoint was written, then a restart
            table = stream.verdict_table(spark, store, base, keys, FIRST_PAGE)
            stream.label_batch(part, number, labeller, table, store)
    assert verdicts(stream.current_verdicts(spark, store, base)) == want
    sent = calls()[len(whole):]
    assert sorted(set(sent)) == sorted(set(whole))
    assert all(sent.count(text) == 1 for text in sent if "lost" not in text)
    failed = stream.batch_failures(spark, store)
    assert {r.reason for r in failed.collect()} == {"model_error", "invalid_reply"}


def test_a_stream_over_files_resumes_after_a_stop(spark, world, tmp_path):
    dump, labeller, base, calls = world
    source, store, checkpoint = (str(tmp_path / name) for name in ("pages", "store", "checkpoint"))
    for half in (dump[6:], dump[:6]):
        spark.createDataFrame(half, PAGE).coalesce(1).write.mode("append").parquet(source)
        stream.label_new_targets(spark, source, spark.createDataFrame([], PAGE).schema, labeller, base, store, checkpoint)
    found = {r.title: r for r in stream.current_verdicts(spark, store, base).collect()}
    assert found["Subject 1"].id == "u1" and found["Subject 1"].rationale != "old"
    assert "Body 3" in found["Subject 3"].rationale and found["Other"].rationale == "stays"
    assert len(calls()) == 2 * 11


def test_a_changed_prompt_is_sent_and_the_seeded_order_reaches_the_model(spark, world, tmp_path):
    dump, labeller, base, calls = world
    contexts = enrich.build_contexts(enrich.inference_targets(labeller.targets, labeller.pages, spark.createDataFrame(dump, PAGE)))
    store = str(tmp_path / "store")

    def send(rubrics, seed):
        before = len(calls())
        requests = batch.labelling_requests(contexts, rubrics, "m", "r", seed)
        batch.call_pending(spark, requests, labeller.client_factory, "m", store, partitions=1, retry_invalid=False)
        wanted = [r.messages[0].content + r.messages[1].content for r in requests.orderBy("place", "dimension").collect()]
        return calls()[before:], wanted

    sent, wanted = send(labeller.rubrics, "1")
    assert sent == wanted and sent != sorted(sent)
    again, _ = send(labeller.rubrics, "2")
    assert len(again) == 2 and all("lost" in text for text in again)
    changed = labeller.rubrics.withColumn("task", F.when(F.col("dimension") == "a", "Judge anew: ").otherwise(F.col("task")))
    sent, _ = send(changed, "1")
    assert sum("anew" in text for text in sent) == 11 and len(sent) == 12


def test_a_batch_writes_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path / "t"), ["k"], buckets=16)
    assert not table.exists()
    table.create(spark.range(200).selectExpr("cast(id as string) k", "0 v"))

    def merge(stored, new):
        return stored.join(new, "k", "left_anti").unionByName(new)

    for batch_id in range(4):
        rows = spark.createDataFrame([("7", batch_id + 1), (f"new{batch_id}", 1)], "k string, v int")
        table.merge(rows, batch_id, merge)
        table.merge(rows, batch_id, merge)
        written = [p.name for p in (tmp_path / "t" / "batches" / str(batch_id)).glob("bucket=*")]
        assert 1 <= len(written) <= 2
    rows = {r.k: r.v for r in table.read().collect()}
    assert len(rows) == 204 and rows["7"] == 4 and rows["8"] == 0
    assert {r.k: r.v for r in table.read(before=3).collect()}["7"] == 3
    # The bucket of key 7 was written four times; the first two of them are gone.
    kept = {r.k for r in spark.read.parquet(*map(str, (tmp_path / "t" / "batches" / "0").glob("bucket=*"))).collect()}
    assert "new0" in kept and "7" not in kept
