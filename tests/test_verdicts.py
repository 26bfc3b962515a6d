"""Replies, verdict shaping, statistics, search, pick and upsert on hand-sized inputs."""

import json
import math

import pytest

from wikitally.functions.text import render_context
from wikitally.operators import replies as rep
from wikitally.operators import verdicts as ver

REPLY_SCHEMA = ("request_id string, run_name string, model string, dimension string, page_id long, "
                "page_title string, replied_at timestamp_ntz, content string, logprobs array<double>, "
                "error string")
SEVEN = [-0.5] * 6 + [math.log(0.9)]


def _reply(i, content, logprobs=SEVEN, error=None, title=None, when="2025-12-01 00:00:00"):
    import datetime
    return (f"r{i}", "run", "m", "civility", i, title or f"Subject_{i}",
            datetime.datetime.fromisoformat(when), content, logprobs, error)


CONTENTS = [
    '{"is_toxic":true,"revocable":true,"rationale":"r","penance":"p"}',
    '{"is_toxic":true,"revocable":false,"rationale":"r","penance":"p"}',
    '{"is_toxic":false,"revocable":true,"rationale":"r","penance":"p"}',
    '{"is_toxic":false,"revocable":true,"rationale":"r","penance":""}',
    '  {"is_toxic":false,"revocable":false,"rationale":"r","penance":null,"extra":1}\n',
]
BAD = [
    '{"is_toxic":true,"revocable":true,"rationale":"r"}',
    '{"is_toxic":true,"revocable":true,"rationale":5,"penance":null}',
    '{"is_toxic":"true","revocable":true,"rationale":"r","penance":null}',
    '{"is_toxic":tr',
    '```json\n{"is_toxic":true,"revocable":true,"rationale":"r","penance":null}\n```',
]


@pytest.fixture()
def replies(spark):
    rows = [_reply(i, c) for i, c in enumerate(CONTENTS)]
    rows += [_reply(10 + i, c) for i, c in enumerate(BAD)]
    rows.append(_reply(20, CONTENTS[0], logprobs=SEVEN[:6]))
    rows.append(_reply(21, None, logprobs=None, error="timeout after 600 s"))
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_parse_verdict_accepts_only_the_verdict_shape(replies):
    got = {r.request_id: r for r in rep.parse_verdicts(replies).collect()}
    assert all(got[f"r{i}"].valid for i in range(5))
    assert not any(got[f"r{10 + i}"].valid for i in range(5))
    assert got["r3"].penance == "" and got["r4"].penance is None
    assert got["r10"].is_toxic is None


def test_failures_and_usable_replies_partition_all_rows(replies):
    reasons = {r.request_id: r.reason for r in rep.split_failures(replies).collect()}
    assert reasons["r21"] == "model_error"
    assert reasons["r20"] == "no_confidence"
    assert {reasons[f"r{10 + i}"] for i in range(5)} == {"invalid_reply"}
    usable = rep.usable_replies(replies).count()
    assert usable + len(reasons) == replies.count() and usable == 5


def test_shaped_verdicts_and_statistics(spark, replies):
    shaped = {r.request_id: r for r in rep.shape_verdicts(rep.usable_replies(replies)).collect()}
    assert shaped["r0"].penance == "p" and shaped["r1"].penance is None
    assert shaped["r0"].title == "Subject 0"
    assert abs(shaped["r0"].confidence - 0.9) < 1e-12
    verdicts = rep.shape_verdicts(rep.usable_replies(replies)).withColumn("id", replies.request_id)
    stats = ver.verdict_ratios(ver.verdict_stats(verdicts)).first()
    assert (stats.canceled_count, stats.revocable_count, stats.total_count) == (2, 1, 5)
    assert stats.cancel_ratio == 40 and stats.revocable_ratio == 50
    statuses = {r.id: r.status for r in ver.verdict_status(verdicts).collect()}
    assert [statuses[f"r{i}"] for i in range(5)] == ["canceled", "canceled", "undetermined",
                                                     "undetermined", "safe"]
    assert {r.id for r in ver.audit_verdicts(verdicts).collect()} == {"r2", "r3"}


def test_ratios_with_nothing_canceled_are_null(spark):
    stats = spark.createDataFrame([(0, 0, None, 0)], "canceled_count long, revocable_count long, "
                                  "average_confidence double, total_count long")
    row = ver.verdict_ratios(stats).first()
    assert row.cancel_ratio is None and row.revocable_ratio is None


VERDICT_SCHEMA = ("id string, title string, canceled boolean, revocable boolean, confidence double, "
                  "rationale string, penance string, dimension string")


def _stored(spark):
    return spark.createDataFrame([("u1", "Ada Example", True, True, 0.5, "r", "old", "a"),
                                  ("u9", "Cy Other", False, False, 0.5, "", "", "a")], VERDICT_SCHEMA)


def _updates(spark):
    return spark.createDataFrame([("Ada Example", True, False, 0.7, "r2", None, "b"),
                                  ("Bo Sample", False, True, 0.6, "r3", "fix", "b")],
                                 "title string, canceled boolean, revocable boolean, confidence double, "
                                 "rationale string, penance string, dimension string")


def test_upsert_keeps_id_and_overwrites_with_nulls(spark):
    merged = {r.title: r for r in ver.upsert_verdicts(_stored(spark), _updates(spark)).collect()}
    assert len(merged) == 3
    assert merged["Ada Example"].id == "u1" and merged["Ada Example"].dimension == "b"
    assert merged["Ada Example"].penance is None
    assert merged["Cy Other"].penance == ""
    assert merged["Bo Sample"].id == ver.verdict_ids(
        spark.createDataFrame([("Bo Sample",)], "title string")).first().new_id


def test_upsert_is_idempotent_and_can_key_on_dimension(spark):
    once = ver.upsert_verdicts(_stored(spark), _updates(spark))
    twice = ver.upsert_verdicts(once, _updates(spark))
    assert sorted(once.collect()) == sorted(twice.collect())
    by_dim = ver.upsert_verdicts(_stored(spark), _updates(spark), keys=["title", "dimension"])
    assert by_dim.count() == 4


def test_latest_update_wins_whatever_the_arrival_order(spark, replies):
    later = _reply(30, '{"is_toxic":false,"revocable":false,"rationale":"later","penance":null}',
                   title="Subject_0", when="2025-12-02 00:00:00")
    more = replies.unionByName(replies.sparkSession.createDataFrame([later], REPLY_SCHEMA))
    updates = {r.title: r for r in rep.verdict_updates(more).collect()}
    assert updates["Subject 0"].rationale == "later"


def test_search_terms(spark):
    verdicts = spark.createDataFrame(
        [("u1", "Ada Example", True, True, 0.5, "r", None, "a"),
         ("u3", "Bo Sample", True, True, 0.5, "r", None, "b"),
         ("u4", "100% Real_Name", True, True, 0.5, "r", None, "b")], VERDICT_SCHEMA)
    found = lambda term, **kw: sorted(r.id for r in ver.search_titles(verdicts, term, **kw).collect())
    assert found("ada") == ["u1"] and found("a_a") == ["u1"]
    assert found("%sample") == ["u3"]
    assert found("example") == [] and found("") == [] and found(None) == []
    assert found("100%", literal=True) == ["u4"] and found("10_", literal=True) == []
    assert found("bo", dimension="a") == []


def test_seeded_pick_is_reproducible_and_json_keeps_nulls(spark):
    verdicts = spark.createDataFrame([(f"u{i}", f"T{i}", True, True, 0.5, "r", None, "civility")
                                      for i in range(20)], VERDICT_SCHEMA)
    one = ver.random_flagged(verdicts, "civility", "42").collect()
    assert one == ver.random_flagged(verdicts, "civility", "42").collect() and len(one) == 1
    assert ver.random_flagged(verdicts, "nothing", "42").count() == 0
    body = json.loads(ver.random_pick_response(verdicts, "civility", "42").first().json)
    assert set(body["result"]) == {"id", "title", "confidence", "canceled", "rationale",
                                   "penance", "dimension"}
    assert body["result"]["penance"] is None


def test_summary_rounding_and_cards(spark):
    verdicts = spark.createDataFrame([("u1", "A", True, False, 0.125, "why", "p", "a"),
                                      ("u2", "", False, False, 0.5, "", "", "a")], VERDICT_SCHEMA)
    summaries = {r.id: r.summary for r in ver.verdict_summary(verdicts).collect()}
    assert summaries["u1"] == "A: Canceled (confidence: 0.13)\nRationale: why\nPenance: p\n\n"
    assert summaries["u2"] == ": Not Canceled (confidence: 0.50)\nRationale: \n\n"
    cards = {r.id: r for r in ver.verdict_cards(verdicts).collect()}
    assert cards["u2"].title == "Unknown" and cards["u2"].rationale == "N/A"
    assert cards["u2"].status == "undetermined" and cards["u2"].penance is None
    assert cards["u1"].headline == "Cancelled"


def test_render_context(spark):
    df = spark.createDataFrame([("Ada Example", "Body.", []), ("Ada Example", "Body.", ["a", "b"])],
                               "t string, b string, n array<string>")
    got = [r.c for r in df.select(render_context("t", "b", "n").alias("c")).collect()]
    assert got == ["Ada Example\n\nBody.\n\n# Recent News:\n",
                   "Ada Example\n\nBody.\n\n# Recent News:\na\nb"]


def test_verdict_pages_match_titles_written_differently(spark):
    verdicts = spark.createDataFrame(
        [("1", "Zo\u00eb Doe"), ("2", " ZOE\u0308  doe "), ("3", "Zoe Doe"), ("4", "Jane Doe")], "id string, title string")
    pages = spark.createDataFrame(
        [(7, 0, "Zo\u00eb_Doe"), (8, 0, "zo\u00eb_doe"), (9, 1, "Zoe_Doe"), (10, 0, "Jane_Doe")],
        "page_id long, page_namespace int, page_title string")
    rows = ver.verdict_pages(verdicts, pages).collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("1", 7, True), ("1", 8, False), ("2", 7, False), ("2", 8, False), ("3", None, None), ("4", 10, True)]
