"""Properties checked on random inputs against plain-Python brute force.

Each example is a batch of rows, so one Spark job checks many cases.
"""

import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from wikitally.functions import names
from wikitally.operators import replies as rep
from wikitally.operators import verdicts as ver
from wikitally.operators.dumps import parse_index_lines

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])

index_chars = st.sampled_from(list("0123456789:: aZé-٣"))
index_lines = st.lists(st.text(index_chars, max_size=14), min_size=1, max_size=80)


def _digits(text):
    return text.isascii() and text.isdigit() and int(text) < 2 ** 63


def _index_reference(line, keep):
    parts = line.split(":", 2) if keep else line.split(":", 3)
    if (len(parts) < 3) if keep else (len(parts) != 3):
        return None
    if not (_digits(parts[0]) and _digits(parts[1])):
        return None
    return (int(parts[0]), int(parts[1]), parts[2])


@SETTINGS
@given(index_lines, st.booleans())
def test_index_parsing_matches_python(spark, lines, keep):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = sorted(tuple(r) for r in parse_index_lines(df, keep).collect())
    want = sorted(r for r in (_index_reference(line, keep) for line in lines) if r is not None)
    assert got == want
    split = [r.p for r in df.select(names.split_index_line("line").alias("p")).collect()]
    assert split == [line.split(":", 3) for line in lines]


dump_names = st.lists(st.text(st.sampled_from(list("ab-12.")), min_size=1, max_size=12),
                      min_size=1, max_size=40)


@SETTINGS
@given(dump_names)
def test_dump_keys_match_python(spark, file_names):
    df = spark.createDataFrame([(n,) for n in file_names], "n string")
    got = [r.k for r in df.select(names.dump_key("n").alias("k")).collect()]
    want = [None if len(n.split("-")) < 3 else "-".join([n.split("-")[0]] + n.split("-")[2:])
            for n in file_names]
    assert got == want


json_values = st.one_of(st.booleans(), st.none(), st.integers(-5, 5), st.text(max_size=4),
                        st.just("true"))
reply_objects = st.dictionaries(st.sampled_from(["is_toxic", "revocable", "rationale", "penance", "x"]),
                                json_values, max_size=5)


def _valid_reference(text):
    try:
        doc = json.loads(text)
    except ValueError:
        return False
    if not isinstance(doc, dict) or not {"is_toxic", "revocable", "rationale", "penance"} <= set(doc):
        return False
    return (isinstance(doc["is_toxic"], bool) and isinstance(doc["revocable"], bool)
            and isinstance(doc["rationale"], str)
            and (doc["penance"] is None or isinstance(doc["penance"], str)))


@SETTINGS
@given(st.lists(st.tuples(reply_objects, st.sampled_from(["", " ", "\n", "```"]),
                          st.integers(0, 3)), min_size=1, max_size=60))
def test_reply_validation_matches_python(spark, cases):
    texts = []
    for obj, pad, cut in cases:
        text = pad + json.dumps(obj) + (pad if pad != "```" else "```")
        texts.append(text[:-cut] if cut else text)
    rows = [(f"r{i}", None, t, [0.0] * 7, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "request_id string, replied_at timestamp_ntz, content string, "
                                     "logprobs array<double>, error string")
    got = {r.request_id: r.valid for r in rep.parse_verdicts(df).collect()}
    assert got == {f"r{i}": _valid_reference(t) for i, t in enumerate(texts)}


claims_rows = st.lists(st.tuples(st.sampled_from(["s0", "s1", "s2", "s3"]),
                                 st.sampled_from([0, 0, 5000, 7])), min_size=1, max_size=50)
settled = st.dictionaries(st.sampled_from(["s0", "s1", "s2"]), st.sampled_from([0, 10]), max_size=3)


movements = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["a", "b", None]),
                               st.sampled_from(["t", "u"]), st.integers(0, 9)), min_size=1, max_size=40)


updates = st.lists(st.tuples(st.sampled_from(["A", "B", "C", "a"]), st.integers(0, 3),
                             st.sampled_from(["r1", "r2"]), st.booleans()), min_size=1, max_size=30)


@SETTINGS
@given(updates)
def test_latest_update_and_idempotent_upsert(spark, rows):
    import datetime
    base = datetime.datetime(2025, 1, 1)
    df = spark.createDataFrame(
        [(t, base + datetime.timedelta(hours=h), rid, f"c{i % 3}", flag, 0.5, "why", None, "d")
         for i, (t, h, rid, flag) in enumerate(rows)],
        "title string, replied_at timestamp_ntz, request_id string, content string, canceled boolean, "
        "confidence double, rationale string, penance string, dimension string")
    best = {r.title: (r.replied_at, r.request_id, r.content) for r in
            ver.latest_updates(df, ["title"]).collect()}
    want = {}
    for i, (t, h, rid, flag) in enumerate(rows):
        k = (base + datetime.timedelta(hours=h), rid, f"c{i % 3}")
        want[t] = max(want.get(t, k), k)
    assert best == want
    stored = spark.createDataFrame([("u1", "A", False, False, 0.1, "old", "p", "d")],
                                   "id string, title string, canceled boolean, revocable boolean, "
                                   "confidence double, rationale string, penance string, dimension string")
    from pyspark.sql import functions as F
    upd = ver.latest_updates(df, ["title"]).withColumn("revocable", F.col("canceled"))
    once = ver.upsert_verdicts(stored, upd)
    assert sorted(once.collect()) == sorted(ver.upsert_verdicts(once, upd).collect())
    assert once.select("title").distinct().count() == once.count()
