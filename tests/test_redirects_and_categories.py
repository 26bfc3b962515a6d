"""Redirect chains, categories, agreement and tokens on small tables with rows worked out by hand."""

import json
import math
import random

from pyspark.sql import functions as F

from wikitally.operators import popularity, redirects, replies


def test_redirects_of_any_length_and_circles_conserve_views(spark):
    draw = random.Random(6)
    pages = [(i, f"P{i}", f"P{i + 1}") for i in range(1, 70)] + [(70, "P70", None)]  # one long chain
    pages += [(i, f"P{i}", f"P{draw.choice([*range(71, 140), 500])}") for i in range(71, 140)]  # trees and circles
    pages += [(140, "P139", None), (141, "Self", "Self"), (142, "No page", "Nowhere"), (143, None, "P70")]
    views = [(i, draw.randint(0, 9)) for i in range(1, 160) if draw.random() < 0.9]
    first = {}
    for i, title, _ in pages:
        first.setdefault(title, i)
    leads = {i: first[to] for i, _, to in pages if to and to in first}
    want = {}
    for i, n in views:
        at, seen = i, {i}
        while at in leads:
            at = leads[at]
            if at in seen:
                at = i
                break
            seen.add(at)
        total, added = want.get(at, (0, 0))
        want[at] = (total + n, added + (at != i))
    found = redirects.credit_redirects(spark.createDataFrame(views, "page_id long, view_count long"),
                                       spark.createDataFrame(pages, "id long, title string, redirect_title string"))
    got = {r.page_id: (r.view_count, r.redirects) for r in found.collect()}
    assert got == want and sum(n for n, _ in got.values()) == sum(n for _, n in views)


def test_category_views_count_each_member_once(spark):
    titles = spark.createDataFrame([(1, 14, bytearray(b"Big")), (2, 0, bytearray(b"Big")), (3, 14, bytearray(b"big")),
                                    (4, 14, bytearray(b"\xff")), (5, 14, bytearray(b"Empty"))],
                                   "lt_id long, lt_namespace int, lt_title binary")
    links = spark.createDataFrame([(i, 1, "page") for i in range(400)] + [(7, 2, "page"), (8, 3, "page"), (9, 4, "page"),
                                  (500, 1, "page"), (10, 5, "subcat"), (600, 5, "page")], "cl_from long, cl_target_id long, cl_type string")
    pages = spark.createDataFrame([(i, 0) for i in range(400)] + [(500, 14)], "page_id long, page_namespace int")
    members = popularity.category_memberships(links, titles, pages)
    views = spark.createDataFrame([(i, 5) for i in range(3, 50)] + [(500, 99)], "page_id long, view_count long")
    got = {r.category: tuple(r)[1:] for r in popularity.category_views(members, views).collect()}
    assert got == {"Big": (400, 47 * 5, 3), "big": (1, 5, 8), "�": (1, 5, 9)}


def test_links_of_a_hot_category_are_dealt_to_several_tasks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        links = spark.range(4000).select(F.col("id").alias("cl_from"), F.lit(1).cast("long").alias("cl_target_id"), F.lit("page").alias("cl_type"))
        titles = spark.createDataFrame([(1, bytearray(b"Living_people"))], "lt_id long, lt_title binary")
        pages = spark.range(4000).select(F.col("id").alias("page_id"), F.lit(0).alias("page_namespace"))
        members = popularity.category_memberships(links, titles, pages)
        sizes = [r["count"] for r in members.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == 4000 and max(sizes) < 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_repeated_titles_are_not_broadcast(spark):
    links = spark.createDataFrame([(1, 1, "page")], "cl_from long, cl_target_id long, cl_type string")
    titles = spark.createDataFrame([(1, bytearray(b"Big"))], "lt_id long, lt_title binary")
    pages = spark.createDataFrame([(1, 0)], "page_id long, page_namespace int")
    members = popularity.category_memberships(links, titles, pages)
    assert members.collect() == [("Big", 1)]
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [cl_target_id" in plan and "BroadcastHashJoin [cl_target_id" not in plan


def reply(number, model, page, toxic, revocable=False, penance=None):
    """A made-up model reply for the test."""
    content = json.dumps({"is_toxic": toxic, "revocable": revocable, "rationale": "r", "penance": penance})
    return (f"r{number}", model, "a", page, f"2025-01-{number % 28 + 1:02d}", content, [math.log(0.9)] * 7, None)


def test_agreement_beyond_chance(spark):
    rows = [("x", 1, True), ("x", 2, True), ("x", 3, False), ("x", 4, False), ("y", 1, True), ("y", 2, False),
            ("y", 3, False), ("y", 4, False), ("z", 4, False), ("z", 9, True)]
    table = spark.createDataFrame([reply(i, *r) for i, r in enumerate(rows)], "request_id string, model string, dimension string, "
                                  "page_id long, day string, content string, logprobs array<double>, error string")
    found = replies.model_agreement(table.withColumn("replied_at", F.col("day").cast("timestamp_ntz"))).collect()
    got = {(r.model_a, r.model_b): (r.shared, r.agreed, r.agreement, r.kappa) for r in found}
    # x and y: 3 of 4 agree; by chance 2 * 1 + 2 * 3 = 8 of 16, so kappa is (12 - 8) / (16 - 8).
    assert got == {("x", "y"): (4, 3, 0.75, 0.5), ("x", "z"): (1, 1, 1.0, None), ("y", "z"): (1, 1, 1.0, None)}
