"""Constraint reports, landing keys and the landing manifest on hand-sized inputs."""

import os
import tempfile

from wikitally.operators import landing
from wikitally.operators.quality import check_constraints


def test_seeded_violations_are_all_reported(spark):
    pages = spark.createDataFrame([(1,), (1,), (2,)], "page_id long")
    targets = spark.createDataFrame([(7,), (8,)], "lt_id long")
    links = spark.createDataFrame([(1, 7), (1, 7), (3, 9), (2, 8)], "cl_from long, cl_target_id long")
    lines = spark.createDataFrame([(1,), (None,), (5,), (5,)], "page_id long")
    news = spark.createDataFrame([(2,), (6,)], "page_id long")
    got = {(r.table_name, r.column_name, r.rule, r.key_value): r.row_count
           for r in check_constraints(pages, targets, links, lines, news).collect()}
    assert got == {
        ("wiki_page", "page_id", "duplicate", "1"): 2,
        ("category_link", "cl_from,cl_target_id", "duplicate", "1:7"): 2,
        ("category_link", "cl_from", "orphan", "3"): 1,
        ("category_link", "cl_target_id", "orphan", "9"): 1,
        ("news_entries", "page_id", "orphan", "6"): 1,
        ("view_lines", "page_id", "orphan", "5"): 2,
    }


def test_landing_keys(spark):
    files = spark.createDataFrame([("enwiki-20240101-page.sql.gz", "dump"), ("notes-old.txt", "dump"),
                                   ("pageviews-202401-user.bz2", "pageview")], "file_name string, kind string")
    keys = {r.file_name: r.key for r in landing.landing_keys(files).collect()}
    assert keys == {"enwiki-20240101-page.sql.gz": "enwiki-page.sql.gz", "notes-old.txt": None,
                    "pageviews-202401-user.bz2": "pageviews/pageviews-202401-user.bz2"}


def test_decode_title_replaces_invalid_bytes_like_python(spark, sf001):
    from wikitally.functions.text import decode_title
    targets = spark.read.parquet(f"{sf001}/link_target.parquet")
    got = {r.lt_id: r.title for r in targets.select("lt_id", decode_title("lt_title").alias("title")).collect()}
    want = {r.lt_id: bytes(r.lt_title).decode("utf-8", errors="replace")
            for r in targets.select("lt_id", "lt_title").collect()}
    assert got == want
    odd = spark.createDataFrame([(bytearray(b"Living_peopl\xe9"),), (bytearray(b"\xf0\x9f\x98"),),
                                 (bytearray("é".encode()),)], "b binary")
    got = [r.t for r in odd.select(decode_title("b").alias("t")).collect()]
    assert got == [b.decode("utf-8", errors="replace") for b in
                   [b"Living_peopl\xe9", b"\xf0\x9f\x98", "é".encode()]]
