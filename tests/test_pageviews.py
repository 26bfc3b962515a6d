"""Pageview files, monthly totals and the rollup on hand-sized inputs."""

import bz2
import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from wikitally.operators import popularity as pop
from wikitally.sources.pageviews import malformed_counts, read_pageview_lines, read_pageviews

JANUARY = [
    "en.wikipedia Ada_Example 1 desktop 5 A5",
    "en.wikipedia Ada_Example 1 mobile-web 2 B2",
    "de.wikipedia Anderes 1 desktop 3 A3",
    'en.wikipedia "Unbalanced 2 desktop 7 A7',
    "en.wikipedia No_Id null desktop 9 A9",
    "en.wikipedia Zero_Views 3 desktop 0 A0",
    "en.wikipedia Too few",
]
FEBRUARY = ["en.wikipedia Ada_Example 1 desktop 4 A4"]


def _write(folder, name, lines, compress=True):
    path = os.path.join(folder, name)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    with open(path, "wb") as out:
        out.write(bz2.compress(data) if compress else data)
    return path


def _files():
    folder = tempfile.mkdtemp(prefix="pageviews-")
    _write(folder, "pageviews-202401-user.bz2", JANUARY)
    _write(folder, "pageviews-202402-user.bz2", FEBRUARY)
    return folder


def test_reader_keeps_fields_exactly(spark):
    rows = read_pageviews(spark, _files()).collect()
    titles = {r.page_title for r in rows}
    assert '"Unbalanced' in titles and "No_Id" in titles
    assert len(rows) == 7
    no_id = [r for r in rows if r.page_title == "No_Id"][0]
    assert no_id.page_id is None and no_id.ds == date(2024, 1, 1)


def test_malformed_lines_are_counted(spark):
    counts = {r.file_name: (r.lines, r.malformed)
              for r in malformed_counts(read_pageview_lines(spark, _files())).collect()}
    assert counts["pageviews-202401-user.bz2"] == (7, 1)
    assert counts["pageviews-202402-user.bz2"] == (1, 0)


def test_monthly_totals_and_rollup(spark):
    lines = read_pageviews(spark, _files())
    monthly = {(r.ds, r.page_id): r.view_count for r in pop.monthly_pageviews(lines).collect()}
    assert monthly == {(date(2024, 1, 1), 1): 10, (date(2024, 1, 1), 2): 7,
                       (date(2024, 1, 1), 3): 0, (date(2024, 2, 1), 1): 4}
    rollup = {r.page_id: r.view_count
              for r in pop.pageview_rollup(pop.monthly_pageviews(lines)).collect()}
    assert rollup == {1: 14, 2: 7, 3: 0}
    english = {r.page_id: r.view_count for r in pop.project_rollup(lines, "en.wikipedia").collect()}
    assert english == {1: 11, 2: 7, 3: 0}


def test_month_from_daily_and_bad_names(spark):
    from wikitally.functions.names import month_from_filename
    df = spark.createDataFrame([("pageviews/pageviews-20251217-user.bz2",),
                                ("pageviews-202513-user.bz2",), ("notes.txt",)], "f string")
    got = [r.ds for r in df.select(month_from_filename("f").alias("ds")).collect()]
    assert got == [date(2025, 12, 1), None, None]


def test_views_are_conserved_and_partition_count_does_not_matter(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/view_lines.parquet")
    total = lines.filter(F.col("page_id").isNotNull()).agg(F.sum("view_count")).first()[0]
    monthly = pop.monthly_pageviews(lines)
    assert monthly.agg(F.sum("view_count")).first()[0] == total
    assert pop.pageview_rollup(monthly).agg(F.sum("view_count")).first()[0] == total
    one = sorted(pop.line_rollup(lines.repartition(1)).collect())
    many = sorted(pop.line_rollup(lines.repartition(13)).collect())
    assert one == many
