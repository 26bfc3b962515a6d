"""Batches of pageview files that carry no month or no good line, and the count of malformed lines."""

import datetime

from pyspark.sql import Observation

from wikitally.sources.pageviews import read_pageviews
from wikitally.streaming import pageviews as stream


def land(folder, name, *lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def state(spark, tables):
    months = sorted(((r.ds, r.page_id, r.view_count) for r in stream.monthly_table(spark, tables).collect()),
                    key=lambda row: (row[0] is None, row))
    return months, sorted((r.page_id, r.view_count) for r in stream.rollup_table(spark, tables).collect())


def test_files_without_a_month_and_without_good_lines(spark, tmp_path):
    landing, tables, checkpoint = tmp_path / "landing", str(tmp_path / "tables"), str(tmp_path / "checkpoint")

    def run():
        stream.incremental_pageviews(spark, str(landing), tables, checkpoint)
        return state(spark, tables)

    land(landing, "pageviews-202501-user", "malformed", "en t x desktop 1 A1")
    assert run() == ([], [])
    land(landing, "pageviews-latest-user", "en Some_page 5 desktop 7 A7")
    assert run() == ([(None, 5, 7)], [(5, 7)])
    land(landing, "pageviews-202502-user", "en Some_page 5 desktop 2 A2")
    assert run() == ([(datetime.date(2025, 2, 1), 5, 2), (None, 5, 7)], [(5, 9)])
    land(landing, "pageviews-newest-user", "en Some_page 5 desktop 1 A1")
    assert run() == ([(datetime.date(2025, 2, 1), 5, 2), (None, 5, 8)], [(5, 10)])


def test_malformed_lines_are_counted_while_reading(spark, tmp_path):
    land(tmp_path / "in", "pageviews-202501-user", "en Good 5 desktop 2 A2", "en Good null desktop 2 A2", "short", "en Bad x desktop 2 A2")
    counts = Observation("lines")
    assert read_pageviews(spark, str(tmp_path / "in"), counts).count() == 2
    assert counts.get == {"lines": 4, "malformed": 2}
