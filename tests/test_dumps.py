"""Index lines, the XML dump reader and revision choice on hand-sized inputs."""

import bz2
import os
import tempfile

from wikitally.operators.dumps import latest_revision, parse_index_lines
from wikitally.sources.dump_index import read_dump_index

INDEX = ["600:1:Ada Example", "600:2:Saga: Part Two", "3000000000:3:Far", "junk", "",
         " 7:8:Leading space", "12:x:Bad id", "5:6:"]


def test_index_lines_default_and_colon_titles(spark):
    lines = spark.createDataFrame([(line,) for line in INDEX], "line string")
    default = sorted(tuple(r) for r in parse_index_lines(lines).collect())
    assert default == sorted([(600, 1, "Ada Example"), (3000000000, 3, "Far"), (5, 6, "")])
    kept = sorted(tuple(r) for r in parse_index_lines(lines, keep_colon_titles=True).collect())
    assert kept == sorted([(600, 1, "Ada Example"), (600, 2, "Saga: Part Two"),
                           (3000000000, 3, "Far"), (5, 6, "")])


def test_index_reader_on_a_bz2_file(spark):
    folder = tempfile.mkdtemp(prefix="index-")
    with open(os.path.join(folder, "enwiki-20240101-index.txt.bz2"), "wb") as out:
        out.write(bz2.compress(("\n".join(INDEX) + "\n").encode("utf-8")))
    rows = read_dump_index(spark, folder).collect()
    assert len(rows) == 3


def _page(pid, title, revisions, ns=0):
    revs = "".join(
        f"<revision><id>{rid}</id>" + (f'<text bytes="{len(t)}">{t}</text>' if t is not None
                                       else '<text bytes="0" />') + "</revision>"
        for rid, t in revisions)
    return f"  <page>\n    <title>{title}</title>\n    <ns>{ns}</ns>\n    <id>{pid}</id>\n{revs}\n  </page>\n"


def _dump(folder, pages_per_stream=2):
    pages = [
        _page(1, "Ada Example", [(9, "nine"), (8, "eight")]),
        _page(2, "Spaces", [(20, "   leading spaces")]),
        _page(3, "Escaped", [(30, "a &lt;/page&gt; inside &amp; more")]),
        _page(4, "Empty", [(40, None)]),
        _page(5, "No revision", []),
        _page(6, "Other", [(60, "other")]),
    ]
    header = '<mediawiki xml:lang="en">\n  <siteinfo><sitename>W</sitename></siteinfo>\n'
    blob = bz2.compress(header.encode())
    for i in range(0, len(pages), pages_per_stream):
        blob += bz2.compress("".join(pages[i:i + pages_per_stream]).encode("utf-8"))
    blob += bz2.compress(b"</mediawiki>\n")
    path = os.path.join(folder, "enwiki-20240101-pages-articles-multistream.xml.bz2")
    with open(path, "wb") as out:
        out.write(blob)
    return path


def test_last_revision_is_document_order(spark):
    pages = spark.createDataFrame(
        [(1, [(9, ("nine",)), (8, ("eight",))]), (2, []), (3, [(1, (None,))])],
        "id long, revision array<struct<id:long, text:struct<_VALUE:string>>>")
    got = {r.page_id: r.wiki_text for r in latest_revision(pages).collect()}
    assert got == {1: "eight", 3: None}
