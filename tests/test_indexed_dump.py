"""Articles fetched through a dump's index; the dump and its pages are made up for the test."""

import bz2

import pytest
from wikitally.sources import storage


def page(number, text):
    return (f"<page><title>Page: {number}</title><ns>0</ns><id>{number}</id><revision><id>1</id><text>old</text></revision>"
            f"<revision><id>9</id><text xml:space=\"preserve\">{text}</text></revision></page>\n")


@pytest.fixture
def dump(tmp_path):
    """Streams of three pages; the fourth is damaged."""
    data, lines = bz2.compress(b"<mediawiki>\n"), []
    for stream in range(6):
        numbers = range(10 * stream, 10 * stream + 3)
        lines += [f"{len(data)}:{n}:Page: {n}" for n in numbers]
        part = bz2.compress("".join(page(n, f" Text {n} é &lt;/page&gt;") for n in numbers).encode())
        data += part if stream != 3 else b"x" * len(part)
    (tmp_path / "dump.bz2").write_bytes(data + bz2.compress(b"</mediawiki>\n"))
    (tmp_path / "index.txt").write_text("\n".join([*lines, "junk", "1:2"]) + "\n")
    return f"file:{tmp_path}/dump.bz2", f"{tmp_path}/index.txt"


def test_positions_follow_the_order_over_all_partitions(spark):
    rows = spark.range(0, 5000, 1, 9).selectExpr("(id * 7919) % 5003 AS k")
    placed = [tuple(r) for r in storage.with_position(rows, "k").collect()]
    assert sorted(placed) == list(zip(sorted(k for k, _ in placed), range(5000)))
    assert storage.with_position(rows.limit(0), "k").count() == 0
