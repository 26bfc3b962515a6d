"""Article dumps and their multistream index: revisions, bodies and stream offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.functions import names
from wikitally.functions.text import body_length
from wikitally.functions.wikitext import article_markdown, article_text


def last_revision_text(revision: str = "revision") -> F.Column:
    """Text of the last revision in document order (not the highest id or latest time)."""
    return F.try_element_at(F.col(f"{revision}.text._VALUE"), F.lit(-1))


def latest_revision(pages: DataFrame) -> DataFrame:
    """``page_id, wiki_text`` of every page with at least one revision; the scan reads no other revision field."""
    return (pages.filter(F.size("revision.text._VALUE") > 0)
            .select(F.col("id").alias("page_id"), last_revision_text().alias("wiki_text")))


def body_lengths(pages: DataFrame) -> DataFrame:
    return latest_revision(pages).select("page_id", body_length("wiki_text").alias("n_chars"))


def article_texts(pages: DataFrame) -> DataFrame:
    """Plain-text lead summary of each page's current text."""
    return latest_revision(pages).select("page_id", article_text("wiki_text").alias("summary"))


def article_markdowns(pages: DataFrame) -> DataFrame:
    """Markdown rendering of each page's current text, beside the text itself."""
    return latest_revision(pages).select(
        "page_id", F.col("wiki_text").alias("body"),
        article_markdown("wiki_text").alias("markdown_text"))


def filter_dump_pages(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """Dump pages whose id is a target, each once (a semi-join never duplicates).

    ``targets`` holds at most ``top_n`` ids and is broadcast, so the dump is never shuffled.
    """
    ids = targets.select(F.col("page_id").alias("_id"))
    return pages.join(F.broadcast(ids), pages.id == ids._id, "left_semi")


def split_index_lines(lines: DataFrame) -> DataFrame:
    return lines.select("source_file", "line_no", names.split_index_line("line").alias("parts"))


def parse_index_lines(lines: DataFrame, keep_colon_titles: bool = False) -> DataFrame:
    """``stream_offset, page_id, title`` from ``offset:page_id:title`` lines.

    By default a line must split into exactly three parts, so titles holding a colon
    are dropped; ``keep_colon_titles`` keeps everything after the second colon as the
    title.  Offsets and ids must be plain ASCII digit runs that fit a bigint.
    """
    limit = 3 if keep_colon_titles else 4
    parts = F.split(F.col("line"), ":", limit)
    shaped = lines.select(parts.alias("_p")).filter(
        F.size("_p") >= 3 if keep_colon_titles else F.size("_p") == 3)
    parsed = shaped.select(names.digits_to_long(F.col("_p")[0]).alias("stream_offset"),
                           names.digits_to_long(F.col("_p")[1]).alias("page_id"),
                           F.col("_p")[2].alias("title"))
    return parsed.filter(F.col("stream_offset").isNotNull() & F.col("page_id").isNotNull())


def target_stream_offsets(index: DataFrame, targets: DataFrame) -> DataFrame:
    """Smallest stream offset of each target page in the index (bounded, broadcast targets)."""
    return (index.join(F.broadcast(targets.select("page_id")), "page_id", "left_semi")
            .groupBy("page_id").agg(F.min("stream_offset").alias("stream_offset")))
