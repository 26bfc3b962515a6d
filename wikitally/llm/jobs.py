"""The corpus jobs over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wikitally.llm import (
    exact_dedup,
    html_text,
    mixing,
    near_dedup,
    packing,
    quality_classifier,
    quality_rules,
    repeated_text,
    secrets,
    token_counts,
)
from wikitally.llm.common import documents

#: A text with a lower score is predicted to be of low quality.
QUALITY_THRESHOLD = 0.3


#: File of the byte-level BPE vocabulary in the tokenizer folder.
TOKENIZER = "byte_bpe_50k.json"
#: Documents with more tokens do not fit the context.
TOKEN_LIMIT = 1024


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_model(spark: SparkSession, root: str) -> quality_classifier.Model:
    """The quality classifier, fitted on the labelled documents outside the held-out fifth."""
    labels = (spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
              .where(~quality_classifier.held_out(F.col("doc_id"))))
    examples = documents(spark, root).select("doc_id", "text").join(labels, "doc_id")
    return quality_classifier.train(examples, "text", "quality", "doc_id")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    scored = quality_classifier.score(documents(spark, root), quality_model(spark, root))
    return scored.select("doc_id", quality_classifier.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def rule_ledger(spark: SparkSession, root: str, version: str = "2025-1") -> DataFrame:
    """Measurements, failed rules and verdict of every document under one policy."""
    marked = quality_rules.ledger(documents(spark, root))
    base = quality_rules.passes("length-and-repetition")
    return marked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~base).alias("base_failed"), (base & quality_rules.passes(version)).alias("kept"),
                         "failed")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often each document goes into a mix of one and a half times all words.

    The sources weigh 3, 1, 2 and so on in turn, in the order of their names; none is taken more
    than twice.
    """
    sized = mixing.sizes(documents(spark, root))
    planned = mixing.plan(sized, turn_weights(sized), share=1.5, max_passes=2)
    return (mixing.repetitions(sized, planned, key="key")
            .select(F.col("key").alias("doc_id"), "size", "_mix.source_size", "_mix.target",
                    (F.col("size") * F.col("_mix.times")).alias("taken")))


def turn_weights(sized: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources by code point, null last; one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    return (sized.select("source").distinct()
            .withColumn("weight", F.element_at(F.array(*map(F.lit, (3.0, 1.0, 2.0))), F.pmod(place, F.lit(3)) + 1)))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over the context limit."""
    return (token_counts.count_tokens(documents(spark, root), tokenizer_path())
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences of 2048 tokens."""
    return packing.assign(packing.pieces(documents(spark, root), tokenizer_path()))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    digest = F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256)
    found = exact_dedup.equal_texts(documents(spark, root), extra={"text_sha256": digest})
    return found.select("doc_id", F.col("keep_key").alias("keep_id"), "group_size", "kept", "text_sha256")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern matches, and all spans."""
    docs = documents(spark, root)
    found = secrets.find_secrets(docs, secrets.train(docs))
    base = F.filter("secrets", lambda s: s["kind"] != "tagged")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return html_text.main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to, by shingles of four words."""
    found = near_dedup.near_duplicates(documents(spark, root), width=4)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), "kept")


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that an earlier document also has."""
    found = repeated_text.without_repeats(documents(spark, root))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
