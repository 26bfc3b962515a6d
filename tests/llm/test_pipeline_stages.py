"""The stages of the corpus pipeline on small tables, with files that are split differently between reads."""

import collections
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, _mix string, _quality string"


@pytest.fixture
def rows():
    """Invented texts, each twice; some ids are null or repeated."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(500)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(60)] + ["", None]
    found = [(None if i % 9 == 0 else i % 100, t, "en", draw.choice(["a", "b", None]), 1, "p", "m", "q") for i, t in enumerate(texts * 2)]
    draw.shuffle(found)
    return found


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.dissimilar_texts])
def test_every_text_stays_once_however_files_are_split(spark, rows, tmp_path, stage):
    spark.createDataFrame(rows, SCHEMA).repartition(24).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        left = stage(spark, docs, "")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        texts = collections.Counter(r.text or "" for r in left.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert left.columns == docs.columns
    assert {t for t, n in texts.items() if t} == {r[1] for r in rows if r[1]}
    assert all(n == 1 for t, n in texts.items() if t)


def test_mixing_repeats_whole_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = corpus_pipeline.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    given, taken = collections.Counter(rows), collections.Counter(map(tuple, mixed.collect()))
    assert set(taken) <= set(given) and all(n <= 2 * given[row] for row, n in taken.items())
    size = sum(len((r[1] or "").split()) for r in rows)
    assert abs(sum(n * len((r[1] or "").split()) for r, n in taken.items()) - 1.5 * size) < 0.1 * size


def test_stages_accept_an_empty_table(spark, rows):
    empty = spark.createDataFrame(rows, SCHEMA).limit(0)
    for stage in (corpus_pipeline.distinct_texts, corpus_pipeline.dissimilar_texts, corpus_pipeline.mixed_sources, corpus_pipeline.packed):
        assert stage(spark, empty, "").count() == 0
