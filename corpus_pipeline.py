"""From raw documents to packed training sequences.

Each stage works on what the one before it kept: low-quality texts go, then exact and near
duplicates; the sources are mixed to their weights, and the result is packed into sequences.

    spark-submit --py-files wikitally.zip corpus_pipeline.py <folder with the tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_classifier
from wikitally.session import build_session
from wikitally.sources.storage import work_area


def good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model, score = jobs.quality_model(spark, root), _free_name(docs, "quality")
    scored = quality_classifier.score(docs, model, keep=tuple(docs.columns), score_col=score)
    return scored.where(F.col(score) >= jobs.QUALITY_THRESHOLD).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of equal texts."""
    rows, place = _numbered(spark, docs)
    judged = exact_dedup.equal_texts(rows, extra={"_place": F.col(place)})
    return _without(rows, place, judged.where(~F.col("kept")), "_place").select(*docs.columns)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id."""
    rows, place = _numbered(spark, docs)
    ids = rows.select(F.col(place).alias("_p"), "doc_id")
    judged = near_dedup.near_duplicates(rows, key=place).withColumnRenamed(place, "_place")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_place")
    kept = (judged.join(ids, F.col("_place") == F.col("_p")).groupBy("component")
            .agg(F.min(order).alias("first")).select("first._place"))
    return _without(rows, place, _without(judged, "_place", kept, "_place"), "_place").select(*docs.columns)


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents do not have yet."""
    while name in docs.columns:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number, which tells rows apart whose ids are equal or null, and its column.

    They are stored with it: where a row stands in a scan depends on how the files are split, which may
    change between two reads.
    """
    place, path = _free_name(docs, "place"), f"{work_area(spark, 'numbered')}/rows.parquet"
    docs.withColumn(place, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), place


def _without(rows: DataFrame, place: str, dropped: DataFrame, dropped_place: str) -> DataFrame:
    places = dropped.select(F.col(dropped_place).alias("_dropped"))
    return rows.join(places, F.col(place) == F.col("_dropped"), "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents, each as often as the mix of sources takes it."""
    sized = mixing.sizes(docs)
    planned = mixing.plan(sized, jobs.turn_weights(sized), share=1.5, max_passes=2)
    held = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    times = F.array_repeat(F.lit(1), F.col("_mix.times"))
    return mixing.repetitions(held, planned).select("row", F.explode(times)).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of the documents and their places in the training sequences."""
    return packing.assign(packing.pieces(docs, jobs.tokenizer_path()))


STAGES = [
    ("quality classifier", good_texts),
    ("exact dedup", distinct_texts),
    ("near dedup", dissimilar_texts),
    ("source mixing", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each result is written before the next stage reads it."""
    docs, area = spark.read.parquet(f"{root}/documents.parquet"), work_area(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{area}/{number}.parquet"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).show()
