"""MinHash fingerprints of texts, and the search for similar texts by them.

Every text is the set of its shingles of five words.  128 universal hash functions order all shingles at
random; the first shingle in each order is a sample, and two texts agree in a sample as often as their
sets overlap.  A fingerprint holds 16 bits of each sample.  Four samples in a row make a band: similar
texts share one of the 32 bands almost surely, so a join on bands finds the pairs whose sets are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from wikitally.llm.common import among, map_batches
from wikitally.llm.near_dedup import shingles
from wikitally.sources.storage import materialize

SAMPLES, BAND_SAMPLES, SAMPLE_BYTES = 128, 4, 2
WORDS = 5
#: Similar texts whose fingerprints agree less than this below the similarity asked for are missed:
#: four standard deviations of a share of 128 samples.
MARGIN = 0.15

_RANDOM = np.random.default_rng(20_250_611)
_TIMES = _RANDOM.integers(0, 1 << 64, (SAMPLES, 1), dtype=np.uint64)
_PLUS = _RANDOM.integers(0, 1 << 64, (SAMPLES, 1), dtype=np.uint64)


def fingerprint(text: str | None) -> bytes:
    """16 bits of each MinHash sample of a text; all ones for a text without words."""
    hashes = shingles(text, WORDS) >> np.uint64(32)
    least = np.full(SAMPLES, (1 << 32) - 1, dtype=np.uint64)
    for start in range(0, len(hashes), 1024):
        ordered = (_TIMES * hashes[None, start:start + 1024] + _PLUS) >> np.uint64(32)
        np.minimum(least, ordered.min(axis=1), out=least)
    return least.astype(np.uint16).tobytes()


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The rows with the fingerprint of one text column; null counts as empty, equal texts get equal ones."""
    at = rows.columns.index(text)

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = pa.array([fingerprint(t) for t in batch.column(at).to_pylist()], pa.binary())
            return pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, name])
        return work

    return map_batches(rows, prepare, StructType([*rows.schema, StructField(name, BinaryType())]))


def likeness(left: Column | str, right: Column | str) -> Column:
    """Share of samples in which two fingerprints agree: an estimate of the Jaccard similarity, 0 to 1."""
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))

    def sample(of: Column, i: Column) -> Column:
        return of.substr(i * SAMPLE_BYTES + 1, F.lit(SAMPLE_BYTES))

    agree = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda i: sample(left, i) == sample(right, i))
    return F.size(agree) / SAMPLES


def _bands(side: DataFrame) -> DataFrame:
    """One row per fingerprint and band, among fingerprints of texts with words."""
    width = BAND_SAMPLES * SAMPLE_BYTES
    numbers = F.explode(F.sequence(F.lit(0), F.lit(SAMPLES // BAND_SAMPLES - 1))).alias("number")
    rows = side.where(F.col("fingerprint") != F.lit(fingerprint(None))).select("first", "fingerprint", numbers)
    return rows.withColumn("band", F.col("fingerprint").substr(F.col("number") * width + 1, F.lit(width)))


def similar_texts(queries: DataFrame, docs: DataFrame, key: str = "doc_id", text: str = "text",
                  percent: int = 80) -> DataFrame:
    """(query, found, similarity): for each text of ``queries`` the similar texts of ``docs``.

    Texts are similar if their sets of shingles have a Jaccard similarity of ``percent`` or more, computed
    on the full sets.  Texts with equal fingerprints stand for each other: on both sides the smallest key
    is compared and returned, so copies do not multiply the pairs.  Null keys and texts without words are
    similar to nothing.  Rows that share a key should have the same text.
    """
    both = (queries.select(F.col(key).alias("id"), F.col(text).alias("text"), F.lit(True).alias("asks"))
            .unionByName(docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.lit(False).alias("asks")))
            .where("id IS NOT NULL"))
    signed = materialize(with_fingerprint(both).groupBy("asks", "fingerprint").agg(F.min("id").alias("first")))
    asking = _bands(signed.where("asks")).select(F.col("first").alias("query"), F.col("fingerprint").alias("_f"),
                                                 F.col("number").alias("_n"), F.col("band").alias("_b"))
    met = asking.join(_bands(signed.where("NOT asks")), (F.col("number") == F.col("_n")) & (F.col("band") == F.col("_b")))
    pairs = materialize(met.where(likeness("fingerprint", "_f") >= percent / 100 - MARGIN)
                        .select("query", F.col("first").alias("found")).distinct())
    asked = among(both.where("asks"), pairs.select("query").distinct(), "id").select(
        F.col("id").alias("_q"), F.col("text").alias("_left")).dropDuplicates(["_q"])
    others = among(both.where("NOT asks"), pairs.select("found").distinct(), "id").select(
        F.col("id").alias("_d"), F.col("text").alias("_right")).dropDuplicates(["_d"])
    texts = (pairs.join(asked, F.col("query") == F.col("_q")).join(others, F.col("found") == F.col("_d"))
             .select("query", "found", "_left", "_right"))

    def prepare():
        def jaccard(left: str, right: str) -> float:
            x, y = shingles(left, WORDS), shingles(right, WORDS)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return shared / (len(x) + len(y) - shared)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [jaccard(x.as_py(), y.as_py()) for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())],
                                              ["query", "found", "similarity"])
        return work

    measured = map_batches(texts, prepare, StructType([*texts.schema[:2], StructField("similarity", DoubleType())]))
    return measured.where(F.col("similarity") * 100 >= percent - 1e-9)
