"""Near-duplicate texts by MinHash bands, odd sketches and exact confirmation.

A text is the set of its word shingles.  Texts with equal sets count as one.  The others share a band
of MinHash samples with every similar text almost surely (a pair at the threshold is missed once in
twenty million).  Their samples are also folded into an odd sketch, a bitmap of parities; the number
of bits in which two sketches differ estimates how similar the sets are and rules out most chance
meetings.  A second bitmap holds the parities of the whole set: every shingle that only one of two texts
has changes one bit at most, so the bits in which they differ never exceed the shingles in which they
differ, and texts just below the threshold are ruled out without losing a pair.  What remains is
confirmed on the full sets.

Bands may hold a large share of all texts, so pairs are not listed band by band.  Each band first
compares its members with one of them, which then leaves the band; this repeats while much of the rest
is not linked.  Then every text is compared with those of its band that it is not linked to.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import among, in_few_parts, map_batches
from wikitally.llm.components import components
from wikitally.sources.storage import materialize

BANDS, BAND_ROWS = 32, 4
SAMPLES = BANDS * BAND_ROWS
SKETCH_BITS = 512
#: Sketches of sets with a similarity of 0.8 differ in more bits less than once in a million pairs.
MAX_DIFFERENT_BITS = 120
#: Comparisons of bitmaps per text up to which all that remain are made at once; 16 times as many each turn.
FINAL_PAIRS = 16

_RANDOM = np.random.default_rng(20_240_229)
_XOR = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_TIMES = _RANDOM.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None] | np.uint32(1)
_PLACE = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_SALT = np.arange(SAMPLES, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text, A-Z taken as a-z.

    A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    n = max(1, len(words) - width + 1)
    total = np.full(n, min(len(words), width), dtype=np.uint64)
    for i in range(min(width, len(words))):
        total = _mix(total ^ hashes[i:i + n]) + _PLACE[i % 64]
    return np.unique(total)


def samples(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set, computed in parts so that long texts take bounded memory."""
    low = hashes.astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, ((low[None, i:i + 2048] ^ _XOR) * _TIMES).min(axis=1), out=least)
    return least


def bands(least: np.ndarray) -> np.ndarray:
    rows = least.astype(np.uint64).reshape(BANDS, BAND_ROWS)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_ROWS):
        key = _mix(key + rows[:, i] * np.uint64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Bitmap of how often each place is hit, odd or even, as 64-bit words."""
    odd = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """Parities of the samples."""
    return parities(_mix(least.astype(np.uint64) + _SALT))


@dataclass(frozen=True)
class Texts:
    """Where the texts are and what counts as similar: 100 * shared shingles >= percent * all of both."""

    docs: DataFrame
    key: str
    text: str
    width: int
    percent: int

    def rows(self) -> DataFrame:
        return self.docs.select(F.col(self.key).alias("id"), F.col(self.text).cast("string").alias("text"))

    def signatures(self) -> DataFrame:
        """id, n_shingles, same (equal for equal sets; null for empty ones), bands, sketch (of samples and set)."""
        rows, width = self.rows(), self.width
        longs = pa.list_(pa.int64())

        def prepare():
            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                n, same, keys, sketches = [], [], [], []
                for text in batch.column(1).to_pylist():
                    hashes = shingles(text, width)
                    n.append(len(hashes))
                    least = samples(hashes) if len(hashes) else None
                    same.append(xxhash.xxh3_128_digest(hashes.tobytes()) if len(hashes) else None)
                    keys.append(bands(least) if len(hashes) else None)
                    sketches.append(np.concatenate([odd_sketch(least), parities(hashes)]) if len(hashes) else None)
                return pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()),
                     pa.array(keys, longs), pa.array(sketches, longs)], names)
            return work

        names = ["id", "n_shingles", "same", "bands", "sketch"]
        schema = rows.select("id").schema.add("n_shingles", "long").add("same", "binary")
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)
        return map_batches(rows, prepare, f"{fields}, bands array<bigint>, sketch array<bigint>")

    def sets(self, ids: DataFrame) -> DataFrame:
        """(id, hashes) of the texts with these ids."""
        width = self.width
        rows = among(self.rows(), ids, "id")

        def prepare():
            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                found = [shingles(t, width).tobytes() for t in batch.column(1).to_pylist()]
                return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "hashes"])
            return work

        return map_batches(rows, prepare, rows.select("id").schema.add("hashes", "binary"))

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """The (a, b) pairs that are similar on their full sets."""
        percent, pairs = self.percent, materialize(pairs)
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = materialize(self.sets(ids).dropDuplicates(["id"]))
        left = sets.select(F.col("id").alias("_a"), F.col("hashes").alias("_left"))
        right = sets.select(F.col("id").alias("_b"), F.col("hashes").alias("_right"))
        both = (pairs.join(left, F.col("a") == F.col("_a")).join(right, F.col("b") == F.col("_b"))
                .select("a", "b", "_left", "_right"))

        def prepare():
            def similar(left: bytes, right: bytes) -> bool:
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                    return False
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                return 100 * shared >= percent * (len(x) + len(y) - shared)

            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                keep = [similar(x.as_buffer(), y.as_buffer())
                        for x, y in zip(batch.column(2), batch.column(3), strict=True)]
                return batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
            return work

        return map_batches(both, prepare, both.select("a", "b").schema)


def _differing(left: str, right: str, first: int) -> Column:
    """Number of bits in which two bitmaps differ that begin at word ``first``."""
    return sum(F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i))))
               for i in range(first, first + SKETCH_BITS // 64))


def _alike(percent: int) -> Column:
    """Whether the sketches of a row and a hub leave it open that they are similar."""
    most = (100 - percent) * (F.col("n_shingles") + F.col("_n"))
    return ((_differing("sketch", "_s", SKETCH_BITS // 64) * (100 + percent) <= most)
            & (_differing("sketch", "_s", 0) <= MAX_DIFFERENT_BITS))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """key, n_shingles, component (smallest key reachable over similar texts) and kept, of every row.

    ``kept`` is true for one text of each component, the one with the smallest key.  Null and empty
    texts have no shingles and are similar to nothing.  Rows with the same key should have the same text;
    they are kept or dropped together.
    """
    texts = Texts(docs, key, text, width, percent)
    signed = materialize(texts.signatures())
    first = signed.where("same IS NOT NULL").groupBy(F.col("same").alias("_same")).agg(F.min("id").alias("first"))
    members = signed.join(first, F.col("same") == F.col("_same"), "left").select(
        "id", "n_shingles", "first", "bands", "sketch")
    members = materialize(members.withColumns({c: F.when(F.col("id") == F.col("first"), F.col(c))
                                               for c in ("bands", "sketch")}))
    keyed = members.where("bands IS NOT NULL").select("id", F.explode("bands").alias("band"))
    meeting = keyed.groupBy(F.col("band").alias("_band")).agg(F.min("id").alias("_min"), F.max("id").alias("_max"))
    meeting = meeting.where("_min < _max").select("_band")
    rows = materialize(keyed.join(meeting, F.col("band") == F.col("_band")).select("band", "id").distinct())
    n_rows = rows.count()
    rows = in_few_parts(rows, n_rows)
    ids = rows.select("id").distinct()
    n_texts = ids.count()
    sketches = among(members.where("sketch IS NOT NULL").select("id", "n_shingles", "sketch"), ids, "id")
    sketches = materialize(in_few_parts(sketches.withColumnRenamed("id", "_i").dropDuplicates(["_i"]), n_texts))

    roots, turn = None, 0
    while n_texts:
        now = rows.withColumn("root", F.col("id")) if roots is None else (
            rows.join(roots.withColumnRenamed("id", "_i"), F.col("id") == F.col("_i"), "left")
            .select("band", "id", F.coalesce("root", "id").alias("root")))
        groups = now.groupBy("band", "root").agg(F.count("*").alias("n"))
        split = materialize(in_few_parts(groups.groupBy(F.col("band").alias("_band")).agg(
            F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("_all"), F.max("n").alias("_most"),
            F.count("*").alias("_groups")).where("_groups > 1").drop("_groups"), n_rows))
        left = split.agg(F.sum((F.col("_all") - F.col("_most")) * F.col("_all").cast("double"))).first()[0]
        if not left:
            break
        open_rows = now.join(split.select("_band", "main"), F.col("band") == F.col("_band")).drop("_band")
        open_rows = materialize(in_few_parts(open_rows.join(sketches, F.col("id") == F.col("_i")).drop("_i"), n_rows))
        last = left <= (FINAL_PAIRS << 4 * turn) * n_texts
        once = F.lit(True)
        if last:
            hubs = open_rows.where("root <> main")
            once = (F.col("root") == F.col("main")) | (F.col("id") < F.col("hub"))
        else:
            draw = F.struct(F.xxhash64("id", F.lit(turn)), "id", "n_shingles", "sketch", "root")
            hubs = materialize(open_rows.groupBy("band").agg(F.min(draw).alias("h")).select("band", "h.*"))
        hubs = hubs.select(F.col("band").alias("_b"), F.col("id").alias("hub"), F.col("n_shingles").alias("_n"),
                           F.col("sketch").alias("_s"), F.col("root").alias("_r"))
        met = (F.col("band") == F.col("_b")) & (F.col("root") != F.col("_r")) & once & _alike(percent)
        pairs = open_rows.join(hubs, met).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        found = texts.confirmed(pairs.distinct())
        roots = components(found if roots is None else found.unionByName(
            roots.select(F.col("id").alias("a"), F.col("root").alias("b"))))
        if last:
            break
        rows = (open_rows.join(hubs, (F.col("band") == F.col("_b")) & (F.col("id") == F.col("hub")), "left_anti")
                .select("band", "id"))
        turn += 1

    if roots is None:
        component = members.withColumn("root", F.lit(None).cast(members.schema["id"].dataType))
    else:
        component = members.join(roots.withColumnRenamed("id", "_i"), F.col("first") == F.col("_i"), "left")
    component = component.select(F.col("id").alias(key), "n_shingles", F.coalesce("root", "first", "id").alias("component"))
    return component.withColumn("kept", F.col(key).eqNullSafe(F.col("component")))
