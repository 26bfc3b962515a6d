"""Remove passages that repeat across documents, found by a column-wise multi-string suffix sort.

The strings of ``length`` bytes of a text fall into short runs with the same smallest gram, and equal strings
have the same smallest gram.  First the grams alone are exchanged, each with a 64-bit hash of the text that
its run covers.  Runs that a document with a smaller id has as a whole are repeated and need no more work.
Of the others, those whose gram several documents have are cut out as segments of text and compared.

A bucket of segments is sorted by taking one symbol of every segment per round, from the last column to
the first: each round puts the symbol before every segment's suffix and re-orders the suffixes by it, as
when a collection's Burrows-Wheeler transform is built.  The segments are aligned at their smallest grams.
Equal strings therefore begin in the same column, so a round orders one suffix per segment only.  Suffixes
that stand together and have the first ``length`` bytes in common are repeats of each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import map_batches
from wikitally.sources.storage import work_area

GRAM = 16
#: Bytes of text whose grams meet in one bucket on average.
GRAM_BUCKET = 8_000_000
#: Bytes of text that a task works on at a time; a longer text is taken alone.
PART_BYTES = 12_000_000
#: Segments that a bucket holds on average.
BUCKET = 20_000


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def gram_hashes(data: bytes) -> np.ndarray:
    if len(data) < GRAM:
        return np.empty(0, np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    grams = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return grams ^ (grams >> np.uint64(32))


def runs(grams: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First place and smallest gram of every run of strings of ``length`` bytes.

    A run ends where the next begins, and after as many strings as a string has grams at the latest.
    """
    width = length - GRAM + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = _slide(grams, width, np.minimum)
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (grams[:len(least) - 1] == least[:-1])
    at = np.flatnonzero(new)
    return at, least[at]


def _planes(values: np.ndarray) -> bytes:
    """The numbers with all their first bytes first, then the second ones: equal bytes stand together and compress."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal sorted keys begins."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.flatnonzero(new)


def _mixed_groups(keys: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For sorted keys: whether the members of a row's group differ."""
    if not len(keys):
        return np.empty(0, bool)
    first = _starts(keys)
    mixed = np.minimum.reduceat(members, first) != np.maximum.reduceat(members, first)
    return np.repeat(mixed, np.diff(np.append(first, len(keys))))


def _digests(grams: np.ndarray, at: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of all of data[at:end] for segments shorter than twice ``length``, from grams that cover them."""
    digests = (ends - at).astype(np.uint64)
    for step in range(0, length - GRAM // 2, GRAM):
        for gram in (np.minimum(at + step, ends - GRAM), np.maximum(ends - GRAM - step, at)):
            digests = (digests ^ (digests >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + grams[gram]
    return digests


def _after_first(ids: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """For rows sorted by ``keys``: whether a row with the same keys has a smaller id."""
    if not len(ids):
        return np.empty(0, bool)
    new = np.ones(len(ids), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return ids > np.repeat(np.minimum.reduceat(ids, first), np.diff(np.append(first, len(ids))))


_PACKED = "bucket long, grams binary, digests binary, ids binary, at binary, sizes binary"
_FOUND = "id long, start long, end long, compare boolean"


def _spans(ids: np.ndarray, start: np.ndarray, end: np.ndarray, **more: np.ndarray) -> pa.Table:
    return pa.table({"id": ids, "start": start, "end": end, **more})


def _packed_runs(batch: pa.RecordBatch, length: int, buckets: int) -> pa.RecordBatch:
    """The runs of a batch, one row per bucket of grams, and the spans that a smaller id of the batch also has."""
    ids, at, ends, grams, digests = [], [], [], [], []
    for i, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        hashes = gram_hashes(data)
        start, least = runs(hashes, length)
        end = np.append(start[1:], len(data) - length + 1)[:len(start)] + length - 1
        ids.append(np.full(len(start), i, np.int64))
        at.append(start)
        ends.append(end)
        grams.append(least)
        digests.append(_digests(hashes, start, end, length))
    ids, at, ends, grams, digests = (np.concatenate(c) for c in (ids, at, ends, grams, digests))
    order = np.lexsort((digests, grams))
    ids, at, ends, grams, digests = (c[order] for c in (ids, at, ends, grams, digests))
    late = _after_first(ids, grams, digests)
    known_ids, known_at, known_ends = _merged(ids[late], at[late], ends[late])
    rows = []
    if len(known_ids):
        rows.append((-1 - int(known_ids[0]) % buckets, None, None,
                     _planes(known_ids), _planes(known_at), _planes(known_ends - known_at)))
    ids, at, ends, grams, digests = (c[~late] for c in (ids, at, ends, grams, digests))
    bucket = (grams >> np.uint64(32)) % np.uint64(buckets)
    for p in _parts(bucket, np.lexsort((at, ids, bucket))):
        rows.append((int(bucket[p[0]]), grams[p].astype("<u4").tobytes(), digests[p].astype("<u8").tobytes(),
                     _planes(ids[p]), _planes(at[p]), _planes((ends - at)[p])))
    return _batch(rows, ["bucket", "grams", "digests", "ids", "at", "sizes"])


def _parts(keys: np.ndarray, order: np.ndarray) -> list[np.ndarray]:
    """An order of rows, sorted by their keys first, cut where the key changes."""
    return np.split(order, _starts(keys[order])[1:]) if len(order) else []


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    """Rows of a number and binary values."""
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    types = [pa.int64()] + [pa.binary()] * (len(names) - 1)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _unpacked(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [np.concatenate([_from_planes(x) for x in table[c].to_pylist()]) for c in columns]


def _judged_runs(table: pa.Table) -> pa.Table:
    """The spans that a smaller id also has as a whole, and the runs to compare because only their gram is shared.

    Of equal runs only those of the smallest id are compared further: they stand for all of them.
    """
    ids, at, sizes = _unpacked(table, "ids", "at", "sizes")
    if table["bucket"][0].as_py() < 0:
        return _spans(ids, at, at + sizes, compare=np.zeros(len(ids), bool))
    grams, digests = (np.concatenate([np.frombuffer(x, kind) for x in table[c].to_pylist()])
                      for c, kind in (("grams", "<u4"), ("digests", "<u8")))
    order = np.lexsort((digests, grams))
    grams, digests, ids, at, ends = (c[order] for c in (grams, digests, ids, at, at + sizes))
    late = _after_first(ids, grams, digests)
    compare = np.zeros(len(ids), bool)
    compare[~late] = _mixed_groups(grams[~late], ids[~late])
    known = _merged(ids[late], at[late], ends[late])
    return pa.concat_tables([_spans(*known, compare=np.zeros(len(known[0]), bool)),
                             _spans(ids[compare], at[compare], ends[compare], compare=np.ones(compare.sum(), bool))])


def _merged(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans of each id, those that touch or overlap joined; no span may hold another of its id."""
    order = np.lexsort((start, ids))
    ids, start, end = ids[order], start[order], end[order]
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (start[1:] > end[:-1])
    last = np.append(first[1:], True)[:len(first)]
    return ids[first], start[first], end[last]


def _segments(batch: pa.RecordBatch, length: int, buckets: int) -> pa.RecordBatch:
    """The text of the runs to compare, by bucket.

    A string reaches ``beside`` bytes past its smallest gram on one side at least.  So a segment goes to one
    bucket by the gram and what follows it, and to one by the gram and what precedes it, each time with the
    strings that reach so far.  A frequent gram is thereby spread over as many buckets as it has neighbours.
    """
    beside = min(GRAM, (length - GRAM + 1) // 2)
    reach = length - GRAM - beside
    found, segments = [], []
    for i, data, starts, ends in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        grams, at, end = gram_hashes(data), np.array(starts, np.int64), np.array(ends, np.int64)
        at, end = at[end <= len(data)], end[end <= len(data)]
        pivot = at + grams[at[:, None] + np.arange(length - GRAM + 1)].argmin(axis=1)
        for side, first, last in ((beside, np.maximum(at, pivot - reach), end),
                                  (-beside, at, np.minimum(end, pivot + GRAM + reach))):
            fits = (last - first >= length) & (pivot + side >= at) & (pivot + side + GRAM <= end)
            p, first, last = pivot[fits], first[fits], last[fits]
            key = (grams[p] ^ (grams[p + side] * np.uint64(2 * (side > 0) + 3))) >> np.uint64(20)
            found.append(np.stack([key.astype(np.int64), np.full(len(p), i), first, p - first, last - first]))
            segments += [data[s:e] for s, e in zip(first.tolist(), last.tolist(), strict=True)]
    key, ids, start, pivots, sizes = np.concatenate(found, axis=1)
    bucket = key % buckets
    # Within a bucket similar segments stand together, so that they compress.
    return _batch([(int(bucket[p[0]]), *(_planes(c[p]) for c in (ids, start, pivots, sizes)), b"".join([segments[k] for k in p]))
                   for p in _parts(bucket, np.lexsort((key, bucket)))], ["bucket", "ids", "at", "pivots", "sizes", "segments"])


def repeated_strings(segments: list[bytes], pivots: np.ndarray, owners: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """(segment, start) of the strings of ``length`` bytes that a segment with a smaller owner also has.

    Equal strings must lie equally far from the pivots of their segments, and begin there or before.
    """
    sizes, left = np.array([len(s) for s in segments]), int(pivots.max())
    n, width = len(segments), left + int((sizes - pivots).max())
    table = np.zeros((n, width), np.uint8)
    place = np.arange(n) * width + left - pivots - (np.cumsum(sizes) - sizes)
    table.ravel()[np.repeat(place, sizes) + np.arange(sizes.sum())] = np.frombuffer(b"".join(segments), np.uint8)
    columns, order = table.T.copy(), np.arange(n)
    found = [(order[:0], order[:0])]
    for k in reversed(range(width)):
        order = order[np.argsort(columns[k][order], kind="stable")]
        start = k - left + pivots
        whole = order[((start >= 0) & (start + length <= sizes) & (k <= left))[order]]
        if len(whole) < 2:
            continue
        strings = np.ndarray((n,), f"V{length}", table, offset=k, strides=(width,))[whole]
        first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1]))
        least = np.repeat(np.minimum.reduceat(owners[whole], first), np.diff(np.append(first, len(whole))))
        late = whole[owners[whole] > least]
        found.append((late, start[late]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _repeats(table: pa.Table, length: int) -> pa.Table:
    """The spans of a bucket of segments that a document with a smaller id also has."""
    ids, at, pivots, sizes = _unpacked(table, "ids", "at", "pivots", "sizes")
    text, ends = b"".join(table["segments"].to_pylist()), np.cumsum(sizes)
    segments = [text[s:e] for s, e in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
    row, start = repeated_strings(segments, pivots, ids, length)
    start = at[row] + start
    return _spans(*_merged(ids[row], start, start + length))


def _map_texts(texts: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to parts of the batches that hold about ``PART_BYTES`` of text each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)) // PART_BYTES
            cuts = [*_starts(part).tolist(), batch.num_rows] if batch.num_rows else []
            for first, last in pairwise(cuts):
                yield work(batch.slice(first, last - first))

    return texts.mapInArrow(run, schema)


def _by_id(spans: DataFrame) -> DataFrame:
    return spans.groupBy(F.col("id").alias("_id")).agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 50) -> DataFrame:
    """key, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every whole text.

    Every byte goes that lies in a string of ``length`` bytes which also starts in a document with a
    smaller key; strings are judged on the input.  Keys are integers; null texts count as empty.
    Rows without a key keep their text, and rows with the same key do not count as repeats of each other.
    A key should name one text: what is found in one of its texts is removed at the same bytes of all of them.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("data"))
    keyed = rows.where("id IS NOT NULL")
    total = keyed.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    gram_buckets = 1 + total // GRAM_BUCKET
    path = f"{work_area(docs.sparkSession, 'passages')}/runs.parquet"
    (_map_texts(keyed, lambda b: _packed_runs(b, length, gram_buckets), _PACKED)
     .groupBy("bucket").applyInArrow(_judged_runs, _FOUND).write.parquet(path))
    found = docs.sparkSession.read.parquet(path)
    compared = found.where("compare")
    buckets = 1 + 2 * compared.count() // BUCKET
    near = keyed.join(_by_id(compared), F.col("id") == F.col("_id")).select("id", "data", "starts", "ends")
    repeats = (_map_texts(near, lambda b: _segments(b, length, buckets),
                           "bucket long, ids binary, at binary, pivots binary, sizes binary, segments binary")
               .groupBy("bucket").applyInArrow(lambda t: _repeats(t, length), "id long, start long, end long"))
    spans = _by_id(found.where("NOT compare").drop("compare").unionByName(repeats))

    def prepare_removal():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts, kept = [], []
            for data, starts, ends in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                edge = np.zeros(len(data) + 1, np.int64)
                np.add.at(edge, np.minimum(np.array(starts or [], np.int64), len(data)), 1)
                np.subtract.at(edge, np.minimum(np.array(ends or [], np.int64), len(data)), 1)
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                counts.append((len(data), int(gone.sum()), spans))
                kept.append(np.frombuffer(data, np.uint8)[~gone].tobytes())
            return pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in zip(*counts, strict=True)), pa.array(kept, pa.binary())],
                names)
        return work

    names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
    judged = (keyed.join(spans, F.col("id") == F.col("_id"), "left").select("id", "data", "starts", "ends")
              .unionByName(rows.where("id IS NULL"), allowMissingColumns=True))
    return (map_batches(judged, prepare_removal, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", key))
