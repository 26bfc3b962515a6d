"""Pack tokenised documents into sequences of a fixed capacity, with as few sequences as possible.

Large pieces, above a third of the capacity, fit at most twice into a sequence: the largest is
matched with the largest partner that still fits.  Smaller pieces then go, the largest first, to
the sequence whose gap they fill best.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.llm.bpe import PieceCache
from wikitally.llm.common import map_batches

#: Pieces packed together in a task; more would take more memory and save hardly any sequence.
BLOCK = 1_000_000


class _Slots:
    """Things filed under a number from 0 up, found by the nearest number that has one."""

    def __init__(self, size: int):
        self.filed: list[list[int]] = [[] for _ in range(size + 1)]
        self.used = 0

    def add(self, number: int, thing: int) -> None:
        self.filed[number].append(thing)
        self.used |= 1 << number

    def take(self, number: int) -> int:
        thing = self.filed[number].pop()
        if not self.filed[number]:
            self.used ^= 1 << number
        return thing

    def largest_to(self, limit: int) -> int:
        """The largest used number up to ``limit``; -1 if none."""
        return (self.used & ((1 << (limit + 1)) - 1)).bit_length() - 1

    def smallest_from(self, limit: int) -> int:
        """The smallest used number from ``limit``; -1 if none."""
        above = self.used >> limit
        return limit + (above & -above).bit_length() - 1 if above else -1


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; lengths lie between 1 and ``capacity``."""
    sequence = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    n_large = int((lengths * 3 > capacity).sum())
    gaps, large, bins = _Slots(capacity), _Slots(capacity), 0
    for i in order[:n_large].tolist():
        large.add(int(lengths[i]), i)
    while large.used:
        size = large.largest_to(capacity)
        sequence[large.take(size)] = bins
        partner = large.largest_to(capacity - size)
        if partner > 0:
            i = large.take(partner)
            sequence[i], offset[i] = bins, size
            size += partner
        gaps.add(capacity - size, bins)
        bins += 1
    for i in order[n_large:].tolist():
        size = int(lengths[i])
        gap = gaps.smallest_from(size)
        if gap < 0:
            home, gap, bins = bins, capacity, bins + 1
        else:
            home = gaps.take(gap)
        sequence[i], offset[i] = home, capacity - gap
        gaps.add(gap - size, home)
    return sequence, offset


def _id_bytes(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=1)
def _encoder(path: str) -> PieceCache:
    """Kept for all tasks of a worker process; each task remembers its own pieces."""
    return PieceCache(path, _id_bytes)


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
           key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token pieces of every document: key, piece, start, length, ids_crc32.

    A document is the ids of its whole text (none for null) and ``end_id``.  Documents above the
    capacity are cut from the end, so that only their first piece may be shorter.
    """
    rows = docs.select(F.col(key), F.col(text).cast("string").alias("_packed_text"))
    columns = [key, "piece", "start", "length", "ids_crc32"]

    def prepare():
        cache, end = _encoder(tokenizer_path).fresh(), _id_bytes([end_id])

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            row, found = [], []
            for i, t in enumerate(batch.column(1).to_pylist()):
                ids = b"".join([*cache.values(t or ""), end])
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    row.append(i)
                    found.append((k, a, b - a, zlib.crc32(ids[4 * a:4 * b])))
            k, start, length, crc = (pa.array(x) for x in zip(*found, strict=True))
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), k.cast(pa.int32()), start, length, crc], columns)
        return work

    schema = rows.select(key).schema.add("piece", "integer").add("start", "long").add(
        "length", "long").add("ids_crc32", "long")
    return map_batches(rows, prepare, schema)


def assign(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` of 1 to ``capacity``.

    Each task packs its share of the shuffled rows, whatever document they come from, so
    a sequence may stay partly empty per task but no group is ever too large.
    """
    schema = cut.select("*").schema.add("sequence_id", "long").add("offset", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, used = TaskContext.get().partitionId() << 36, 0

        def packed(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal used
            table = pa.Table.from_batches(block)
            home, offset = pack(table["length"].to_numpy(), capacity)
            table = table.append_column("sequence_id", pa.array(home + task + used))
            used += int(home.max()) + 1
            yield from table.append_column("offset", pa.array(offset)).to_batches()

        block: list[pa.RecordBatch] = []
        for batch in batches:
            block.append(batch)
            if sum(b.num_rows for b in block) >= BLOCK:
                yield from packed(block)
                block = []
        if any(b.num_rows for b in block):
            yield from packed(block)

    spread = cut.repartition(F.xxhash64(*cut.columns))
    return spread.mapInArrow(run, schema)
