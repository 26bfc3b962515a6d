"""Stretches of a text in which the same words come round again and again.

The suffixes of a text, taken as sequences of words, are sorted together with the length of the common
prefix (LCP) of each with its neighbour.  Classes of suffixes are then united by decreasing LCP, as
Kruskal's algorithm unites trees: a union-find names the class of a position, and every class keeps its
positions in order.  When a union makes two positions neighbours whose distance fits into their common
prefix several times over, the text repeats itself from the first of them on, and the distance is the
smallest period of that run.

Words of different texts never count as equal here, so a batch of texts is worked on as one sequence.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import map_batches

#: A run is reported if its period fits into it so many times ...
MIN_TURNS = 4
#: ... and if it has so many words.
MIN_WORDS = 6
#: Texts are worked on together up to about so many words; a longer text is worked on alone.
WORDS_AT_ONCE = 400_000

RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text, as split by ASCII white space; none for null."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    filled = pc.not_equal(parts.flatten(), "")
    kept = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy()
    return pa.ListArray.from_arrays(pa.array(kept[offsets - offsets[0]], pa.int32()), parts.flatten().filter(filled))


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Rank of each pair among all pairs, equal pairs sharing one."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


def common_prefixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions (a, b) of neighbours in suffix order and their LCP, where that is ``least`` or more.

    Ranks of stretches of 1, 2, 4, ... words give the order.  A position whose stretch occurs once has its
    place, so only the others go on to the next length.  The ranks of all lengths then give the LCPs.
    """
    n = len(words)
    _, code, count = np.unique(words, return_inverse=True, return_counts=True)
    ranks, length = [np.append((np.cumsum(count) - count)[code], -1)], 1
    going = np.arange(n)
    while len(going):
        last = ranks[-1]
        after = last[np.minimum(going + length, n)] + 1
        now = last.copy()
        # A rank is the place of the first member of its class, so it leaves room for the others.
        order = np.lexsort((after, last[going]))
        going, after = going[order], after[order]
        before = last[going]
        new_class = np.append(True, before[1:] != before[:-1])
        new_rank = new_class | np.append(True, after[1:] != after[:-1])
        place = np.arange(len(going))
        now[going] = before + np.maximum.accumulate(np.where(new_rank, place, 0)) - np.maximum.accumulate(
            np.where(new_class, place, 0))
        alone = new_rank & np.append(new_rank[1:], True)
        ranks.append(now)
        going, length = going[~alone], 2 * length
    order = np.argsort(ranks[-1][:n], kind="stable")
    a, b = order[:-1], order[1:]
    met = ranks[0][a] == ranks[0][b]
    a, b = a[met], b[met]
    shared = np.zeros(len(a), dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        x, y = np.minimum(a + shared, n), np.minimum(b + shared, n)
        same = (ranks[level][x] == ranks[level][y]) & (x < n) & (y < n)
        shared += same.astype(np.int64) << level
    kept = shared >= least
    return a[kept], b[kept], shared[kept]


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start, then period.

    A run is as long as its period allows, and its period is the smallest one it has.
    """
    least = min(max((MIN_TURNS - 1) * period, MIN_WORDS - period) for period in range(1, MIN_WORDS + 1))
    a, b, lcp = common_prefixes(words, least)
    order = np.argsort(-lcp, kind="stable")
    parent: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    found = []

    def root_of(position: int) -> int:
        root = position
        while (above := parent.setdefault(root, root)) != root:
            root = above
        while position != root:
            parent[position], position = root, parent[position]
        return root

    def meet(left: int, right: int, shared: int) -> None:
        period = right - left
        if ((MIN_TURNS - 1) * period <= shared and shared + period >= MIN_WORDS
                and (left == 0 or words[left - 1] != words[right - 1])):
            found.append((left, shared + period, period))

    for left, right, shared in zip(a[order].tolist(), b[order].tolist(), lcp[order].tolist(), strict=True):
        large, small = root_of(left), root_of(right)
        into, members = classes.pop(large, None) or [large], classes.pop(small, None) or [small]
        if len(into) < len(members):
            large, small, into, members = small, large, members, into
        # Neighbours within one of the two classes have met before, when that class was formed.
        for before, position, after in zip([-1, *members], members, [*members[1:], len(words)]):
            place = bisect_left(into, position)
            if place and into[place - 1] != before:
                meet(into[place - 1], position, shared)
            if place < len(into) and into[place] < after:
                meet(position, into[place], shared)
            into.insert(place, position)
        parent[small] = large
        classes[large] = into
    return sorted(found, key=lambda run: (run[0], run[2]))


def _chunks(sizes: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of texts that are worked on together."""
    chunks, start, total = [], 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > start and total + size > WORDS_AT_ONCE:
            chunks.append((start, i))
            start, total = i, 0
        total += size
    return [*chunks, (start, len(sizes))]


def _runs_of_texts(words: pa.ListArray) -> tuple[np.ndarray, list[list[dict]]]:
    """Which words the texts keep, and the runs of every text."""
    ends = words.offsets.to_numpy().astype(np.int64)
    codes = words.values.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    kept, runs = np.ones(len(codes), dtype=bool), [[] for _ in range(len(words))]
    for first, last in _chunks(np.diff(ends)):
        low, high = ends[first], ends[last]
        if low == high:
            continue
        text = np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
        for start, length, period in find_runs(_ranks(text, codes[low:high])):
            number = first + int(text[start])
            runs[number].append({"start": int(low + start - ends[number]), "length": length, "period": period})
            kept[low + start + period:low + start + length] = False
    return kept, runs


def periodic_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """key, n_words, runs and collapsed of every row.

    ``runs`` lists start (number of the first word), length and period, in words, of every stretch that
    has its period four times over and six words or more, by start, then period.  ``collapsed`` is the
    text with one turn of every run, its words joined by single spaces.  Null and empty texts have no runs
    and collapse to an empty text; every row is judged alone, so repeated rows and keys do not matter.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).cast("string").alias("_text"))

    def prepare():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words = words_of(batch.column(1))
            kept, runs = _runs_of_texts(words)
            ends = np.concatenate([[0], np.cumsum(kept)])[words.offsets.to_numpy()]
            left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.values.filter(pa.array(kept)))
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pc.list_value_length(words).cast(pa.int64()), pa.array(runs, pa.list_(RUN_TYPE)),
                 pc.binary_join(left, " ")], ["_key", "n_words", "runs", "collapsed"])
        return work

    kind = rows.schema["_key"].dataType.simpleString()
    done = map_batches(rows, prepare, f"_key {kind}, n_words bigint, "
                                      "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    return done.withColumnRenamed("_key", key)
