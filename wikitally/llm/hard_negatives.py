"""Hard negatives for contrastive training: the rows of other labels that score nearly as high as a positive.

Scores are inner products of whole numbers.  They are computed by packed products: the components of
several candidates, shifted to be non-negative, are put into separate fields of one wide number (as in
Kronecker substitution), which is multiplied once with each component of an anchor.  The fields are wide
enough for the largest sum, so no field runs into the next and every score is read off exactly.

All anchors meet all rows, in blocks of bounded size: a grid whose cells are spread over the cluster.  Each
cell keeps the few best rows per anchor, and these are merged.  A first pass over the grid finds the
positives, a second one the negatives that fit to them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wikitally.sources.storage import materialize

#: Rows and anchors in a block of the grid.
BLOCK_ROWS, BLOCK_ANCHORS = 8192, 4096
#: Anchors whose scores are held at once.
ANCHORS_AT_ONCE = 256
#: Whole numbers up to so many bits are exact in a float, whose products are fastest.
FLOAT_BITS = 53
#: Most tasks that the cells are spread over.
MOST_TASKS = 10_000

FOUND = ["anchor_id", "positive_id", "positive_score", "id", "score"]


@dataclass(frozen=True)
class Fields:
    """How numbers are packed: ``shift`` makes components non-negative, ``bits`` is the width of a field."""

    shift: int
    size: int

    @property
    def bits(self) -> int:
        return max(1, (self.size * (2 * self.shift) ** 2).bit_length())

    @property
    def count(self) -> int:
        """Fields in one number; numbers that no float holds are Python's, as wide as needed."""
        return FLOAT_BITS // self.bits or 4

    @property
    def kind(self) -> type:
        return float if self.bits <= FLOAT_BITS else object

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """The vectors, filled up with zeros, shifted to be non-negative."""
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(lengths)), lengths)
        place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        rows = np.zeros((len(lengths), self.size), dtype=self.kind)
        rows[row, place] = vectors.flatten().to_numpy(zero_copy_only=False).astype(self.kind)
        return rows + self.shift

    def pack(self, shifted: np.ndarray) -> np.ndarray:
        """One column per ``count`` rows, each row in its own field."""
        filled = np.zeros((-(-len(shifted) // self.count) * self.count, self.size), dtype=shifted.dtype)
        filled[:len(shifted)] = shifted
        packed = filled[::self.count]
        for place in range(1, self.count):
            packed = packed + filled[place::self.count] * (1 << self.bits * place)
        return packed.T

    def scores(self, anchors: np.ndarray, rows: np.ndarray, packed: np.ndarray) -> np.ndarray:
        """Exact inner products of the unshifted anchors and rows, given the packed rows too."""
        wide = anchors @ packed
        if self.kind is float:
            wide = wide.astype(np.int64)
        fields = [(wide >> self.bits * place) & ((1 << self.bits) - 1) for place in range(self.count)]
        shifted = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, :len(rows)]
        sums = anchors.sum(axis=1)[:, None] + rows.sum(axis=1)[None, :]
        surplus = self.shift * sums - self.size * self.shift ** 2
        return shifted - (surplus.astype(np.int64) if self.kind is float else surplus)


@dataclass(frozen=True)
class Block:
    """The rows of one cell, by id."""

    ids: np.ndarray
    labels: np.ndarray
    shifted: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, fields: Fields) -> Block:
        return cls(table["id"].to_numpy(), table["label"].to_numpy(), fields.matrix(table["v"].combine_chunks()))


def _first(scores: np.ndarray, fits: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores among those that fit, ties by place."""
    places = np.flatnonzero(fits)
    if len(places) > 8 * n:
        values = scores[places]
        places = places[values >= np.partition(values, len(values) - n)[len(values) - n]]
    return places[np.argsort(-scores[places], kind="stable")[:n]]


def _positives(anchors: pa.Table, number: int, rows: Block, scores: np.ndarray, n: int) -> list[tuple]:
    anchor, label = anchors["anchor"][number].as_py(), anchors["label"][number].as_py()
    best = _first(scores, (rows.labels == label) & (rows.ids != anchor), n)
    return [(anchor, None, None, int(rows.ids[i]), int(scores[i])) for i in best]


def _negatives(anchors: pa.Table, number: int, rows: Block, scores: np.ndarray, n: int, low: int,
               high: int) -> list[tuple]:
    anchor, other = anchors["anchor"][number].as_py(), rows.labels != anchors["label"][number].as_py()
    found = []
    for goal in anchors["goals"][number].as_py():
        least, most = -(-low * goal["score"] // 100), high * goal["score"] // 100
        best = _first(scores, other & (scores >= least) & (scores <= most), n)
        found += [(anchor, goal["id"], goal["score"], int(rows.ids[i]), int(scores[i])) for i in best]
    return found


@dataclass(frozen=True)
class Grid:
    """All rows against all anchors, in cells of bounded size."""

    rows: DataFrame
    fields: Fields
    row_blocks: int
    anchor_blocks: int

    def search(self, anchors: DataFrame, best: Callable[..., list[tuple]], *limits: int) -> DataFrame:
        """What ``best`` finds for each anchor in each cell."""
        fields, cell = self.fields, ["_rows", "_anchors"]
        tasks = min(self.row_blocks * self.anchor_blocks, MOST_TASKS)

        def compare(_, anchors: pa.Table, rows: pa.Table) -> pa.Table:
            found = []
            if len(anchors) and len(rows):
                block = Block.of(rows.sort_by("id"), fields)
                packed = fields.pack(block.shifted)
                for start in range(0, len(anchors), ANCHORS_AT_ONCE):
                    part = anchors.slice(start, ANCHORS_AT_ONCE)
                    scores = fields.scores(fields.matrix(part["v"].combine_chunks()), block.shifted, packed)
                    for number, line in enumerate(scores):
                        found += best(part, number, block, line, *limits)
            columns = zip(*found, strict=True) if found else [[]] * len(FOUND)
            return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], FOUND)

        def dealt(side: DataFrame, key: str, own: str, blocks: int, other: str, copies: int) -> GroupedData:
            placed = side.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
            every = placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
            return every.repartition(tasks, *cell).groupBy(*cell)

        return (dealt(anchors, "anchor", "_anchors", self.anchor_blocks, "_rows", self.row_blocks)
                .cogroup(dealt(self.rows, "id", "_rows", self.row_blocks, "_anchors", self.anchor_blocks))
                .applyInArrow(compare, ", ".join(f"{name} bigint" for name in FOUND)))


def whole_vectors(vectors: DataFrame, key: str, vector: str, label: str, is_anchor: Column, scale: int) -> DataFrame:
    """id, label, v (whole numbers) and chosen (whether it is an anchor); rows with a null or non-finite part are left out."""
    parts = F.col(vector).cast("array<double>")
    finite = F.forall(parts, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
            .select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(parts, lambda x: F.floor(F.lit(float(scale)) * x)).alias("v"), is_anchor.alias("chosen")))


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components count as ``floor(scale * x)``.  The positives of an anchor are the other rows of its label
    with the highest scores; the hard negatives of a positive are the rows of other labels with the highest
    scores from ``low`` to ``high`` percent of the positive's.  Ties go to the smaller id.  Rows without id
    or label or with a null or non-finite component take no part; short vectors count as filled up with
    zeros.  Ids should be unique: of anchors that share one, the least by label and vector counts; other
    rows that share one all count.  A score beyond 64 bits is an error.
    """
    rows = materialize(whole_vectors(vectors, key, vector, label, is_anchor, scale))
    anchors = materialize(rows.where("chosen").groupBy("id").agg(F.min(F.struct("label", "v")).alias("_r"))
                          .select(F.col("id").alias("anchor"), "_r.label", "_r.v"))
    n_rows, size, shift = rows.agg(
        F.count("*"), F.max(F.size("v")),
        F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()
    grid = Grid(rows.drop("chosen"), Fields(max(1, shift or 0), max(1, size or 0)),
                max(1, -(-n_rows // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS)))

    def merged(found: DataFrame, keys: list[str], n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    goals = (merged(grid.search(anchors, _positives, positives), ["anchor_id"], positives)
             .groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("goals")))
    aimed = materialize(anchors.join(goals, F.col("anchor") == F.col("anchor_id")).drop("anchor_id"))
    found = merged(grid.search(aimed, _negatives, negatives, low, high), ["anchor_id", "positive_id"], negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
