"""Mined negatives against a search that sorts all rows for every anchor."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wikitally.llm import hard_negatives as hn


def mined_by_sorting(rows, is_anchor, scale=256):
    whole = [(key, label, [math.floor(scale * x) for x in vector]) for key, label, vector in rows]
    found = []
    for key, label, vector in whole:
        if not is_anchor(key):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), k, la) for k, la, other in whole)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != key][:5]:
            fit = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus]
            found += [(key, positive, n, s[1], -minus, -s[0]) for n, s in enumerate(fit[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("largest", [1.0, 300.0, 2e6])
def test_negatives_equal_those_found_by_sorting(spark, monkeypatch, largest):
    monkeypatch.setattr(hn, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 10)
    draw = random.Random(8)
    # Few different components, so that many scores are equal.
    rows = [(i, draw.randrange(3), [draw.choice([-0.5, 0.25, 0.5, 1.0]) * largest for _ in range(draw.choice([5, 6, 6]))])
            for i in range(150)]
    odd = [(900, None, [1.0]), (None, 1, [1.0]), (901, 1, None), (902, 1, [1.0, None]), (903, 1, [float("nan")]),
           (904, 1, [float("inf"), 0.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, label int, embedding array<double>, id string")
    found = hn.hard_negatives(table, F.col("vec_id") % 6 == 0)
    assert sorted(map(tuple, found.collect())) == mined_by_sorting(rows, lambda key: key % 6 == 0)


def test_no_rows_and_no_partners_give_no_negatives(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(0, 1, [1.0])], [(0, 1, []), (1, 1, []), (2, 1, [])]):
        assert hn.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).count() == 0


def test_packed_products_are_exact():
    draw = np.random.default_rng(4)
    for shift in (1, 135, 2_000, 1 << 24, 1 << 40):
        fields = hn.Fields(shift, 7)
        left, right = (draw.integers(-shift, shift + 1, (n, 7)).astype(fields.kind) + shift for n in (3, 11))
        got = fields.scores(left, right, fields.pack(right))
        want = (left - shift).astype(object) @ (right - shift).astype(object).T
        assert [[int(x) for x in line] for line in got] == [[int(x) for x in line] for line in want]
