"""Runs of words against a direct search for every period."""

import random

import numpy as np

from wikitally.llm.word_runs import find_runs, periodic_runs


def runs_by_trial(words):
    """Every period is tried from every place."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_of_random_sequences_equal_those_found_by_trial():
    draw = random.Random(3)
    for _ in range(1500):
        words = draw.choices(range(draw.choice([1, 2, 3, 5])), k=draw.randint(1, 60))
        if draw.random() < 0.5:
            start, period = draw.randrange(len(words)), draw.randint(1, 7)
            words = [words[i if i < start else min(len(words) - 1, start + (i - start) % period)]
                     for i in range(len(words))]
        assert find_runs(np.array(words)) == sorted(runs_by_trial(words), key=lambda r: (r[0], r[2]))


def test_texts_keep_one_turn_of_each_run(spark):
    texts = [None, "", " \t\n", "ha " * 9, "  well  la la la la la la then", "to be or " * 4 + "to go", "one two " * 3,
             "b c " * 50_000, "ha " * 9, "a b\x0bc"]
    rows = spark.createDataFrame([(i % 8, t, "x", i) for i, t in enumerate(texts)],
                                 "doc_id long, text string, runs string, number int")
    found = periodic_runs(rows, key="number")
    assert found.columns == ["number", "n_words", "runs", "collapsed"]
    got = {r.number: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()}
    assert got[0] == got[1] == got[2] == (0, [], "")
    assert got[3] == got[8] == (9, [(0, 9, 1)], "ha")
    assert got[4] == (8, [(1, 6, 1)], "well la then")
    assert got[5] == (14, [(0, 13, 3)], "to be or go")
    assert got[6] == (6, [], "one two one two one two")
    assert got[7] == (100_000, [(0, 100_000, 2)], "b c")
    assert got[9] == (2, [], "a b c")
    assert periodic_runs(rows.limit(0)).count() == 0
