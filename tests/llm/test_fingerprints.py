"""Fingerprints and the search by bands against comparisons of full sets of shingles."""

import random

from pyspark.sql import functions as F

from wikitally.llm import fingerprints as fp


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def invented_texts():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    base = [draw.choices(words, k=draw.randint(30, 200)) for _ in range(40)]
    edited = [[*t[:k], "Edited", *t[k + 1:]] for t in base for k in (3, len(t) // 2)]
    halves = [a[:len(a) // 2] + b[:len(b) // 2] for a, b in zip(base, base[1:])]
    return [None, "", " ", "few words", *map(" ".join, base + edited + halves), " ".join(base[0]), "tail " * 20_000]


def test_likeness_estimates_the_jaccard_similarity(spark):
    texts = invented_texts()
    pairs = spark.createDataFrame([(a, b, a == b) for a, b in zip(texts, texts[40:] + texts[:40])] + [(t, t, True) for t in texts],
                                  "a string, b string, same boolean")
    marked = fp.with_fingerprint(fp.with_fingerprint(pairs, "a", "left"), "b", "right")
    rows = marked.withColumn("near", fp.likeness("left", "right")).collect()
    for r in rows:
        x, y = shingle_set(r.a), shingle_set(r.b)
        share = len(x & y) / len(x | y) if x or y else 1.0
        assert abs(r.near - share) < 0.25
        assert not r.same or r.near == 1.0
    assert fp.with_fingerprint(pairs.limit(0), "a").count() == 0


def test_search_finds_what_comparing_all_sets_finds(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, texts[9], "", "")],
                                 "doc_id long, text string, id string, fingerprint string")
    found = fp.similar_texts(docs.where(F.col("doc_id") % 3 == 0), docs).collect()
    sets = [frozenset(shingle_set(t)) for t in texts]

    def firsts(numbers):
        least = {}
        for i in numbers:
            if sets[i]:
                least.setdefault(sets[i], i)
        return least.values()

    want = {(q, d) for q in firsts(range(0, len(texts), 3)) for d in firsts(range(len(texts)))
            if 100 * len(sets[q] & sets[d]) >= 80 * len(sets[q] | sets[d])}
    assert {(r.query, r.found) for r in found} == want
    assert all(abs(r.similarity - len(sets[r.query] & sets[r.found]) / len(sets[r.query] | sets[r.found])) < 1e-9 for r in found)
    assert fp.similar_texts(docs.limit(0), docs).count() == 0
