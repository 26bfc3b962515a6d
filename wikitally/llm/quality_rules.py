"""Quality rules as a ledger of failure bits.

``ledger`` measures every text once and stores one bit per failed rule.  A policy names the
rules that count; policies are versioned, and applying or comparing them reads only the bits.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import SPACE_RUN, let

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_capitals")

#: What fails a text.  A rule's place in this list is its bit, so new rules go to the end.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 5 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "capitals": "10 * n_capitals > 4 * word_chars",
}

#: Rules that count, by version of the policy.  Stored versions stay as they are.
POLICIES = {
    "length-and-repetition": ("too_few_words", "repeated_phrases"),
    "2025-1": tuple(RULES),
}


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice.

    Most texts repeat no window, which their distinct hashes show; only the others sort theirs.
    The last two hashes cover fewer words, so they equal no other.
    """
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, k: (
            F.get(windows, k - 1)["h"].eqNullSafe(w["h"]) | F.get(windows, k + 1)["h"].eqNullSafe(w["h"])))
        return let(F.sort_array(F.transform(repeated, lambda w: w["at"])), lambda at: F.aggregate(
            F.transform(at, lambda a, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - a, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def placed(hashes: Column) -> Column:
        return F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(placed(h), covered))))


def _count(text: Column, others: str) -> Column:
    """Characters left when runs of the others are removed."""
    return F.length(F.regexp_replace(text, others, ""))


def measure(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and the ``MEASURES`` (all long) of every row's whole text.

    Null texts count as empty, with 0 for every measure.  Lines without a word are not counted.
    """
    body = F.coalesce(F.col("_body"), F.lit(""))
    words = F.array_remove(F.split(body, SPACE_RUN), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    counts = F.struct(
        let(words, lambda w: F.struct(
            F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))).alias("lines"),
        _count(body, "[^#*$%&|<>]+").alias("n_symbols"),
        _count(body, "\\P{Lu}+").alias("n_capitals"))
    place = {"n_words": "words", "word_chars": "words", "n_repeat_words": "words",
             "n_lines": "lines", "n_dup_lines": "lines"}
    rows = docs.select(*keep, F.col(text).cast("string").alias("_body"))
    return rows.select(*keep, let(counts, lambda c: c).alias("_m")).select(*keep, *[
        (F.col("_m")[place[m]][m] if m in place else F.col("_m")[m]).cast("long").alias(m)
        for m in MEASURES])


def ledger(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``measure`` with ``failed``, a long whose bits say which of the ``RULES`` each text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long")
            for bit, rule in enumerate(RULES.values())]
    return measure(docs, text, keep).withColumn("failed", reduce(Column.bitwiseOR, bits))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def passes(version: str, failed: Column | str = "failed") -> Column:
    """True for texts that fail no rule of the policy."""
    column = F.col(failed) if isinstance(failed, str) else failed
    return column.bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0


def ablation(marked: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy does: texts it fails, and texts that only it rejects.

    One row per rule (rule, n_failed, n_only), from one pass over the stored bits; the second
    count is how many more texts stay if the policy drops the rule.
    """
    policy = mask(POLICIES[version])
    hit = F.col("failed").bitwiseAND(F.lit(policy).cast("long"))
    counts = marked.groupBy(hit.alias("hit")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[version]]))
    return (counts.select("hit", "n", rules.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.expr("hit & r.bit != 0"), F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.expr("hit = r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))
