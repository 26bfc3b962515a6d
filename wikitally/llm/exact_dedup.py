"""Exact deduplication by most-significant-digit radix partitioning.

Texts are split into groups by their length and first bytes.  Groups of more than one text are
split again by the following bytes, and so on, until a group has one text or its texts have ended.
Texts that end in the same group are equal, byte for byte; no digest is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.sources.storage import materialize

#: Bytes that the first split looks at; each further split looks at 16 times as many.
FIRST_DIGIT = 64
GROWTH = 16


def equal_texts(docs: DataFrame, key: str = "doc_id", text: str = "text",
                extra: dict | None = None) -> DataFrame:
    """For every row the columns key, keep_key, group_size and kept, and those in ``extra``.

    Rows with equal texts form a group; the row with the largest key stays (nulls count as the
    smallest), and of repeated keys one row.  Null texts count as empty ones.  ``extra`` maps
    further column names to expressions over ``docs``.
    """
    first = F.substring("_bytes", 1, FIRST_DIGIT)
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"),
                       *[value.alias(name) for name, value in (extra or {}).items()])
    rows = (rows.withColumn("_bytes", F.col("_text").cast("binary")).drop("_text")
            .withColumns({"_length": F.octet_length("_bytes"), "_digit": first}))
    shared = (rows.groupBy("_length", "_digit").agg(F.count("*").alias("_n")).where("_n > 1")
              .select(F.col("_length").alias("_l"), F.col("_digit").alias("_d"), F.lit(True).alias("_open")))
    # Written once: from here on row ids are fixed, and only open groups carry their text.
    split = materialize(
        rows.join(shared, (F.col("_length") == F.col("_l")) & (F.col("_digit") == F.col("_d")), "left")
        .withColumn("_row", F.monotonically_increasing_id())
        .select("_key", "_row", *(extra or {}), "_l", "_d",
                F.when(F.col("_open"), F.expr(f"substring(_bytes, {FIRST_DIGIT + 1})")).alias("_rest")))
    order = F.struct(F.col("_key"), F.col("_row"))

    def summed(groups: DataFrame, *by: str) -> DataFrame:
        return groups.groupBy(*[F.col(c).alias(f"_g{c}") for c in by]).agg(
            F.count("*").alias("_n"), F.max(order).alias("_best")).where("_n > 1")

    def joined(groups: DataFrame, *by: str) -> DataFrame:
        found = summed(groups, *by)
        return groups.join(found, [F.col(c) == F.col(f"_g{c}") for c in by])

    width = FIRST_DIGIT * GROWTH
    members = joined(split.where("_rest IS NOT NULL"), "_l", "_d")
    equal, done = [], FIRST_DIGIT
    while True:
        state = materialize(members.select("_key", "_row", "_l", F.col("_best._row").alias("_group"),
                                           "_best", "_n", "_rest"))
        equal.append(state.where(F.col("_l") <= done).select(F.col("_row").alias("_r"), "_best", "_n"))
        going = state.where(F.col("_l") > done).drop("_best", "_n")
        if going.isEmpty():
            break
        digits = (going.withColumn("_digit", F.substring("_rest", 1, width))
                  .withColumn("_rest", F.expr(f"substring(_rest, {width + 1})")))
        members = joined(digits, "_group", "_digit").drop("_group")
        done, width = done + width, width * GROWTH
    groups = equal[0]
    for more in equal[1:]:
        groups = groups.unionByName(more)
    return split.join(groups, F.col("_row") == F.col("_r"), "left").select(
        F.col("_key").alias(key), F.when(F.col("_n").isNull(), F.col("_key")).otherwise(F.col("_best._key"))
        .alias("keep_key"), F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_best._row") == F.col("_row"), F.lit(True)).alias("kept"), *(extra or {}))
