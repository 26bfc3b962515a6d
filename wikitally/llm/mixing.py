"""Mix sources to target weights by capped water-filling.

Every source gets a share of the wanted total in proportion to its weight, but at most a number
of passes over its own words.  What a capped source can't take is shared again by weight until
no source is above its cap.  Documents are then taken whole: each one a number of full times, and
a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wikitally.llm.common import word_count
from wikitally.sources.storage import materialize

#: Classes of the seeded order in which a source's documents are taken once more.
BINS = 4096


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to (source, weight, cap): shares of ``total`` by weight, none above its cap.

    Null and negative weights count as 0.  If all caps together are below ``total``, every source
    with a weight gets its cap.
    """
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    clean = materialize(sources.withColumn("weight", weight))
    level, free = 0.0, None
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(level)
        capped, weights, n = clean.agg(
            F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0)).cast("double"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(~full & (F.col("weight") > 0), 1))).first()
        if n == free:
            break
        if n == 0:
            level = float("inf")
            break
        level, free = max(level, (total - capped) / weights), n
    share = F.when(F.col("weight") > 0, F.col("weight") * F.lit(level)).otherwise(0.0)
    return clean.withColumn("target", F.least(F.col("cap").cast("double"), share))


def sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(key, source, size) of every row, with size in words; 0 for null texts.

    Computed once, since planning reads it several times.
    """
    return materialize(docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
                                   word_count(F.col(text).cast("string")).alias("size")))


def _draw(key: str, seed: int) -> Column:
    """Place of a document in the seeded order of its source."""
    return F.xxhash64(F.col(key), F.lit(seed))


def _bin(draw: str) -> Column:
    return F.pmod(F.col(draw), F.lit(BINS))


def _same_source(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def plan(sized: DataFrame, weights: DataFrame | None = None, share: float = 1.0, max_passes: int = 1,
         seed: int = 1) -> DataFrame:
    """One row per source of ``sizes``: how many words to take and which documents.

    ``weights`` has (source, weight); without it every source weighs the same.  The wanted total is
    ``share`` times the words of all documents; no source is taken more than ``max_passes`` times.
    Returns source, source_size, target, whole (times that every document is taken) and what is
    taken once more: the documents up to (cut_bin, cut_draw) in the seeded order, and the one at
    filler_draw, whose size comes nearest to what is then missing.  A null source is a source of its
    own.  Documents with the same key are taken alike.
    """
    drawn = sized.withColumn("_draw", _draw("key", seed)).withColumn("_bin", _bin("_draw"))
    bins = materialize(drawn.groupBy("source", "_bin").agg(F.sum("size").alias("_words")))
    sources = bins.groupBy("source").agg(F.sum("_words").alias("source_size"))
    if weights is None:
        sources = sources.withColumn("weight", F.lit(1.0))
    else:
        given = weights.select(F.col("source").cast("string").alias("_given"), "weight")
        sources = sources.join(given, _same("source", "_given"), "left").drop("_given")
    total = share * (bins.agg(F.sum("_words")).first()[0] or 0)
    filled = water_fill(sources.withColumn("cap", F.col("source_size") * max_passes), total)
    passes = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    filled = (filled.withColumn("whole", F.floor(passes + 1e-9).cast("int"))
              .withColumn("_part", F.greatest(F.lit(0.0), F.col("target") - F.col("whole") * F.col("source_size")))
              .select("source", "source_size", "target", "whole", "_part"))

    # The class of the seeded order in which a source reaches its part.
    order = Window.partitionBy("_s").orderBy("_bin")
    cut = (bins.withColumnRenamed("source", "_s")
           .withColumn("_before", F.sum("_words").over(order) - F.col("_words"))
           .join(filled.select("source", "_part"), _same("source", "_s"))
           .where("_part > _before AND _part <= _before + _words")
           .select("_s", F.col("_bin").alias("cut_bin"), (F.col("_part") - F.col("_before")).alias("_rest")))
    cut = materialize(cut)

    # Only the documents of that class are put in order one by one.
    running = Window.partitionBy("_s").orderBy("_draw")
    last = (drawn.join(cut, _same("source", "_s") & (F.col("_bin") == F.col("cut_bin")))
            .groupBy("_s", "_rest", "_draw").agg(F.sum("size").alias("size"))
            .withColumn("_taken", F.sum("size").over(running)).where("_taken <= _rest")
            .groupBy("_s").agg(F.max("_draw").alias("cut_draw"), F.max("_taken").alias("_taken")))
    cut = materialize(cut.join(last.withColumnRenamed("_s", "_l"), _same("_s", "_l"), "left").select(
        "_s", "cut_bin", "cut_draw", (F.col("_rest") - F.coalesce("_taken", F.lit(0))).alias("_missing")))

    off = F.abs(F.col("size") - F.col("_missing"))
    filler = (drawn.join(cut, _same("source", "_s")).where(~_once_more() & (off < F.col("_missing")))
              .groupBy(F.col("_s").alias("_f")).agg(F.min_by("_draw", F.struct(off, "_draw")).alias("filler_draw")))
    return (filled.drop("_part").join(cut, _same("source", "_s"), "left")
            .join(filler, _same("source", "_f"), "left")
            .select("source", "source_size", "target", "whole", "cut_bin", "cut_draw", "filler_draw"))


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def _once_more() -> Column:
    return F.coalesce((F.col("_bin") < F.col("cut_bin")) | (
        (F.col("_bin") == F.col("cut_bin")) & (F.col("_draw") <= F.col("cut_draw"))), F.lit(False))


def repetitions(docs: DataFrame, planned: DataFrame, key: str = "doc_id", source: str = "source",
                seed: int = 1) -> DataFrame:
    """Every row of ``docs`` with ``_mix``: source_size, target and times (how often it is taken)."""
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col(source).cast("string").alias("_s"),
                       _draw(key, seed).alias("_draw"))
    once_more = _once_more() | F.coalesce(F.col("_draw") == F.col("filler_draw"), F.lit(False))
    mix = F.struct("source_size", "target", (F.col("whole") + once_more.cast("int")).alias("times"))
    return (rows.withColumn("_bin", _bin("_draw")).join(planned, _same("_s", "source"))
            .select("_row.*", mix.alias("_mix")))
