"""Connected components of a link table, by turns of large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.llm.common import in_few_parts
from wikitally.sources.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id of the (a, b) links but the roots; root is the smallest id that it reaches.

    Each turn ties every id to the smallest of its neighbours, so long chains shrink quickly and no
    group of neighbours is ever gathered.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("u <> v").distinct())
    size = edges.count()
    edges, seen = in_few_parts(edges, size), None
    while True:
        both = _both_ways(edges)
        least = both.groupBy(F.col("u").alias("w")).agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = in_few_parts(both.join(least, F.col("u") == F.col("w")).where("v > u")
                             .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v"), size).distinct()
        least = large.groupBy(F.col("u").alias("w")).agg(F.min("v").alias("m"))
        small = large.join(least, F.col("u") == F.col("w")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*")
        edges = materialize(in_few_parts(in_few_parts(small.where("u <> v"), size).distinct(), size))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("root"))
        seen = state


def _both_ways(edges: DataFrame) -> DataFrame:
    ways = F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))
    return edges.select(F.explode(ways).alias("e")).select("e.*")
