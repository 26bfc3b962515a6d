"""Landing decisions for source files: object keys, and load, replace, skip or ignore."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.functions import names

PAGEVIEW, DUMP = "pageview", "dump"


def landing_keys(files: DataFrame) -> DataFrame:
    """``file_name, kind, key`` for files given as ``file_name`` and ``kind``."""
    key = (F.when(F.col("kind") == PAGEVIEW, names.pageview_key("file_name"))
           .otherwise(names.dump_key("file_name")))
    return files.select("file_name", "kind", key.alias("key"))


def classify_listing(listing: DataFrame, root: str, pageview_folder: str = "pageview") -> DataFrame:
    """Files of a listing (``path``) as ``file_name, kind``.

    ``root`` is the listed folder as the file system writes it (see
    ``storage.qualify``).  Files directly in ``<root>/<pageview_folder>/`` are
    pageview files, files directly in ``root`` are dumps; anything deeper is left out.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.when(F.col("path").startswith(prefix),
                 F.substring(F.col("path"), len(prefix) + 1, 1 << 30))
    depth = F.size(F.split(rel, "/"))
    in_folder = rel.startswith(pageview_folder + "/") & (depth == 2)
    kind = F.when(in_folder, F.lit(PAGEVIEW)).when(depth == 1, F.lit(DUMP))
    return (listing.select(names.basename("path").alias("file_name"), kind.alias("kind"))
            .filter(F.col("kind").isNotNull()))


def plan_landing(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Manifest ``file_name, key, action`` for local files against landed keys.

    Pageview files load once (``skip`` when landed).  Dumps share a key across dump
    dates: the greatest date wins and is ``replace`` when the key is landed, else
    ``load``; the others are ``superseded``.  A dump name with fewer than three
    dash-separated parts has no key and is ``ignore``.
    """
    keyed = landing_keys(files).withColumn(
        "_stamp", F.when(F.col("kind") == DUMP, names.dump_stamp("file_name")))
    newest = (keyed.filter((F.col("kind") == DUMP) & F.col("key").isNotNull())
              .groupBy("key").agg(F.max("_stamp").alias("_newest")))
    landed_keys = landed.select("key").distinct().withColumn("_landed", F.lit(True))
    plan = keyed.join(newest, "key", "left").join(landed_keys, "key", "left")
    is_landed = F.col("_landed").isNotNull()
    action = (F.when(F.col("key").isNull(), F.lit("ignore"))
              .when(F.col("kind") == PAGEVIEW,
                    F.when(is_landed, F.lit("skip")).otherwise(F.lit("load")))
              .when(F.col("_stamp") < F.col("_newest"), F.lit("superseded"))
              .when(is_landed, F.lit("replace"))
              .otherwise(F.lit("load")))
    return plan.select("file_name", "key", action.alias("action"))


def new_files(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Pageview files whose key is not landed yet, each name once."""
    keyed = files.select("file_name", names.pageview_key("file_name").alias("key")).distinct()
    return keyed.join(landed.select("key").distinct(), "key", "left_anti").select("file_name", "key")
