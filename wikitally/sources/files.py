"""Listing of source files without reading their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikitally.sources.storage import qualify


def list_source_files(spark: SparkSession, root: str, prefix: str = "",
                      glob: str | None = None) -> DataFrame:
    """``path, length`` of every file under ``root`` whose relative path starts with ``prefix``.

    The ``binaryFile`` source lists files on the executors' side of the file index;
    only ``path`` and ``length`` are selected, so file contents are never read.
    ``glob`` filters base names (e.g. ``*.bz2``).
    """
    base = f"{root.rstrip('/')}/{prefix}" if prefix.endswith("/") else f"{root.rstrip('/')}/"
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(base).select("path", "length")
    if prefix and not prefix.endswith("/"):
        listing = listing.filter(listing.path.startswith(f"{qualify(spark, root)}/{prefix}"))
    return listing
