"""A keyed table on plain Parquet of which a batch rewrites only the parts it touches.

Rows are dealt to a fixed number of buckets by a hash of their key.  A batch reads the buckets its updates
fall into, writes them anew below ``batches/<id>`` and then stores a small manifest that says, for every
bucket, which batch wrote it last.  The newest readable manifest is the table.  A batch always starts from
the manifest before its own, so running it again gives the same table, and a batch that stops before its
manifest is written has changed nothing.  Buckets that neither of the last two manifests needs are removed by
the run that wrote them; those of earlier runs stay.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikitally.sources import storage

#: Batch id of the rows the table starts with.
START = -1


class BucketTable:
    """The table at ``root``, split by ``keys``.

    The number of buckets is fixed when the table is created; choose it so that a bucket is small next to
    the whole table.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, keys: list[str], buckets: int = 64):
        self.spark, self.root, self.keys, self.buckets = spark, root.rstrip("/"), keys, buckets
        self._made: set[tuple[str, int]] = set()

    def exists(self) -> bool:
        return self._manifest() is not None

    def create(self, rows: DataFrame) -> None:
        """Store the rows the table starts with."""
        self._store(rows, START, {}, self.buckets)

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The table, or some of its buckets, as it was before a batch if one is given."""
        manifest = self._manifest(before)
        folders = [self._folder(bucket, batch) for bucket, batch in manifest["buckets"].items()
                   if only is None or int(bucket) in only]
        schema = StructType.fromJson(manifest["schema"])
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def matching(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """The rows in the buckets that ``keys`` fall into."""
        return self.read(self._touched(keys, self._manifest(before)["count"]), before)

    def merge(self, updates: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the buckets of ``updates`` by ``merge(their rows, updates)``.

        ``merge`` must leave every row in its bucket, that is, keep the keys of stored rows and updates.
        """
        before = self._manifest(batch_id)
        count = before["count"]
        stored = self.read(self._touched(updates, count), before=batch_id)
        self._store(merge(stored, updates), batch_id, before["buckets"], count)

    def _touched(self, rows: DataFrame, count: int) -> list[int]:
        return [row.bucket for row in rows.select(self._bucket(count).alias("bucket")).distinct().collect()]

    def _folder(self, bucket: str, batch_id: int) -> str:
        return f"{self.root}/batches/{batch_id}/bucket={bucket}"

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(count)).cast("int")

    def _store(self, rows: DataFrame, batch_id: int, others: dict[str, int], count: int) -> None:
        folder = f"{self.root}/batches/{batch_id}"
        (rows.withColumn("bucket", self._bucket(count)).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(folder))
        own = {name.split("=")[1]: batch_id for name in storage.list_children(self.spark, folder) if "=" in name}
        manifest = {"count": count, "schema": json.loads(rows.schema.json()), "buckets": {**others, **own}}
        storage.write_text_file(self.spark, f"{self.root}/manifests/{batch_id}.json", json.dumps(manifest))
        self._made |= set(own.items())
        for bucket, batch in self._made - set(own.items()) - set(others.items()):
            storage.remove_folder(self.spark, self._folder(bucket, batch))
            self._made.remove((bucket, batch))

    def _manifest(self, before: int | None = None) -> dict | None:
        """The newest manifest that was written completely."""
        names = storage.list_children(self.spark, f"{self.root}/manifests")
        ids = sorted((int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith(".")), reverse=True)
        for batch_id in ids:
            if before is None or batch_id < before:
                try:
                    return json.loads(storage.read_text_file(self.spark, f"{self.root}/manifests/{batch_id}.json"))
                except json.JSONDecodeError:
                    continue
        return None
