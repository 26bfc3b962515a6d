"""Verdicts kept current while replies, or the articles to be judged, arrive as streams.

Both jobs keep the verdicts in a :class:`~wikitally.sources.buckets.BucketTable`, so a batch rewrites only the
buckets its titles fall into.  A stored verdict remembers the order of the update it comes from and gives way
only to a higher one.  Hence the table does not depend on the order or size of batches, and a replayed batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wikitally.operators import enrich
from wikitally.operators import replies as rep
from wikitally.operators import verdicts as ver
from wikitally.plans.labelling import call_pending, labelling_requests
from wikitally.sources.buckets import BucketTable

_KINDS = {"page_rank": "bigint", "replied_at": "timestamp_ntz", "request_id": "string", "content": "string"}


def verdict_table(spark: SparkSession, store: str, base: DataFrame, keys: tuple[str, ...] = ("title",),
                  order: tuple[str, ...] = ver.LATEST) -> BucketTable:
    """The verdict table below ``store``, created from ``base`` if there is none yet."""
    table = BucketTable(spark, f"{store.rstrip('/')}/verdicts", list(keys))
    if not table.exists():
        table.create(base.select(*ver.VERDICT_COLUMNS, *[F.lit(None).cast(_KINDS[c]).alias(c) for c in order]))
    return table


def merge_replies(replies: DataFrame, batch_id: int, table: BucketTable, store: str,
                  order: tuple[str, ...] = ver.LATEST) -> None:
    """Merge one batch of replies into the verdicts and report those that failed."""
    (rep.split_failures(replies).withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{store.rstrip('/')}/failures/batch={batch_id}"))
    updates = ver.latest_updates(rep.keyed_updates(replies), table.keys, order)
    table.merge(updates, batch_id, lambda stored, new: ver.merge_updates(stored, new, table.keys, order))


def _run(stream: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None], available_now: bool):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _files(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def incremental_labelling(spark: SparkSession, replies_source: str, reply_schema: StructType,
                          base: DataFrame, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Stream the reply files under ``replies_source`` into the verdict table under ``store``."""
    table = verdict_table(spark, store, base)
    return _run(_files(spark, replies_source, reply_schema, max_files_per_trigger), checkpoint,
                lambda batch, batch_id: merge_replies(batch, batch_id, table, store), available_now)


@dataclass(frozen=True)
class Labeller:
    """How arriving articles are put to a model.

    ``targets`` are the ranked pages, ``pages`` the wiki's page table, ``news`` the articles about pages and
    ``rubrics`` the prompts (dimension, system, task).  ``client_factory`` makes the model's client in each
    task; ``options`` go to :func:`~wikitally.plans.labelling.call_pending`.
    """

    targets: DataFrame
    pages: DataFrame
    news: DataFrame
    rubrics: DataFrame
    client_factory: Callable[[], object]
    model: str
    run_name: str = "stream"
    seed: str = "0"
    options: dict = field(default_factory=dict)

    def requests(self, articles: DataFrame) -> DataFrame:
        """The requests for those of the arrived dump pages that are targets with a text."""
        found = enrich.inference_targets(self.targets, self.pages, articles)
        contexts = enrich.attach_news(enrich.build_contexts(found), self.news)
        return labelling_requests(contexts, self.rubrics, self.model, self.run_name, self.seed)


def label_batch(articles: DataFrame, batch_id: int, labeller: Labeller, table: BucketTable, store: str) -> None:
    """Judge one batch of arrived dump pages.

    The requests of the batch are stored before the first call, replies in parts as they come.  A repeated
    batch therefore finds its requests, sends only those that got no reply, and merges the replies to all.
    """
    spark, path = articles.sparkSession, f"{store.rstrip('/')}/requests/batch={batch_id}"
    labeller.requests(articles).write.mode("overwrite").parquet(path)
    requests = spark.read.parquet(path)
    replies = call_pending(spark, requests, labeller.client_factory, labeller.model, store, retry_invalid=False,
                           **labeller.options)
    if replies is not None:
        own = replies.join(requests.select("request_id"), "request_id", "left_semi")
        merge_replies(own, batch_id, table, store, rep.FIRST_PAGE)


def label_new_targets(spark: SparkSession, source: str, schema: StructType, labeller: Labeller, base: DataFrame,
                      store: str, checkpoint: str, keys: tuple[str, ...] = ("title",),
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Judge target pages as their dump pages arrive under ``source`` and keep the verdicts current.

    The verdicts are those that :func:`~wikitally.plans.labelling.label_entities` gives for all pages at once.
    """
    table = verdict_table(spark, store, base, keys, rep.FIRST_PAGE)
    return _run(_files(spark, source, schema, max_files_per_trigger), checkpoint,
                lambda batch, batch_id: label_batch(batch, batch_id, labeller, table, store), available_now)


def current_verdicts(spark: SparkSession, store: str, base: DataFrame) -> DataFrame:
    """The verdict table below ``store``, or ``base`` before any batch."""
    table = BucketTable(spark, f"{store.rstrip('/')}/verdicts", [])
    return table.read().select(*ver.VERDICT_COLUMNS) if table.exists() else base


def batch_failures(spark: SparkSession, store: str) -> DataFrame:
    """Failed replies with their reason and the batch they came in."""
    return spark.read.parquet(f"{store.rstrip('/')}/failures")
