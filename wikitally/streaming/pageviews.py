"""Incremental pageview loading on Structured Streaming.

Newly landed pageview files are read as a file stream.  Each micro-batch is
summed per (month, file, page) and stored with dynamic partition overwrite on
``ds`` and ``file_name``; a replayed batch rewrites the same partitions, so a
file is never counted twice.  The months the batch touched are then re-summed
over all their files (so daily files add up to their month and a late month is
just another partition).  The rollup moves forward by the change those months
bring, and the target entities are re-ranked.  The stream's checkpoint records
which files were processed, so a restart only reads new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally import schemas
from wikitally.operators import popularity as pop
from wikitally.sources import sinks, storage
from wikitally.sources.pageviews import _parse


def _tables(root: str) -> dict[str, str]:
    root = root.rstrip("/")
    return {"file_totals": f"{root}/file_totals", "monthly": f"{root}/pageviews_raw",
            "months_new": f"{root}/batches/months", "delta": f"{root}/batches/delta",
            "rollup": f"{root}/pageview_rollup", "targets": f"{root}/target_entities",
            "malformed": f"{root}/malformed_lines"}


def _complete(spark: SparkSession, path: str) -> bool:
    return storage.exists(spark, f"{path}/_SUCCESS")


def refresh_batch(batch: DataFrame, batch_id: int, root: str, members: DataFrame | None,
                  top_n: int = pop.DEFAULT_TOP_N) -> None:
    """Fold one micro-batch of parsed lines into the tables under ``root``.

    Every step is keyed by the batch id, so a replayed batch gives the same tables:

    1. per-file totals replace their ``(ds, file_name)`` partitions;
    2. the touched months are re-summed over all their files into ``batches/months``;
    3. the change per page (new month totals minus the stored ones) is saved once per
       batch in ``batches/delta``, before the months are replaced, and reused on replay;
    4. the touched ``ds`` partitions of the monthly table are replaced;
    5. rollup snapshot ``batch_id`` is the previous snapshot plus the change, so a batch
       reads the rollup and its own months, never the whole monthly history;
    6. the target entities are re-ranked from that rollup.
    """
    spark = batch.sparkSession
    t = _tables(root)
    batch = batch.persist()  # read three times below
    lines = batch.filter(~F.col("malformed"))
    per_file = (pop.drop_missing(lines).groupBy("ds", "file_name", "page_id")
                .agg(F.sum("view_count").cast("bigint").alias("view_count")))
    sinks.ensure_table(spark, t["file_totals"], schemas.FILE_PAGEVIEWS, partition_by=["ds", "file_name"])
    sinks.replace_partitions(per_file.select("page_id", "view_count", "ds", "file_name"),
                             t["file_totals"], ["ds", "file_name"])
    (batch.groupBy("file_name").agg(F.count_if("malformed").alias("malformed"))
     .withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{t['malformed']}/batch={batch_id}"))

    # The batch's few months as values, so that only their partitions are read.
    days = [r.ds for r in batch.select("ds").distinct().collect()]
    batch.unpersist()
    touched = F.col("ds").isin([d for d in days if d is not None])
    if None in days:
        touched = touched | F.col("ds").isNull()
    months_path = f"{t['months_new']}/batch={batch_id}"
    (spark.read.schema(schemas.FILE_PAGEVIEWS).parquet(t["file_totals"]).filter(touched)
     .groupBy("ds", "page_id").agg(F.sum("view_count").cast("bigint").alias("view_count"))
     .write.mode("overwrite").parquet(months_path))
    months = spark.read.parquet(months_path)

    sinks.ensure_table(spark, t["monthly"], schemas.MONTHLY_PAGEVIEWS, partition_by=["ds"])
    delta_path = f"{t['delta']}/batch={batch_id}"
    if not _complete(spark, delta_path):
        stored = (spark.read.schema(schemas.MONTHLY_PAGEVIEWS).parquet(t["monthly"])
                  .filter(touched)
                  .select("ds", "page_id", F.col("view_count").alias("_old")))
        change = (months.join(stored, ["ds", "page_id"], "full_outer")
                  .groupBy("page_id")
                  .agg(F.sum(F.coalesce("view_count", F.lit(0)) - F.coalesce("_old", F.lit(0)))
                       .cast("bigint").alias("delta")))
        change.write.mode("overwrite").parquet(delta_path)
    sinks.replace_partitions(months.select("page_id", "view_count", "ds"), t["monthly"], ["ds"],
                             cluster_by=["page_id"])

    previous = sinks.current_snapshot(spark, t["rollup"], before=batch_id)
    delta = spark.read.parquet(delta_path)
    if previous is None:
        rollup = delta.select("page_id", F.col("delta").alias("view_count"))
    else:
        rollup = (sinks.read_snapshot(spark, t["rollup"], previous)
                  .join(delta, "page_id", "full_outer")
                  .select("page_id", (F.coalesce("view_count", F.lit(0)) + F.coalesce("delta", F.lit(0)))
                          .cast("bigint").alias("view_count")))
    sinks.write_snapshot(rollup, t["rollup"], batch_id)
    if members is not None:
        current = sinks.read_snapshot(spark, t["rollup"], batch_id)
        sinks.replace_table(pop.top_targets(pop.attach_popularity(members, current), top_n),
                            t["targets"])


def incremental_pageviews(spark: SparkSession, source: str, root: str, checkpoint: str,
                          members: DataFrame | None = None, top_n: int = pop.DEFAULT_TOP_N,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Start the stream over ``source`` and keep the tables under ``root`` current.

    ``members`` (``page_id`` of the category's members) enables the target refresh.
    With ``available_now`` the query processes what has landed and stops; otherwise
    it keeps running and the caller owns the returned query.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    parsed = _parse(reader.load(source))
    writer = (parsed.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: refresh_batch(df, batch_id, root, members, top_n)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def monthly_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.MONTHLY_PAGEVIEWS).parquet(_tables(root)["monthly"]).select(
        F.col("ds").cast("date").alias("ds"), "page_id", "view_count")


def rollup_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete rollup snapshot."""
    return sinks.read_snapshot(spark, _tables(root)["rollup"], schema=schemas.PAGEVIEW_ROLLUP)


def targets_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(_tables(root)["targets"])
