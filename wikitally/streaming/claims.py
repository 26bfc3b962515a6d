"""Admission of claims that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wikitally.plans.claims import admit_batch, supply_table


def incremental_claims(spark: SparkSession, source: str, schema: StructType, events: DataFrame, store: str,
                       checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True):
    """Judge the claim files under ``source``, which arrive in the order of ``seq``, and mint those admitted.

    ``events`` is what was settled before the first claim.  Decisions, mints and refusals lie below ``store``;
    they do not depend on how the claims are divided into batches.
    """
    supply = supply_table(spark, store, events)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: admit_batch(batch, batch_id, supply, store)))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
