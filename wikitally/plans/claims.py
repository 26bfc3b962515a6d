"""Admission of claims against a ledger that grows with every batch.

Below ``store`` lie, each with one folder per batch: ``decisions`` on all claims, ``mints`` (the admitted claims
as ledger events, appended to the ledger) and ``refused`` (the others, with the supply that was found).  The
supply of every token is kept beside them in key buckets, so a batch reads and rewrites only the buckets of the
tokens it claims, never the whole ledger.  A repeated batch starts from the supplies before it and writes the
same folders again: no claim is minted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.operators import ledger as led
from wikitally.schemas import AMOUNT
from wikitally.sources import storage
from wikitally.sources.buckets import BucketTable


def supply_table(spark: SparkSession, store: str, events: DataFrame) -> BucketTable:
    """Supply per token below ``store``, taken from the settled ``events`` if there is none yet."""
    table = BucketTable(spark, f"{store.rstrip('/')}/supply", ["token_id"])
    if not table.exists():
        table.create(led.token_supply(led.ledger_entries(events)).select("token_id", "supply"))
    return table


def mint_events(decisions: DataFrame) -> DataFrame:
    """Admitted claims as ledger events; a claim's transaction hash follows from its number."""
    return decisions.where("admitted").select(
        "seq", F.col("submitted_at").alias("block_time"),
        F.concat(F.lit("0x"), F.sha2(F.concat(F.lit("claim:"), F.col("seq")), 256)).alias("tx_hash"),
        F.lit(0).alias("log_index"), F.lit("mint").alias("kind"), F.lit("claims").alias("operator"),
        F.lit(None).cast("string").alias("from_account"), F.col("recipient").alias("to_account"),
        F.array("token_id").alias("token_ids"), F.array(F.col("amount").cast(AMOUNT)).alias("amounts"))


def admit_batch(claims: DataFrame, batch_id: int, supply: BucketTable, store: str) -> None:
    """Judge one batch of claims by the ledger as the batches before it left it."""
    spark, store = claims.sparkSession, store.rstrip("/")
    tokens = led.keyed_claims(claims).select("token_id").distinct()
    path = f"{store}/decisions/batch={batch_id}"
    led.admit_claims(claims, supply.matching(tokens, before=batch_id)).write.mode("overwrite").parquet(path)
    decisions = spark.read.parquet(path)
    mint_events(decisions).write.mode("overwrite").parquet(f"{store}/mints/batch={batch_id}")
    (decisions.where("NOT admitted").select("seq", "recipient", "token_id", "amount", "existing_supply")
     .write.mode("overwrite").parquet(f"{store}/refused/batch={batch_id}"))
    minted = decisions.where("admitted").groupBy("token_id").agg(F.sum("amount").cast(AMOUNT).alias("supply"))
    supply.merge(minted, batch_id, lambda stored, new: stored.unionByName(new).groupBy("token_id").agg(
        F.sum("supply").cast(AMOUNT).alias("supply")))


def decisions(spark: SparkSession, store: str) -> DataFrame:
    """One row per judged claim, over all batches."""
    return spark.read.parquet(f"{store.rstrip('/')}/decisions").select("seq", "token_id", "admitted", "existing_supply")


def ledger_after_claims(spark: SparkSession, store: str, events: DataFrame) -> DataFrame:
    """The settled events and the mints of all batches."""
    path = f"{store.rstrip('/')}/mints"
    minted = spark.read.parquet(path).drop("batch") if storage.list_children(spark, path) else None
    return events if minted is None else events.unionByName(minted)
