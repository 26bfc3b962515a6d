"""End-to-end labelling: prompt each target under each rubric, call the model, store the
replies, validate and shape them, and upsert the verdicts."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wikitally.operators import enrich
from wikitally.operators import inference as inf
from wikitally.operators import replies as rep
from wikitally.operators import verdicts as ver
from wikitally.sources import sinks, storage


def labelling_requests(contexts: DataFrame, rubrics: DataFrame, model: str, run_name: str,
                       seed: str) -> DataFrame:
    """Every (context, rubric) request with its id and its place in a seeded random order."""
    prompts = enrich.apply_rubrics(enrich.render_contexts(contexts), rubrics)
    titled = prompts.join(contexts.select("page_id", "page_title"), "page_id")
    return inf.request_rows(titled, model, run_name, seed)


def stored_replies(spark: SparkSession, store: str) -> DataFrame | None:
    """All replies of the parts that were written completely; None if there are none."""
    folder = f"{store.rstrip('/')}/replies"
    parts = [f"{folder}/{name}" for name in storage.list_children(spark, folder)]
    done = [part for part in parts if storage.exists(spark, f"{part}/_SUCCESS")]
    return spark.read.parquet(*done) if done else None


def call_pending(spark: SparkSession, requests: DataFrame, client_factory: Callable[[], object],
                 model: str, store: str, partitions: int | None = None, parts: int = 8,
                 retry_invalid: bool = True, **call_options) -> DataFrame | None:
    """Call the model for requests that no stored reply answers and append the replies.

    Calls that failed without a reply are always sent again; ``retry_invalid`` says whether those are too
    whose reply was not a verdict.  Replies are written before anything reads them, so every later step works
    from the stored table and a retried task cannot change a verdict.  They are written in ``parts``, in the
    seeded order, so a failed run only loses the replies of the part it was in.
    """
    stored = stored_replies(spark, store)
    pending = requests
    if stored is not None:
        answered = rep.usable_replies(stored) if retry_invalid else stored.where("content IS NOT NULL")
        pending = requests.join(answered.select("request_id").distinct(), "request_id", "left_anti")
    pending = storage.materialize(pending)
    if pending.isEmpty():
        return stored
    run = uuid.uuid4().hex[:12]
    share = F.conv(F.substr("place", F.lit(1), F.lit(4)), 16, 10).cast("int") * parts / 65536
    for part in range(parts):
        rows = pending.filter(F.floor(share) == part)
        dealt = rows.repartitionByRange(partitions, "place") if partitions else rows.repartitionByRange("place")
        replies = inf.infer(dealt.sortWithinPartitions("place", "dimension").drop("place"), client_factory, model, **call_options)
        replies.drop("messages").write.parquet(f"{store.rstrip('/')}/replies/{run}-{part:03d}")
    return stored_replies(spark, store)


def label_entities(spark: SparkSession, contexts: DataFrame, rubrics: DataFrame,
                   verdicts: DataFrame, client_factory: Callable[[], object], model: str,
                   store: str | None = None, run_name: str = "run", seed: str = "0",
                   partitions: int | None = None, keys: tuple[str, ...] = ("title",), **call_options) -> DataFrame:
    """Label every context under every rubric and upsert the verdicts.

    By default a title has one verdict, whatever the rubric; with keys title and dimension it has one per
    rubric.  Where pages share a title, the one with the smallest id counts.  Returns the new verdict
    snapshot; failed replies are kept under ``store/failures``.
    """
    store = store or storage.work_area(spark, "labelling")
    requests = storage.materialize(labelling_requests(contexts, rubrics, model, run_name, seed))
    replies = call_pending(spark, requests, client_factory, model, store, partitions, **call_options)
    current = sinks.read_snapshot(spark, f"{store}/verdicts")
    base = verdicts if current is None else current
    if replies is None:
        return base
    replies = replies.join(requests.select("request_id"), "request_id", "left_semi")
    rep.split_failures(replies).write.mode("overwrite").parquet(f"{store}/failures")
    updates = ver.latest_updates(rep.keyed_updates(replies), list(keys), rep.FIRST_PAGE)
    snapshot = sinks.write_snapshot(ver.upsert_verdicts(base, updates, list(keys)), f"{store}/verdicts")
    return sinks.read_snapshot(spark, f"{store}/verdicts", snapshot)
