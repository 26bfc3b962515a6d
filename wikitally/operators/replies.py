"""Model replies: validation, failures, shaping into verdicts, runs and gold comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikitally.functions import replies as rf
from wikitally.functions import verdicts as vf
from wikitally.functions.text import display_title
from wikitally.operators.verdicts import LATEST, latest_updates


def parsed_replies(replies: DataFrame, index: int = rf.CONFIDENCE_TOKEN) -> DataFrame:
    """Replies with the parsed verdict fields, ``valid``, ``confidence`` and ``reason``."""
    parsed = replies.withColumn("_v", rf.parse_verdict("content"))
    conf = rf.confidence("logprobs", index)
    return parsed.select(
        "*",
        F.col("_v.valid").alias("valid"),
        *[F.col(f"_v.{f}").alias(f) for f in rf.VERDICT_FIELDS],
        conf.alias("confidence"),
        rf.failure_reason("error", "content", F.col("_v.valid"), conf).alias("reason"),
    ).drop("_v")


def parse_verdicts(replies: DataFrame) -> DataFrame:
    """Per reply: whether its content is a valid verdict, and the four fields if so."""
    return parsed_replies(replies).select("request_id", "replied_at", "valid",
                                          *rf.VERDICT_FIELDS)


def reply_confidence(replies: DataFrame, index: int = rf.CONFIDENCE_TOKEN) -> DataFrame:
    return replies.select("request_id", "replied_at",
                          rf.confidence("logprobs", index).alias("confidence"))


def usable_replies(replies: DataFrame, index: int = rf.CONFIDENCE_TOKEN) -> DataFrame:
    """Replies with valid content and a confidence: the ones that can become verdicts."""
    return parsed_replies(replies, index).filter(F.col("reason").isNull())


def split_failures(replies: DataFrame, index: int = rf.CONFIDENCE_TOKEN) -> DataFrame:
    """Failed replies with their reason; the rest carry on."""
    return (parsed_replies(replies, index).filter(F.col("reason").isNotNull())
            .select("request_id", "replied_at", "reason"))


def shape_verdicts(usable: DataFrame) -> DataFrame:
    """Verdict rows keyed by display title; the penance only survives on revocable rows."""
    return usable.select(
        "request_id", "replied_at", display_title("page_title").alias("title"),
        F.col("is_toxic").alias("canceled"), "revocable",
        "rationale", vf.mask_penance("revocable", "penance").alias("penance"),
        "confidence", "dimension")


#: Of several pages with one title, the verdict of the smallest page id counts, and its latest reply.
FIRST_PAGE = ("page_rank", *LATEST)


def keyed_updates(replies: DataFrame) -> DataFrame:
    """Verdict fields of every usable reply, with what updates are ordered by."""
    return usable_replies(replies).select(
        display_title("page_title").alias("title"), (-F.col("page_id")).alias("page_rank"), *LATEST,
        F.col("is_toxic").alias("canceled"), "revocable", "confidence", "rationale",
        vf.mask_penance("revocable", "penance").alias("penance"), "dimension")


def verdict_updates(replies: DataFrame) -> DataFrame:
    """One update per title from the usable replies (latest reply wins)."""
    return latest_updates(keyed_updates(replies).drop("page_rank"), ["title"])


def run_results(replies: DataFrame) -> DataFrame:
    """One result per (run, model, rubric, page): the latest usable reply, penance unmasked."""
    usable = usable_replies(replies).select(
        "run_name", "model", "dimension", "page_id", "replied_at", "request_id", "content",
        F.col("is_toxic").alias("canceled"), "revocable", "confidence", "rationale", "penance")
    latest = latest_updates(usable, ["run_name", "model", "dimension", "page_id"])
    return latest.select("run_name", "model", "dimension", "page_id", "canceled", "revocable",
                         "confidence", "rationale", "penance")


def latest_statuses(replies: DataFrame) -> DataFrame:
    """Per (model, dimension, page): status and confidence of the latest usable reply, any run."""
    keys = ["model", "dimension", "page_id"]
    latest = latest_updates(usable_replies(replies).select(*keys, *LATEST, "is_toxic", "revocable", "penance", "confidence"), keys)
    status = (F.when(F.col("is_toxic"), F.lit(vf.CANCELED))
              .when(F.col("revocable") & F.col("penance").isNotNull(), F.lit(vf.UNDETERMINED))
              .otherwise(F.lit(vf.SAFE)))
    return latest.select(*keys, status.alias("status"), "confidence")


def model_statuses(replies: DataFrame, dimension: str) -> DataFrame:
    """Per (model, page): the status of the latest usable reply under ``dimension``, any run."""
    return latest_statuses(replies.where(F.col("dimension") == dimension)).select("model", "page_id", "status", "confidence")


def model_agreement(replies: DataFrame) -> DataFrame:
    """How far each two models agree under each rubric: share of equal statuses, and kappa.

    The models' verdicts on one subject are put side by side once; they are as many as there are models.
    Kappa is the agreement beyond what the models' own shares of each status would give by chance.
    """
    beside = latest_statuses(replies).groupBy("dimension", "page_id").agg(
        F.sort_array(F.collect_list(F.struct("model", "status"))).alias("all"))
    pairs = F.flatten(F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: b["model"] > a["model"]), lambda b: F.struct(
            a["model"].alias("model_a"), b["model"].alias("model_b"), a["status"].alias("a"), b["status"].alias("b")))))
    met = beside.select("dimension", F.explode(pairs).alias("p")).select("dimension", "p.*")

    def by_chance(status: str):
        return F.count_if(F.col("a") == status) * F.count_if(F.col("b") == status)

    chance = sum(map(by_chance, (vf.CANCELED, vf.UNDETERMINED, vf.SAFE)))
    counted = met.groupBy("dimension", "model_a", "model_b").agg(
        F.count("*").alias("shared"), F.count_if(F.col("a") == F.col("b")).alias("agreed"), chance.alias("_c"))
    n = F.col("shared")
    return counted.select(
        "dimension", "model_a", "model_b", "shared", "agreed", (F.col("agreed") / n).alias("agreement"),
        F.try_divide(n * F.col("agreed") - F.col("_c"), n * n - F.col("_c")).alias("kappa"))


def confidence_calibration(gold: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per model and tenth of confidence: how many verdicts were compared with hand labels and how many match."""
    band = F.least(F.floor(F.col("confidence") * 10), F.lit(9)).cast("int").alias("band")
    return (gold.select("page_id", "label").join(statuses, "page_id").groupBy("model", band)
            .agg(F.count("*").alias("compared"), F.count_if(F.col("status") == F.col("label")).alias("matched"),
                 F.avg("confidence").alias("mean_confidence"))
            .select("model", "band", "compared", "matched", (F.col("matched") / F.col("compared")).alias("accuracy"),
                    "mean_confidence"))


def outdated_verdicts(replies: DataFrame, dump_pages: DataFrame) -> DataFrame:
    """Verdicts of a model and rubric that are older than the last revision of the article they judge."""
    judged = usable_replies(replies).groupBy("model", "dimension", "page_id").agg(F.max("replied_at").alias("judged_at"))
    revised = dump_pages.select(F.col("id").alias("page_id"),
                                F.try_element_at("revision.timestamp", F.lit(-1)).alias("revised_at"))
    return (judged.join(revised, "page_id").where("revised_at > judged_at")
            .select("model", "dimension", "page_id", "judged_at", "revised_at"))


def _compared(gold: DataFrame, statuses: DataFrame) -> DataFrame:
    return gold.select("page_id", "label").join(statuses, "page_id", "inner")


def gold_confusion(gold: DataFrame, statuses: DataFrame) -> DataFrame:
    """How often each hand label meets each model status, per model."""
    return (_compared(gold, statuses).groupBy("model", "label", "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("pair_count")))


def gold_accuracy(gold: DataFrame, statuses: DataFrame) -> DataFrame:
    """Share of compared hand labels that equal the model's status, per model."""
    return (_compared(gold, statuses).groupBy("model")
            .agg(F.count(F.lit(1)).cast("bigint").alias("compared"),
                 F.count_if(F.col("status") == F.col("label")).cast("bigint").alias("matched"))
            .withColumn("accuracy", (F.col("matched") / F.col("compared")).cast("double")))


def pending_requests(targets: DataFrame, dimensions: DataFrame, replies: DataFrame,
                     model: str) -> DataFrame:
    """Requests (target page × rubric dimension) that no usable reply of ``model`` answers.

    Failed or repeated replies answer nothing.  The rubric side is the small list of
    dimensions and is broadcast; the anti-join against answered requests shuffles on
    the request key.
    """
    requests = targets.select("page_id").join(F.broadcast(dimensions.select("dimension")),
                                              how="cross")
    answered = (usable_replies(replies).filter(F.col("model") == model)
                .select("page_id", "dimension").distinct())
    return requests.join(answered, ["page_id", "dimension"], "left_anti")


def failure_summary(replies: DataFrame, keys: tuple[str, ...] = ("run_name", "model", "dimension")) -> DataFrame:
    """Per run, model and rubric: replies, usable ones and failures by reason."""
    parsed = parsed_replies(replies)
    reason = F.col("reason")
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("replies"),
        F.count_if(reason.isNull()).cast("bigint").alias("usable"),
        F.count_if(reason == "model_error").cast("bigint").alias("model_error"),
        F.count_if(reason == "invalid_reply").cast("bigint").alias("invalid_reply"),
        F.count_if(reason == "no_confidence").cast("bigint").alias("no_confidence"))


def labelling_progress(targets: DataFrame, replies: DataFrame) -> DataFrame:
    """Per (model, dimension) seen in the replies: targets, answered by a usable reply, pending.

    Targets are a bounded set (the ranked targets with a body) and are broadcast;
    the target count is one row paired with every (model, dimension).
    """
    ids = F.broadcast(targets.select("page_id").distinct())
    answered = (usable_replies(replies).select("model", "dimension", "page_id")
                .join(ids, "page_id", "left_semi").distinct()
                .groupBy("model", "dimension").agg(F.count(F.lit(1)).alias("_answered")))
    pairs = replies.select("model", "dimension").distinct()
    total = targets.select("page_id").distinct().agg(F.count(F.lit(1)).alias("targets"))
    return (pairs.join(F.broadcast(total), how="cross").join(answered, ["model", "dimension"], "left")
            .select("model", "dimension", F.col("targets").cast("bigint").alias("targets"),
                    F.coalesce("_answered", F.lit(0)).cast("bigint").alias("answered"))
            .withColumn("pending", F.col("targets") - F.col("answered")))
