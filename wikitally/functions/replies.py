"""Validation of model replies and the confidence carried by their log-probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col

# Index of the generated token that carries the verdict's boolean (0-based).
CONFIDENCE_TOKEN = 6

VERDICT_FIELDS = ("is_toxic", "revocable", "rationale", "penance")


def _json_type(doc: Column, key: str) -> Column:
    """Variant type name of ``key``: BOOLEAN, STRING, VOID for JSON null, null when absent."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{key}", "variant"))


def parse_verdict(content: Column | str) -> Column:
    """Struct ``valid, is_toxic, revocable, rationale, penance`` from a reply's content.

    Valid content is one JSON object (white space around it allowed) with boolean
    ``is_toxic`` and ``revocable``, string ``rationale`` and string-or-null ``penance``;
    extra keys are ignored.  Missing keys, wrong types (``5``, ``"true"``), truncated or
    fenced text and text after the object are invalid, and then every field is null.
    """
    # The parser stops at the end of a value.  In a list with a closing mark, anything
    # that follows the object keeps the mark from being the second element.
    mark = F.md5(_col(content).cast("binary"))
    listed = F.try_parse_json(F.concat(F.lit("["), _col(content), F.lit(',"'), mark, F.lit('"]')))
    closed = F.coalesce(F.try_variant_get(listed, "$[1]", "string") == mark, F.lit(False))
    doc = F.when(closed, F.variant_get(listed, "$[0]", "variant"))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT<"), F.lit(False))
    valid = (is_object
             & F.coalesce(_json_type(doc, "is_toxic") == "BOOLEAN", F.lit(False))
             & F.coalesce(_json_type(doc, "revocable") == "BOOLEAN", F.lit(False))
             & F.coalesce(_json_type(doc, "rationale") == "STRING", F.lit(False))
             & F.coalesce(_json_type(doc, "penance").isin("STRING", "VOID"), F.lit(False)))
    return F.struct(
        valid.alias("valid"),
        F.when(valid, F.variant_get(doc, "$.is_toxic", "boolean")).alias("is_toxic"),
        F.when(valid, F.variant_get(doc, "$.revocable", "boolean")).alias("revocable"),
        F.when(valid, F.variant_get(doc, "$.rationale", "string")).alias("rationale"),
        F.when(valid, F.variant_get(doc, "$.penance", "string")).alias("penance"),
    )


def confidence(logprobs: Column | str, index: int = CONFIDENCE_TOKEN) -> Column:
    """e to the log-probability at ``index``; null when the list is null or too short."""
    return F.exp(F.get(_col(logprobs), index))


def failure_reason(error: Column | str, content: Column | str, valid: Column,
                   conf: Column) -> Column:
    """Why a reply cannot be used, by precedence; null for a usable reply."""
    return (F.when(_col(error).isNotNull() | _col(content).isNull(), F.lit("model_error"))
            .when(~valid, F.lit("invalid_reply"))
            .when(conf.isNull(), F.lit("no_confidence")))
