"""Expressions over stored verdicts: status, display texts, ids and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col

# Verdict classes, named after the hand-label classes.
CANCELED, UNDETERMINED, SAFE = "canceled", "undetermined", "safe"

# Card headline shown for each class.
HEADLINES = {CANCELED: "Cancelled", UNDETERMINED: "Do Better...", SAFE: "Slay Queen!"}

PUBLIC_COLUMNS = ("id", "title", "confidence", "canceled", "rationale", "penance", "dimension")


def mask_penance(revocable: Column | str, penance: Column | str) -> Column:
    """The penance only when the verdict is revocable; null otherwise."""
    return F.when(_col(revocable), _col(penance))


def verdict_status(canceled: Column | str, penance: Column | str) -> Column:
    """canceled; else undetermined when a penance is present (even empty); else safe."""
    return (F.when(_col(canceled), F.lit(CANCELED))
            .when(_col(penance).isNotNull(), F.lit(UNDETERMINED))
            .otherwise(F.lit(SAFE)))


def headline(status: Column | str) -> Column:
    expr = F.lit(None).cast("string")
    for name, text in HEADLINES.items():
        expr = F.when(_col(status) == name, F.lit(text)).otherwise(expr)
    return expr


def default_if_blank(col: Column | str, default: str) -> Column:
    """``default`` for null or empty strings; strings of spaces are kept."""
    return F.coalesce(F.nullif(_col(col), F.lit("")), F.lit(default))


def hide_empty(col: Column | str) -> Column:
    return F.nullif(_col(col), F.lit(""))


def verdict_summary(title: Column | str, canceled: Column | str, confidence: Column | str,
                    rationale: Column | str, penance: Column | str) -> Column:
    """One paragraph: title, outcome, confidence to two decimals, rationale, penance if flagged.

    The confidence is rounded half away from zero before formatting, so 0.125 prints
    as 0.13 whatever the formatter's own rounding.
    """
    conf = F.format_number(F.round(_col(confidence), 2), 2)
    conf = F.regexp_replace(conf, ",", "")
    penance_line = F.when(_col(canceled) & _col(penance).isNotNull(),
                          F.concat(F.lit("\nPenance: "), _col(penance))).otherwise(F.lit(""))
    return F.concat(_col(title), F.lit(": "),
                    F.when(_col(canceled), F.lit("Canceled")).otherwise(F.lit("Not Canceled")),
                    F.lit(" (confidence: "), conf, F.lit(")\nRationale: "), _col(rationale),
                    penance_line, F.lit("\n\n"))


def verdict_id(*keys: Column | str) -> Column:
    """Stable surrogate id: lower-case hex MD5 of the natural key's exact UTF-8 bytes.

    Several key columns are joined with ``:``.  Task retries compute the same id.
    """
    cols = [_col(k) for k in keys]
    return F.md5(cols[0] if len(cols) == 1 else F.concat_ws(":", *cols))


def verdict_json(*cols: str) -> Column:
    """JSON object of the named columns with nulls written out, not omitted."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
