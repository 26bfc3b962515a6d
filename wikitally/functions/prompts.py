"""Chat messages built from a rubric and a rendered context."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wikitally.functions import _col


def build_messages(system: Column | str, task: Column | str, context: Column | str) -> Column:
    """Two messages: the rubric's system text, then its task directly followed by the context."""
    return F.array(
        F.struct(F.lit("system").alias("role"), _col(system).alias("content")),
        F.struct(F.lit("user").alias("role"), F.concat(_col(task), _col(context)).alias("content")),
    )
