"""Schema-constrained model calls, one per request row, batched by Arrow.

The model client comes from the caller: ``client_factory()`` runs once per
partition on the executor and returns an object with a
``chat(model, messages, response_schema, max_tokens, timeout)`` method that
returns ``(content, logprobs)``.  The number of partitions bounds the number of
concurrent calls.  A call that raises is recorded with its error and the rest
continue.  Because tasks can be retried, callers store the replies before
using them and send only requests that have no stored reply.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType, TimestampNTZType

from wikitally.functions.keys import request_key, seeded_order

# JSON schema the model's reply must follow.
VERDICT_SCHEMA = {
    "type": "object",
    "properties": {
        "is_toxic": {"type": "boolean"},
        "revocable": {"type": "boolean"},
        "rationale": {"type": "string"},
        "penance": {"type": ["string", "null"]},
    },
    "required": ["is_toxic", "revocable", "rationale", "penance"],
}

REPLY_FIELDS = [
    StructField("replied_at", TimestampNTZType()),
    StructField("content", StringType()),
    StructField("logprobs", ArrayType(DoubleType())),
    StructField("error", StringType()),
]


def _plain_messages(messages) -> list[dict]:
    out = []
    for m in messages if messages is not None else []:
        if isinstance(m, dict):
            out.append({"role": m["role"], "content": m["content"]})
        else:
            out.append({"role": m[0], "content": m[1]})
    return out


def infer(requests: DataFrame, client_factory: Callable[[], object], model: str,
          max_tokens: int = 2048, timeout: float = 600, pause: float = 0.0,
          response_schema: dict | None = None) -> DataFrame:
    """Append ``replied_at, content, logprobs, error`` to each request row (``messages``)."""
    schema = StructType(requests.schema.fields + REPLY_FIELDS)
    response_schema = response_schema or VERDICT_SCHEMA
    schema_text = json.dumps(response_schema)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            replied, contents, logprobs, errors = [], [], [], []
            for messages in pdf["messages"]:
                try:
                    content, probs = client.chat(model=model, messages=_plain_messages(messages),
                                                 response_schema=json.loads(schema_text),
                                                 max_tokens=max_tokens, timeout=timeout)
                    contents.append(content)
                    logprobs.append(None if probs is None else [float(p) for p in probs])
                    errors.append(None)
                except Exception as exc:  # the failure is recorded; the batch goes on
                    contents.append(None)
                    logprobs.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
                replied.append(datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))
                if pause:
                    time.sleep(pause)
            yield pdf.assign(replied_at=replied, content=contents, logprobs=logprobs, error=errors)

    return requests.mapInPandas(call_all, schema)


def request_rows(prompts: DataFrame, model: str, run_name: str, seed: str) -> DataFrame:
    """Prompt rows (``page_id, page_title, dimension, messages``) keyed as labelling requests.

    ``place`` is a pseudo-random key, reproducible from ``seed``, in whose order the requests are sent;
    the requests of one page stay together.
    """
    return prompts.select(
        request_key(F.lit(model), "dimension", "page_id", "messages").alias("request_id"),
        F.lit(run_name).alias("run_name"), F.lit(model).alias("model"),
        "dimension", "page_id", "page_title", "messages", seeded_order(seed, "page_id").alias("place"))
