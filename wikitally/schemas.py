"""Explicit schemas of the tables the jobs create or read from text."""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType,
)

AMOUNT = DecimalType(38, 0)

PAGEVIEW_LINE = StructType([
    StructField("project", StringType()),
    StructField("page_title", StringType()),
    StructField("page_id", LongType()),
    StructField("access_method", StringType()),
    StructField("view_count", LongType()),
    StructField("view_sequence", StringType()),
])

MONTHLY_PAGEVIEWS = StructType([
    StructField("ds", DateType()),
    StructField("page_id", LongType()),
    StructField("view_count", LongType()),
])

FILE_PAGEVIEWS = StructType([*MONTHLY_PAGEVIEWS.fields, StructField("file_name", StringType())])

PAGEVIEW_ROLLUP = StructType([
    StructField("page_id", LongType()),
    StructField("view_count", LongType()),
])

TARGET_ENTITIES = StructType([
    StructField("page_id", LongType()),
    StructField("view_count", LongType()),
    StructField("entity_type", IntegerType()),
])

DUMP_INDEX = StructType([
    StructField("stream_offset", LongType()),
    StructField("page_id", LongType()),
    StructField("title", StringType()),
])

WIKI_BODY = StructType([
    StructField("page_id", LongType()),
    StructField("page_title", StringType()),
    StructField("page_body", StringType()),
])

DUMP_PAGE_XML = StructType([
    StructField("id", LongType()),
    StructField("ns", IntegerType()),
    StructField("title", StringType()),
    StructField("revision", ArrayType(StructType([
        StructField("id", LongType()),
        StructField("text", StructType([
            StructField("_VALUE", StringType()),
            StructField("_bytes", LongType()),
        ])),
    ]))),
])

MESSAGE = StructType([StructField("role", StringType()), StructField("content", StringType())])

RUBRIC = StructType([
    StructField("dimension", StringType()),
    StructField("system", StringType()),
    StructField("task", StringType()),
])

VERDICT = StructType([
    StructField("id", StringType()),
    StructField("title", StringType()),
    StructField("canceled", BooleanType()),
    StructField("revocable", BooleanType()),
    StructField("confidence", DoubleType()),
    StructField("rationale", StringType()),
    StructField("penance", StringType()),
    StructField("dimension", StringType()),
])

REPLY = StructType([
    StructField("request_id", StringType()),
    StructField("run_name", StringType()),
    StructField("model", StringType()),
    StructField("dimension", StringType()),
    StructField("page_id", LongType()),
    StructField("page_title", StringType()),
    StructField("replied_at", StringType()),
    StructField("content", StringType()),
    StructField("logprobs", ArrayType(DoubleType())),
    StructField("error", StringType()),
])

CLAIM_ADMISSION = StructType([
    StructField("seq", LongType()),
    StructField("token_id", StringType()),
    StructField("admitted", BooleanType()),
    StructField("existing_supply", AMOUNT),
])
