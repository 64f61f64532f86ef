"""Readers for queue messages in the supported input layouts.

``parquet`` and ``json`` files have the columns of ``schemas.MESSAGES``. ``sqs`` files contain one
Amazon SQS event per line: the ``{"Records": [...]}`` document passed to a Lambda function.
SQS message attributes may also contain lists, which are preserved in dead letters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.schemas import REDELIVERED_MESSAGES
from sluiceway.session import configure
from sluiceway.sources.tables import read_parquet_balanced, stream_files

_SQS_EVENT_SCHEMA = """Records array<struct<
    messageId: string,
    body: string,
    attributes: struct<SenderId: string, SentTimestamp: string, ApproximateReceiveCount: string>,
    messageAttributes: map<string, struct<
        dataType: string, stringValue: string, binaryValue: binary,
        stringListValues: array<string>, binaryListValues: array<binary>>>>>"""

# Reader options for each layout. A malformed line fails the job, since skipping it would
# silently drop messages.
LAYOUTS = {
    "parquet": {"format": "parquet", "schema": REDELIVERED_MESSAGES},
    "json": {"format": "json", "schema": REDELIVERED_MESSAGES, "mode": "FAILFAST"},
    "sqs": {"format": "json", "schema": _SQS_EVENT_SCHEMA, "mode": "FAILFAST"},
}


def read_messages(spark: SparkSession, path: str, layout: str = "parquet") -> DataFrame:
    """Read the messages at ``path``, including the number of previous receives if available."""
    if layout == "parquet":
        return read_parquet_balanced(spark, path, REDELIVERED_MESSAGES)
    return _normalize_messages(
        configure(spark).read.load(path, **LAYOUTS[layout]), layout
    )


def stream_messages(
    spark: SparkSession,
    path: str,
    layout: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream messages from files as they arrive under ``path``."""
    return _normalize_messages(
        stream_files(spark, path, max_files=max_files, **LAYOUTS[layout]), layout
    )


def _normalize_messages(rows: DataFrame, layout: str) -> DataFrame:
    if layout != "sqs":
        return rows
    return rows.selectExpr("inline(Records)").selectExpr(
        "messageId AS message_id",
        "attributes.SenderId AS sender_id",
        "timestamp_millis(bigint(attributes.SentTimestamp)) AS sent_at",
        "body",
        """transform_values(messageAttributes, (name, one) -> if(one IS NULL, NULL, named_struct(
               'data_type', one.dataType,
               'string_value', one.stringValue,
               'binary_value', one.binaryValue,
               'string_list_values', one.stringListValues,
               'binary_list_values', one.binaryListValues))) AS attributes""",
        "int(attributes.ApproximateReceiveCount) - 1 AS receive_count",
    )
