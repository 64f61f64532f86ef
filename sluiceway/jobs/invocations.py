"""Process SQS handler invocations and write partial batch responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr

from sluiceway.jobs.triage import Counters, TriageInputs, TriageOutputs, run_triage
from sluiceway.operators.audit import AUDIT_RECORDS
from sluiceway.operators.keyed import lookup
from sluiceway.sources.batches import read_batch, write_batch
from sluiceway.sources.messages import LAYOUTS

RESPONSE_SCHEMA = (
    "invocation string, batchItemFailures array<struct<itemIdentifier: string>>"
)


def process_invocations(
    spark: SparkSession,
    inputs: TriageInputs,
    outputs: TriageOutputs,
    responses_path: str,
    batch_id: str,
) -> Counters:
    """Triage each ``{"Records": [...]}`` document at ``inputs.messages`` and write its response.

    A response lists the messages that the queue must redeliver. Its ``invocation`` is the
    SHA-256 of the JSON array of the document's message ids.
    """
    counters = run_triage(spark, replace(inputs, layout="sqs"), outputs, batch_id)
    invocations = spark.read.load(inputs.messages, **LAYOUTS["sqs"]).selectExpr(
        "sha2(to_json(Records.messageId), 256) AS invocation",
        "Records.messageId AS message_ids",
    )
    failed_messages = read_batch(
        spark, outputs.audit, batch_id, AUDIT_RECORDS, "json"
    ).where("redeliver")
    item_failures = (
        invocations.selectExpr("invocation", "explode(message_ids) AS message_id")
        .join(failed_messages, "message_id", "left_semi")
        .groupBy("invocation")
        .agg(
            expr(
                "sort_array(collect_set(struct(message_id AS itemIdentifier))) AS items"
            )
        )
    )
    responses = lookup(invocations, item_failures, ["invocation"]).selectExpr(
        "invocation", "coalesce(items, array()) AS batchItemFailures"
    )
    write_batch(responses, responses_path, batch_id, "json")
    return counters
