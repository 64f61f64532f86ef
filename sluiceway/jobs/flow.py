"""End-to-end pipeline from the queue to a silver table registered in the catalog."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sluiceway.jobs.triage import Counters, TriageInputs, TriageOutputs, run_triage
from sluiceway.operators.triage import RedeliveryPolicy
from sluiceway.streaming.lake import take_in_new_files


def run_pipeline(
    spark: SparkSession,
    inputs: TriageInputs,
    outputs: TriageOutputs,
    table_name: str,
    batch_id: str,
    redelivery_policy: RedeliveryPolicy = RedeliveryPolicy(),
) -> Counters:
    """Triage a batch to completion, land its new events in ``outputs.lake``, and update silver.

    Each stage reads only the previous stage's output and skips what it has already written,
    so the same ``batch_id`` can be rerun after an interruption at any point.
    """
    if not outputs.lake:
        raise ValueError("the flow needs outputs that name a lake")
    counters = run_triage(
        spark, inputs, outputs, batch_id, until_settled=True, queue=redelivery_policy
    )
    take_in_new_files(
        spark, f"{outputs.lake}/raw", f"{outputs.lake}/silver", table_name
    )
    return counters
