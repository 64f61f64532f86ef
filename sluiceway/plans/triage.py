"""Plans that run queue triage and report on its outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs import triage as job
from sluiceway.jobs.flow import run_pipeline
from sluiceway.operators.audit import get_final_outcomes
from sluiceway.operators.validation import ROUTING_FIELDS, with_envelope
from sluiceway.plans.inputs import WHOLE_TABLE, DataFolder
from sluiceway.reports import traffic
from sluiceway.schemas import DAY_COLUMNS
from sluiceway.sources.batches import read_batch
from sluiceway.sources.workspace import Workspace


def envelope_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each message into a command with routing fields, composite id and payload."""
    return traffic.build_commands(DataFolder(spark, data_dir).table("queue_messages"))


def triage_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run triage on each message's first receive and return the decision and reason."""
    return _run_triage_audit(spark, data_dir, until_settled=False).selectExpr(
        "message_id",
        *ROUTING_FIELDS,
        "coalesce(processing_decision, 'RETRY') AS decision",
        "reason",
        "redeliver",
    )


def redeliver_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run triage with redelivery and return each message's final outcome and when it occurred."""
    return get_final_outcomes(_run_triage_audit(spark, data_dir, until_settled=True))


def audit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write audit records for each message's first receive as JSON Lines and return them."""
    data = DataFolder(spark, data_dir)
    path = Workspace(spark, "audit").path("audit")
    stored_events = data.table("stored_events")
    job.dry_run(
        data.first_receives(), data.registry(), stored_events, path, WHOLE_TABLE
    )
    return job.read_audit(spark, path).selectExpr(
        "message_id",
        *ROUTING_FIELDS,
        "processing_decision",
        "status",
        "error",
        "is_idempotency_error",
        "is_retryable",
        "sent_to_dlq",
        "error_sending_to_dlq IS NOT NULL AS dlq_send_failed",
        "duration_ms",
    )


def retry_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that need redelivery after their first receive, with the cause."""
    path = Workspace(spark, "retries").path("retries")
    job.write_retries(DataFolder(spark, data_dir).first_receives(), path, WHOLE_TABLE)
    return with_envelope(read_batch(spark, path, WHOLE_TABLE, job.RETRY_SCHEMA)).select(
        "message_id", "cause", "client_id", "event_id", "body", "visible_at"
    )


def outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first receives by outcome, per client and event type and for the whole service."""
    return traffic.count_outcomes(DataFolder(spark, data_dir).first_receives())


def store_error_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store error code's retryability and affected message and client counts."""
    data = DataFolder(spark, data_dir)
    return traffic.summarize_store_errors(
        data.table("call_faults"), data.table("queue_messages")
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sent, settled and in-flight message counts and dead-letter queue depth per minute."""
    data = DataFolder(spark, data_dir)
    return traffic.compute_backlog(data.settled(), data.table("dead_letter_messages"))


def sender_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected traffic and rejection reasons per publishing service and day."""
    data = DataFolder(spark, data_dir)
    return traffic.summarize_sender_quality(data.deliveries(), data.registry())


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each sender's resend delays and how often the resent payload differs."""
    return traffic.summarize_resend_delays(
        DataFolder(spark, data_dir).table("queue_messages")
    )


def queue_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline into an empty lake and return the silver table from the catalog."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "flow")
    data.restore_store(workspace)
    outputs = job.TriageOutputs.under(workspace.root, lake=workspace.path("lake"))
    run_pipeline(spark, data.triage_inputs(), outputs, workspace.name, WHOLE_TABLE)
    return spark.table(workspace.name).select(
        "id", *ROUTING_FIELDS, "payload", "event_timestamp", *DAY_COLUMNS
    )


def _run_triage_audit(
    spark: SparkSession, data_dir: str, until_settled: bool
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "triage")
    data.restore_store(workspace)
    outputs = job.TriageOutputs.under(workspace.root)
    job.run_triage(spark, data.triage_inputs(), outputs, WHOLE_TABLE, until_settled)
    return job.read_audit(spark, outputs.audit)
