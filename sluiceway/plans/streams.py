"""Queries that replay tables through the streaming jobs, stopping and resuming between batches."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from sluiceway.jobs.registry import seed_registry
from sluiceway.jobs.triage import TriageOutputs, read_audit
from sluiceway.operators.audit import get_final_outcomes
from sluiceway.plans.inputs import DataFolder
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.batches import read_batches
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.registry_table import RegistryTable, load_registry
from sluiceway.sources.workspace import Workspace
from sluiceway.streaming import intake, lake, monitoring
from sluiceway.streaming.replay import Replay, compute_load_boundaries, run_per_load

CONTRACT_ROLLOUT_AT = datetime(2025, 1, 10, tzinfo=UTC)


def triage_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming triage on the queue and return each message's final outcome."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "triage_stream")
    queue = data.replay("queue_messages", workspace)
    data.restore_store(workspace)
    inputs = (queue.stream(), data.registry(), data.table("call_faults"))
    outputs = TriageOutputs.under(workspace.root)
    run_per_load(partial(intake.start_triage, *inputs, outputs), queue)
    return get_final_outcomes(read_audit(spark, outputs.audit)).drop("settled_at")


def stream_conditional_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each valid event in the stream exactly once and return the updated store."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "put_stream")
    queue = data.replay("queue_messages", workspace)
    inputs = (queue.stream(), data.registry())
    path = data.restore_store(workspace).path
    run_per_load(partial(intake.start_conditional_put, *inputs, path), queue)
    events_df = (
        EventStore(spark, path)
        .read()
        .withColumn("is_new", col("message_id").isNotNull())
    )
    return events_df.select(
        *EVENT_KEY, "id", "is_new", "message_id", "event_type", "payload"
    )


def stream_bounded_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by key within a one-hour window and return the remaining messages."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "resends")
    queue = data.replay("queue_messages", workspace)
    path = workspace.path("passed")
    run_per_load(partial(intake.start_resend_filter, queue.stream(), path), queue)
    return read_batches(spark, path, intake.FIRST_SENDS_SCHEMA).drop("batch")


def stream_outcome_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming counts of first delivery attempts by outcome and minute sent."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "counters")
    queue = data.replay("queue_messages", workspace)
    path = workspace.path("counters")
    inputs = (queue.stream(), data.registry(), data.table("call_faults"))
    run_per_load(partial(monitoring.start_outcome_counters, *inputs, path), queue)
    return monitoring.read_outcome_counters(spark, path)


def stream_contract_restart(
    spark: SparkSession, data_dir: str, restart_at: datetime = CONTRACT_ROLLOUT_AT
) -> DataFrame:
    """Simulate a contract rollout and return each message's verdict and run number.

    The registry is updated while the first run is active. That run keeps the contracts it loaded
    at startup. Messages sent at or after ``restart_at`` are validated against the new contracts.
    """
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "rollout")
    pre_restart_df = data.table("queue_messages").where(col("sent_at") < restart_at)
    boundaries = [
        *compute_load_boundaries(pre_restart_df, "sent_at", loads=2),
        round(restart_at.timestamp() * 1_000_000),
    ]
    queue = Replay(data.deliveries(), "sent_at", boundaries, workspace.path("queue"))
    registry = RegistryTable.from_export(
        data.table("event_contracts"), workspace.path("registry")
    )
    path = workspace.path("verdicts")

    def start_query(run_no: int, trigger_interval: str | None = None) -> StreamingQuery:
        inputs = (queue.stream(), load_registry(spark, registry.path))
        return intake.start_validator(
            *inputs, run_no, path, queue.checkpoint, trigger_interval
        )

    queue.deliver(0)
    first_run = start_query(run_no=1, trigger_interval="50 milliseconds")
    try:
        first_run.processAllAvailable()
        seed_registry(registry, data.table("contract_files"))
        queue.deliver(1)
        # Wait twice: a poll that started before the batch arrived can unblock the first call early.
        first_run.processAllAvailable()
        first_run.processAllAvailable()
    finally:
        first_run.stop()

    queue.deliver(2)
    start_query(run_no=2).awaitTermination()
    return read_batches(spark, path, intake.VERDICTS_SCHEMA).drop("batch")


def stream_client_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out the change feed to client outboxes and return totals per outbox."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "fanout")
    feed = data.replay("change_lines", workspace)
    path = workspace.path("outboxes")
    run_per_load(partial(lake.start_fanout, feed.stream(), path), feed)
    return lake.compute_outbox_totals(spark, path)


def stream_lake_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each acknowledged event's lake ingestion latency from the log and the change feed."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "latency")
    log = data.replay("handler_logs", workspace)
    feed = data.replay("change_lines", workspace)
    path = workspace.path("latency")
    start_query = partial(
        monitoring.start_lake_latency, log.stream(), feed.stream(), path
    )
    run_per_load(start_query, log, feed)
    return monitoring.read_lake_latency(spark, path)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log in one-hour sliding windows, flagging those where most attempts fail."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "alerts")
    log = data.replay("handler_logs", workspace)
    path = workspace.path("windows")
    run_per_load(partial(monitoring.start_failure_alerts, log.stream(), path), log)
    return monitoring.read_failure_alerts(spark, path)
