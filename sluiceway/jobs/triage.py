"""Triage job: validate a message batch, store each event once, and retry or dead-letter failures."""

from __future__ import annotations

import logging
import time
from dataclasses import asdict, dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from sluiceway import schemas
from sluiceway.contracts import Registry
from sluiceway.operators import triage
from sluiceway.operators.audit import (
    AUDIT_RECORDS,
    build_audit_records,
    get_first_violations,
)
from sluiceway.operators.changes import build_insert_record
from sluiceway.operators.reuse import materialize
from sluiceway.operators.triage import RedeliveryPolicy
from sluiceway.operators.validation import validate_and_deduplicate
from sluiceway.parallel import run_concurrently
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import (
    GZIP_TEXT_OPTIONS,
    read_batches,
    read_record,
    write_batch,
    write_record,
)
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.messages import read_messages
from sluiceway.sources.registry_table import load_registry
from sluiceway.sources.storage import Storage
from sluiceway.sources.tables import ZSTD_PARQUET_OPTIONS, create_empty_df, read_files
from sluiceway.sources.workspace import staged

logger = logging.getLogger(__name__)

RETRY_SCHEMA = f"{schemas.REDELIVERED_MESSAGES}, cause string, visible_at timestamp"


@dataclass(frozen=True)
class TriageInputs:
    """Input paths and read options for messages and contracts.

    ``faults`` is an optional path to a list of failing calls. With ``assert_formats``, an invalid
    date or date-time is a contract violation.
    """

    messages: str
    contracts: str
    faults: str | None = None
    layout: str = "parquet"
    assert_formats: bool = False

    def load_contracts(self, spark: SparkSession) -> Registry:
        return load_registry(spark, self.contracts, self.assert_formats)

    def read_faults(self, spark: SparkSession) -> DataFrame:
        if self.faults is None:
            return create_empty_df(spark, schemas.CALL_FAULTS)
        return read_files(spark, self.faults, schemas.CALL_FAULTS)


@dataclass(frozen=True)
class TriageOutputs:
    """Output paths for the triage job.

    A ``retries`` batch can be used as input to a later run. ``starts`` records each batch's initial
    state, including its contracts. If ``lake`` is set, an INSERT record is also published to its
    raw zone for every new event.
    """

    store: str
    dead_letters: str
    retries: str
    audit: str
    counters: str
    starts: str
    lake: str | None = None

    @classmethod
    def under(cls, base_path: str, lake: str | None = None) -> TriageOutputs:
        names = ("store", "dead_letters", "retries", "audit", "counters", "starts")
        return cls(**{name: f"{base_path}/{name}" for name in names}, lake=lake)


@dataclass(frozen=True)
class Counters:
    """Receive counts by outcome and processing duration for one batch."""

    received: int
    unmarshal_errors: int
    processed: int
    retried: int
    sent_to_dlq: int
    duration_ms: int


def run_triage(
    spark: SparkSession,
    inputs: TriageInputs,
    outputs: TriageOutputs,
    batch_id: str,
    until_settled: bool = False,
    queue: RedeliveryPolicy = RedeliveryPolicy(),
) -> Counters:
    """Triage the next delivery attempt of each message, or all attempts with ``until_settled``.

    An invalid contract fails the job before anything is written. Rerunning a ``batch_id`` is
    idempotent: it only completes work that an earlier run left unfinished.
    """
    if saved_counters := read_record(spark, outputs.counters, batch_id):
        logger.warning("batch %s has been finished before; nothing is read", batch_id)
        return Counters(**saved_counters)
    registry = inputs.load_contracts(spark)
    deliveries = read_messages(spark, inputs.messages, inputs.layout)
    _require_same_messages(spark, inputs, outputs, batch_id)
    registry = pin_contracts(spark, registry, outputs, batch_id)
    triage_fn = triage.settle if until_settled else triage.receive_once
    outcomes = triage_fn(
        validate_and_deduplicate(deliveries, registry), inputs.read_faults(spark), queue
    )
    return write_outcomes(outcomes, registry, outputs, batch_id, queue)


def pin_contracts(
    spark: SparkSession,
    current_registry: Registry,
    outputs: TriageOutputs,
    batch_id: str,
) -> Registry:
    """Pin and return the current contracts, or return those an earlier attempt pinned for the batch.

    If two attempts validated a message differently, it could be missing from the outputs of both.
    """
    path = f"{outputs.starts}/contracts"
    if write_record(spark, current_registry.as_dict(), path, batch_id):
        return current_registry
    return Registry.parse(spark, **read_record(spark, path, batch_id))


def write_outcomes(
    outcomes: DataFrame,
    registry: Registry,
    outputs: TriageOutputs,
    batch_id: str,
    queue: RedeliveryPolicy = RedeliveryPolicy(),
) -> Counters:
    """Write a batch's triage outputs. Counters are written last and mark the batch as complete."""
    spark = outcomes.sparkSession
    start_time = time.monotonic()
    store = EventStore(spark, outputs.store)
    # Only retried and dead-lettered messages need their attributes downstream.
    pruned_df = outcomes.withColumn(
        "attributes", expr("if(outcome = 'ACK', NULL, attributes)")
    )

    with staged(pruned_df, **ZSTD_PARQUET_OPTIONS) as staged_df:

        def write_events_and_audit() -> None:
            accepted_df = staged_df.where("outcome = 'ACK'")
            inserted_df, violations = run_concurrently(
                spark,
                lambda: store.put(
                    accepted_df, batch_id, "settled_at", staged_df.count()
                ),
                lambda: materialize(get_first_violations(staged_df, registry)),
            )
            records = _build_audit_records(
                staged_df, inserted_df, violations, start_time, queue
            )
            tasks = [lambda: write_audit(records, outputs.audit, batch_id)]
            if outputs.lake:
                tasks.append(
                    lambda: publish_inserts(inserted_df, outputs.lake, batch_id)
                )
            run_concurrently(spark, *tasks)

        counts, *_ = run_concurrently(
            spark,
            lambda: triage.explode_receives(staged_df)
            .agg(*triage.outcome_counts())
            .first()
            .asDict(),
            write_events_and_audit,
            lambda: write_dead_letters(staged_df, outputs.dead_letters, batch_id),
            lambda: write_retries(staged_df, outputs.retries, batch_id, queue),
        )

    counters = Counters(**counts, duration_ms=_elapsed_millis(start_time))
    write_record(spark, asdict(counters), outputs.counters, batch_id)
    logger.info("batch %s: %s", batch_id, counters)
    return counters


def dry_run(
    outcomes: DataFrame,
    registry: Registry,
    stored_events: DataFrame,
    audit_path: str,
    batch_id: str,
) -> None:
    """Write only the audit records that a batch would produce against ``stored_events``."""
    start_time = time.monotonic()
    with staged(outcomes.drop("attributes")) as staged_df:
        accepted_df = staged_df.where("outcome = 'ACK'")
        candidates = accepted_df.select(*schemas.EVENT_KEY, "settled_at", "message_id")
        inserts = triage.get_first_messages_for_new_keys(
            candidates, stored_events, "settled_at"
        )
        records = _build_audit_records(
            staged_df, inserts, get_first_violations(staged_df, registry), start_time
        )
        write_audit(records, audit_path, batch_id)


def publish_inserts(inserted_df: DataFrame, lake: str, batch_id: str) -> None:
    """Land one INSERT record per new event, using its message id and acceptance timestamp."""
    records = inserted_df.select(
        build_insert_record("message_id", "unix_millis(accepted_at)").alias("piece"),
        col("accepted_at").alias("arrived_at"),
        lit(True).alias("is_object"),
    )
    raw_zone.land_batch(records, lake, batch_id)


def write_dead_letters(outcomes: DataFrame, path: str, batch_id: str) -> None:
    """Write dead-lettered messages unmodified; the failure reason is in the audit record."""
    write_batch(
        triage.dead_letters(outcomes).select(*schemas.MESSAGE_COLUMNS), path, batch_id
    )


def write_retries(
    outcomes: DataFrame,
    path: str,
    batch_id: str,
    queue: RedeliveryPolicy = RedeliveryPolicy(),
) -> None:
    """Write the unmodified messages to retry, with receive count, cause and visibility time."""
    columns = [*schemas.MESSAGE_COLUMNS, "receive_count", "cause", "visible_at"]
    write_batch(
        triage.get_redeliveries(outcomes, queue).select(columns), path, batch_id
    )


def write_audit(records: DataFrame, path: str, batch_id: str) -> None:
    write_batch(records, path, batch_id, "json", **GZIP_TEXT_OPTIONS)


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    return read_batches(spark, path, AUDIT_RECORDS, "json")


def read_counters(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(f"{field.name} bigint" for field in fields(Counters))
    return read_batches(spark, path, schema, "json")


def _require_same_messages(
    spark: SparkSession, inputs: TriageInputs, outputs: TriageOutputs, batch_id: str
) -> None:
    """Fail if the input changed since the first attempt, whose outputs would miss new messages."""
    path = f"{outputs.starts}/messages"
    file_count, total_bytes = Storage(spark, inputs.messages).usage(inputs.messages)
    write_record(spark, {"files": file_count, "bytes": total_bytes}, path, batch_id)
    initial_usage = read_record(spark, path, batch_id)
    if (initial_usage["files"], initial_usage["bytes"]) != (file_count, total_bytes):
        raise ValueError(
            f"the messages of batch {batch_id} have changed; it began with {initial_usage}"
        )


def _build_audit_records(
    outcomes: DataFrame,
    inserts: DataFrame,
    violations: DataFrame,
    start_time: float,
    queue: RedeliveryPolicy = RedeliveryPolicy(),
) -> DataFrame:
    # Stored and invalid messages are disjoint, so their results can be unioned and joined once.
    stored_flags = inserts.selectExpr("message_id", "true AS stored")
    results = stored_flags.unionByName(violations, allowMissingColumns=True)
    enriched_df = outcomes.join(results, "message_id", "left").fillna({"stored": False})
    return build_audit_records(
        triage.explode_receives(enriched_df), _elapsed_millis(start_time), queue
    )


def _elapsed_millis(start_time: float) -> int:
    return int((time.monotonic() - start_time) * 1000)
