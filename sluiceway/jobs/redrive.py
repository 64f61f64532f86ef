"""Reprocess dead-letter messages after their contracts have been fixed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.contracts import Registry
from sluiceway.jobs.triage import publish_inserts
from sluiceway.operators.triage import with_stored_flag
from sluiceway.operators.validation import IS_STORABLE, validate_and_deduplicate
from sluiceway.parallel import run_concurrently
from sluiceway.schemas import MESSAGE_COLUMNS
from sluiceway.sources.batches import read_batch, write_batch
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.workspace import staged

REPORT_SCHEMA = (
    "message_id string, client_id string, event_id string, event_type string, outcome string, "
    "stays_dead boolean"
)

_OUTCOME_EXPR = """CASE WHEN verdict != 'valid' THEN verdict
                   WHEN event_id = '' THEN 'empty_key'
                   WHEN stored THEN 'stored'
                   ELSE 'duplicate' END"""


def redrive(
    dead_letters: DataFrame,
    registry: Registry,
    store: EventStore,
    output_path: str,
    batch_id: str,
    lake_path: str | None = None,
) -> DataFrame:
    """Revalidate dead letters, store those that now pass, and return each message's outcome.

    The report is saved to ``output_path/report``. Messages that still fail are written unchanged
    to ``output_path/dead_letters``. Recovered events are published to ``lake_path`` if it is set.
    """
    spark = dead_letters.sparkSession
    results = validate_and_deduplicate(dead_letters, registry).selectExpr(
        "*", f"NOT ({IS_STORABLE}) AS stays_dead"
    )
    with staged(results) as validated:

        def store_and_report() -> None:
            # Prefix the batch id to avoid collisions with triage, which shares the store and lake.
            redrive_batch_id = f"redrive-{batch_id}"
            inserted = store.put(
                validated.where(IS_STORABLE),
                redrive_batch_id,
                batch_rows=validated.count(),
            )
            if lake_path:
                publish_inserts(inserted, lake_path, redrive_batch_id)
            report = with_stored_flag(validated, inserted).selectExpr(
                "message_id",
                "client_id",
                "event_id",
                "event_type",
                f"{_OUTCOME_EXPR} AS outcome",
                "stays_dead",
            )
            write_batch(report, f"{output_path}/report", batch_id)

        rejected = validated.where("stays_dead").select(*MESSAGE_COLUMNS)
        run_concurrently(
            spark,
            store_and_report,
            lambda: write_batch(rejected, f"{output_path}/dead_letters", batch_id),
        )
    return read_batch(spark, f"{output_path}/report", batch_id, REPORT_SCHEMA)
