"""Queries for event store inserts, duplicate detection and archival."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.store import archive_expired, open_archive, with_creation_time
from sluiceway.operators.validation import IS_STORABLE, validate_messages
from sluiceway.plans.inputs import EXPORTED_AT, WHOLE_TABLE, DataFolder
from sluiceway.reports import store as reports
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.workspace import Workspace

SMALL_WRITES = 8


def conditional_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid messages whose key does not already exist and return the updated store."""
    data = DataFolder(spark, data_dir)
    # Redeliveries share the same key, so the put drops them along with other duplicates.
    storable_df = validate_messages(data.deliveries(), data.registry()).where(
        IS_STORABLE
    )
    store = data.restore_store(Workspace(spark, "put"))
    store.put(storable_df, WHOLE_TABLE)
    return store.read().select(
        *EVENT_KEY, "id", "event_type", "payload", "created_at", "message_id"
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid messages dropped for a duplicate key, and whether their content was identical."""
    data = DataFolder(spark, data_dir)
    return reports.find_duplicates(
        data.deliveries(), data.registry(), data.table("stored_events")
    )


def composite_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct keys that share a composite id, which the lake would merge into one row."""
    data = DataFolder(spark, data_dir)
    return reports.find_id_collisions(
        data.table("queue_messages"), data.table("stored_events")
    )


def store_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile silver against the store and return missing, orphaned and mismatched events."""
    data = DataFolder(spark, data_dir)
    return reports.reconcile_with_silver(data.table("stored_events"), data.silver())


def client_storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's stored event count, size in bytes and peak write minute."""
    return reports.summarize_usage_by_client(
        DataFolder(spark, data_dir).table("stored_events")
    )


def compact_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a store in small batches, compact it and return its events with file counts."""
    export_df = DataFolder(spark, data_dir).table("stored_events")
    store = EventStore(spark, Workspace(spark, "compaction").path("store"))
    for bucket in range(SMALL_WRITES):
        store.add_export(
            export_df.where(
                f"pmod(hash(client_id, event_id), {SMALL_WRITES}) = {bucket}"
            )
        )
    files_before = len(store.read().inputFiles())
    store.compact()
    events_df = store.read()
    return events_df.selectExpr(
        *EVENT_KEY,
        *("id", "event_type", "payload", "created_at"),
        f"{files_before}L AS files_before",
        f"{len(events_df.inputFiles())}L AS files_after",
    )


def archive_expired_events(
    spark: SparkSession, data_dir: str, now: datetime = EXPORTED_AT
) -> DataFrame:
    """Archive events past their TTL and return every event with its current location."""
    workspace = Workspace(spark, "archive")
    store = DataFolder(spark, data_dir).restore_store(workspace)
    archive = open_archive(spark, workspace.path("archive"))
    archive_expired(store, archive, now)

    def tag_location(events_df: DataFrame, location: str) -> DataFrame:
        return events_df.selectExpr(
            *EVENT_KEY,
            f"'{location}' AS kept_in",
            "created_day",
            "event_type",
            "payload",
        )

    return tag_location(with_creation_time(store.read()), "store").union(
        tag_location(archive.read(), "archive")
    )
