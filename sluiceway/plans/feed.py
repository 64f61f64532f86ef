"""Queries for producing, parsing and monitoring the change data capture (CDC) feed."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.raw import backfill_lost_inserts, update_history
from sluiceway.operators import changes
from sluiceway.plans.inputs import WHOLE_TABLE, DataFolder
from sluiceway.reports import feed as reports
from sluiceway.sources import raw_zone
from sluiceway.sources.workspace import Workspace

AS_OF = datetime(2025, 2, 1, tzinfo=UTC)


def emit_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an INSERT record per stored event as JSON lines and return the decoded output."""
    events_df = DataFolder(spark, data_dir).for_parsing("stored_events")
    path = Workspace(spark, "feed").path("feed")
    changes.export_as_feed(events_df).write.text(path)
    return changes.decode_export(raw_zone.read_lines(spark, path))


def backfill_lost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return INSERT records for stored events that are missing from the feed."""
    data = DataFolder(spark, data_dir)
    lake = Workspace(spark, "backfill").path("lake")
    backfill_lost_inserts(
        data.table("stored_events"), data.change_lines(), lake, WHOLE_TABLE
    )
    return changes.decode_export(raw_zone.read_lines(spark, f"{lake}/raw")).drop(
        "record_text"
    )


def split_change_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw line into fragments numbered left to right, including invalid fragments."""
    fragments_df = changes.split_lines(DataFolder(spark, data_dir).change_lines())
    return fragments_df.select("line_id", "piece_no", "piece")


def change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid change records with the new image flattened and redeliveries flagged."""
    return reports.flatten_records(DataFolder(spark, data_dir).change_lines())


def bad_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine fragments that are not valid change records and return the quarantined rows."""
    fragments_df = changes.parse_lines(DataFolder(spark, data_dir).change_lines())
    path = Workspace(spark, "quarantine").path("quarantine")
    raw_zone.quarantine(fragments_df, path, WHOLE_TABLE)
    return raw_zone.read_quarantine(spark, path).select(
        "line_id", "piece_no", "error_type", "arrival_date", "piece"
    )


def change_image_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all scalar values from the new images, including attributes omitted from silver."""
    return reports.extract_image_attributes(DataFolder(spark, data_dir).change_lines())


def lake_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of counts reconciling a silver build, from lines read to rows written."""
    return reports.compute_run_counts(DataFolder(spark, data_dir).change_lines())


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with each id's versions and their validity intervals."""
    lines_df = DataFolder(spark, data_dir).change_lines()
    history_df = update_history(lines_df, Workspace(spark, "history").path("history"))
    return history_df.drop("change_id", "valid_day")


def payload_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top-level payload fields that each update added, removed or changed."""
    return reports.find_field_changes(DataFolder(spark, data_dir).change_lines())


def change_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change, indicating a missing record."""
    return reports.find_sequence_gaps(DataFolder(spark, data_dir).change_lines())


def change_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lag per arrival date and the number of earlier dates that the records belong to."""
    return reports.compute_arrival_lag(DataFolder(spark, data_dir).change_lines())


def silver_as_of(
    spark: SparkSession, data_dir: str, instant: datetime = AS_OF
) -> DataFrame:
    """Return the store's state as of ``instant``, with the time of each row's next change."""
    return reports.get_state_as_of(DataFolder(spark, data_dir).change_lines(), instant)
