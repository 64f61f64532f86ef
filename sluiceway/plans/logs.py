"""Queries on the handler's audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import logs as reports


def parse_audit_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse audit records into a typed table, dropping duplicates and non-audit lines."""
    return DataFolder(spark, data_dir).log()


def processing_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize processing time by day, event type and status, with exact percentiles."""
    return reports.summarize_processing_times(DataFolder(spark, data_dir).log())


def message_attempt_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged message's attempts in order, with decisions, cost and final outcome."""
    return reports.build_attempt_history(DataFolder(spark, data_dir).log())


def zero_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged events that should be in the store or the dead-letter queue but are missing."""
    data = DataFolder(spark, data_dir)
    stored_df = data.table("stored_events")
    dead_letters_df = data.table("dead_letter_messages")
    return reports.find_lost_events(data.log(), stored_df, dead_letters_df)


def retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a client's consecutive retries are within five minutes of each other."""
    return reports.find_retry_bursts(DataFolder(spark, data_dir).log())
