"""Approximate queries using sketches with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs import summaries
from sluiceway.operators.validation import with_envelope
from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import logs, traffic
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.workspace import Workspace


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct events and clients per day and trailing week from saved daily sketches."""
    path = Workspace(spark, "sketches").path("daily")
    summaries.update_daily_sketches(DataFolder(spark, data_dir).log(), path)
    return summaries.estimate_distinct_counts(spark, path)


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail processing time, per client and overall."""
    return logs.estimate_times_by_client(DataFolder(spark, data_dir).log())


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with at least 0.5% of all deliveries without keeping a counter per client."""
    return traffic.find_heavy_hitters(
        DataFolder(spark, data_dir).table("queue_messages")
    )


def approx_stored_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the stored event keys and probe it with the queue's keys."""
    data = DataFolder(spark, data_dir)
    path = Workspace(spark, "key_filter").path("filter")
    summaries.write_bloom_filter(data.table("stored_events"), path)
    keyed_df = with_envelope(data.table("queue_messages")).where("event_id != ''")
    return summaries.probe_bloom_filter(keyed_df.select(*EVENT_KEY).distinct(), path)
