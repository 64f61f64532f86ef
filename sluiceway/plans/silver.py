"""Queries for building, maintaining and serving the silver table."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, to_date

from sluiceway.jobs import silver as job
from sluiceway.operators import silver
from sluiceway.operators.changes import IMAGE_COLUMNS
from sluiceway.plans.inputs import EXPORTED_AT, WHOLE_TABLE, DataFolder
from sluiceway.schemas import DAY_COLUMNS
from sluiceway.sources import catalog, raw_zone
from sluiceway.sources.batches import cluster_for_write
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.workspace import Workspace
from sluiceway.streaming.lake import refresh_silver, start_latest_state
from sluiceway.streaming.replay import run_per_load

_STATE_COLUMNS = ("id", *IMAGE_COLUMNS, "event_name", "event_timestamp")
_ALL_COLUMNS = (*_STATE_COLUMNS, "event_date", *DAY_COLUMNS, "processed_at")

DAILY_VOLUME_DASHBOARD = """
WITH latest AS (
    SELECT max_by(struct(event_date, event_type, client_id, event_name, bytes), event_timestamp)
           AS event
    FROM (SELECT *, octet_length(payload) AS bytes FROM silver)
    GROUP BY id
)
SELECT to_date(event.event_date) AS event_day,
       coalesce(event.event_type, '') AS event_type,
       count(*) AS event_count,
       count(DISTINCT event.client_id) AS client_count,
       count_if(event.event_name = 'MODIFY') AS modified,
       coalesce(sum(event.bytes), 0) AS payload_bytes
FROM latest
GROUP BY ALL
"""


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as raw files and build silver from the row images, without applying deletes."""
    workspace = Workspace(spark, "silver")
    raw_zone.write_lines(
        DataFolder(spark, data_dir).table("change_lines"), workspace.path("raw")
    )
    job.build_silver(spark, workspace.path("raw"), workspace.path("silver"))
    return SilverTable(spark, workspace.path("silver")).rows().select(*_ALL_COLUMNS)


def silver_build_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table, propagating deletes from the event store."""
    table = _create_table(spark)
    job.rebuild_silver(table, DataFolder(spark, data_dir).change_lines())
    return table.rows().select(*_ALL_COLUMNS)


def silver_scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a scheduled refresh after each batch of raw files and return the catalog table."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "refresh")
    feed = data.replay("change_lines", workspace, "line_text")
    path = workspace.path("silver")
    for batch_id in feed.loads:
        feed.deliver(batch_id)
        refresh_silver(spark, feed.inbox, path, workspace.name, retry_delay_seconds=0)
    return spark.table(workspace.name).select(*_ALL_COLUMNS)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's upserts and deletes into silver and return the final table."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "latest_state")
    feed = data.replay("change_lines", workspace)
    path = workspace.path("silver")
    run_per_load(partial(start_latest_state, feed.stream(), path), feed)
    return SilverTable(spark, path).rows().select(*_STATE_COLUMNS, *DAY_COLUMNS)


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the snapshot's current rows; ``origin`` records each row's source."""
    snapshot_df = DataFolder(spark, data_dir).silver()
    current_df = silver.get_current_rows(
        snapshot_df, *IMAGE_COLUMNS, "event_name", "processed_at"
    )
    table = _create_table(spark)
    job.import_snapshot(table, current_df.withColumn("event_date", silver.event_date()))
    job.merge_changes(table, DataFolder(spark, data_dir).change_lines(), WHOLE_TABLE)
    return table.rows().select(*_STATE_COLUMNS, "origin", *DAY_COLUMNS)


def silver_stale_copy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the snapshot's stale duplicates and return row counts and the action taken per day."""
    snapshot_df = DataFolder(spark, data_dir).silver()
    table = _create_table(spark)
    job.import_snapshot(table, snapshot_df)
    job.remove_stale_duplicates(table)

    def count_by_day(rows: DataFrame, count_column: str) -> DataFrame:
        event_day = to_date("event_date").alias("event_day")
        return rows.groupBy(event_day).agg(count("*").alias(count_column))

    return (
        count_by_day(snapshot_df, "rows_before")
        .join(count_by_day(table.rows(), "rows_after"), "event_day", "left")
        .fillna(0)
        .selectExpr(
            "event_day",
            "rows_before",
            "rows_before - rows_after AS stale_rows",
            "rows_after",
            """CASE rows_after WHEN rows_before THEN 'untouched'
                               WHEN 0 THEN 'dropped'
                               ELSE 'rewritten' END AS treatment""",
        )
    )


def silver_rebuild_from_export(
    spark: SparkSession, data_dir: str, exported_at: datetime = EXPORTED_AT
) -> DataFrame:
    """Rebuild silver from the store's export and subsequent changes, without older raw data."""
    data = DataFolder(spark, data_dir)
    table = _create_table(spark)
    job.rebuild_from_export(
        table, data.table("stored_events"), exported_at, data.change_lines()
    )
    return table.rows().select(*_STATE_COLUMNS, "origin", *DAY_COLUMNS)


def register_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the snapshot's partitions, the latest in a second pass, and return their stats."""
    workspace = Workspace(spark, "catalog")
    snapshot_df = DataFolder(spark, data_dir).silver()
    event_day = to_date("event_date")
    is_latest = event_day == lit(snapshot_df.agg(F.max(event_day)).first()[0])
    _append_day_partitions(snapshot_df.where(~is_latest), workspace)
    _append_day_partitions(snapshot_df.where(is_latest), workspace)
    return (
        spark.table(workspace.name)
        .groupBy(*DAY_COLUMNS)
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT id) AS ids"),
            expr("min(event_timestamp) AS min_event_timestamp"),
            expr("max(event_timestamp) AS max_event_timestamp"),
        )
    )


def silver_sql_daily_volume(
    spark: SparkSession, data_dir: str, sql_text: str = DAILY_VOLUME_DASHBOARD
) -> DataFrame:
    """Run SQL on the snapshot, registered as ``silver``; defaults to daily volume by event type."""
    workspace = Workspace(spark, "catalog")
    _append_day_partitions(DataFolder(spark, data_dir).silver(), workspace)
    return catalog.run_sql(spark, sql_text, silver=workspace.name)


def _create_table(spark: SparkSession) -> SilverTable:
    return SilverTable(spark, Workspace(spark, "silver").path("silver"))


def _append_day_partitions(rows: DataFrame, workspace: Workspace) -> None:
    """Append rows as daily Parquet partitions and register them in the ``workspace.name`` table."""
    path = workspace.path("silver")
    clustered_df = cluster_for_write(silver.with_date_parts(rows), DAY_COLUMNS)
    clustered_df.write.mode("append").partitionBy(*DAY_COLUMNS).parquet(path)
    catalog.discover_partitions(rows.sparkSession, workspace.name, path)
