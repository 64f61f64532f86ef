"""Queries for raw zone ingestion, maintenance and replay."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    make_date,
    to_date,
    unix_micros,
    when,
)

from sluiceway.jobs.raw import compact, drop_expired_partitions, net_changes
from sluiceway.jobs.upkeep import maintain_lake
from sluiceway.operators.changes import prepare_landing_fragments
from sluiceway.plans.inputs import DataFolder
from sluiceway.schemas import CHANGE_LINES, DAY_COLUMNS, DATE_PARTS
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import cluster_for_write
from sluiceway.sources.tables import read_files
from sluiceway.sources.workspace import Workspace
from sluiceway.streaming.lake import start_landing
from sluiceway.streaming.replay import compute_load_boundaries, run_per_load

BACKFILL_FIRST = date(2025, 1, 1)
BACKFILL_LAST = date(2025, 1, 31)


def land_raw_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw and error zones and return totals per daily partition."""
    workspace = Workspace(spark, "landing")
    feed = DataFolder(spark, data_dir).replay("change_lines", workspace)
    lake = workspace.path("lake")
    run_per_load(partial(start_landing, feed.stream(), lake), feed)
    date_part_exprs = (f"{part}(lake_day) AS {part}" for part in DAY_COLUMNS)
    return _compute_zone_totals(spark, lake).selectExpr(
        "zone", *date_part_exprs, "records", "characters"
    )


def lake_upkeep(
    spark: SparkSession, data_dir: str, retention_days: int = raw_zone.RETENTION_DAYS
) -> DataFrame:
    """Run ingestion, merge and retention on one lake in three batches and return zone totals.

    The last batch is the latest arrival date. The second is half published before its run starts.
    """
    lines_df = DataFolder(spark, data_dir).change_lines()
    workspace = Workspace(spark, "upkeep")
    lake = workspace.path("lake")
    arrival_us = unix_micros("arrived_at")
    (last_day_us,) = lines_df.selectExpr(
        "unix_micros(date_trunc('day', max(arrived_at)))"
    ).first()
    (boundary_us,) = compute_load_boundaries(
        lines_df.where(arrival_us < last_day_us), "arrived_at", loads=2
    )
    batch_id_col = (
        when(arrival_us >= last_day_us, 2)
        .when(arrival_us >= boundary_us, 1)
        .otherwise(0)
    )
    for batch_id in range(3):
        batch_df = lines_df.where(batch_id_col == batch_id)
        if batch_id == 1:
            raw_zone.stage_batch(
                prepare_landing_fragments(batch_df), lake, str(batch_id)
            )
            raw_zone.publish_staged_files(
                spark, lake, raw_zone.list_staged_files(spark, lake)[1::2]
            )
        maintain_lake(batch_df, lake, str(batch_id), workspace.name, retention_days)

    silver_totals_df = (
        spark.table(workspace.name)
        .groupBy(lit("silver").alias("zone"), make_date(*DAY_COLUMNS).alias("lake_day"))
        .agg(count("*"), expr("coalesce(sum(char_length(payload)), 0)"))
    )
    return _compute_zone_totals(spark, lake).union(silver_totals_df)


def expire_raw_changes(
    spark: SparkSession, data_dir: str, retention_days: int = raw_zone.RETENTION_DAYS
) -> DataFrame:
    """Write the feed to a raw zone, drop expired partitions and return counts per arrival date.

    The retention period is measured back from the latest arrival date.
    """
    workspace = Workspace(spark, "expiry")
    raw_path = workspace.path("raw")
    lines_df = DataFolder(spark, data_dir).table("change_lines")
    clustered_df = cluster_for_write(
        raw_zone.with_partition_columns(lines_df), DAY_COLUMNS
    )
    clustered_df.write.partitionBy(*DAY_COLUMNS).parquet(raw_path)

    latest_date = max(
        raw_zone.list_day_partitions(spark, raw_path).values(), default=date.min
    )
    expired_dates = drop_expired_partitions(
        workspace, "raw", latest_date, retention_days
    )

    before_df = lines_df.groupBy(to_date("arrived_at").alias("arrival_date")).agg(
        expr("count(*) AS line_count"), expr("count(DISTINCT file_name) AS file_count")
    )
    after_df = (
        read_files(spark, raw_path, f"{CHANGE_LINES}, {DATE_PARTS}")
        .groupBy(make_date(*DAY_COLUMNS).alias("arrival_date"))
        .agg(count("*").alias("found"))
    )
    return before_df.join(after_df, "arrival_date", "left").select(
        *before_df.columns,
        col("arrival_date").isin(expired_dates).alias("expired"),
        expr("coalesce(found, 0) AS lines_left"),
    )


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed's small files and return daily counts of retained and dropped records."""
    workspace = Workspace(spark, "compaction")
    raw_path = workspace.path("raw")
    lines_df = DataFolder(spark, data_dir).change_lines()
    before_df = compact(lines_df, raw_path, workspace.path("quarantine"))
    after_df = (
        raw_zone.read_lines(spark, raw_path)
        .groupBy("file_path")
        .count()
        .groupBy(expr(raw_zone.partition_date()).alias("arrival_date"))
        .agg(F.sum("count").alias("records_kept"), count("*").alias("files_after"))
    )
    return (
        before_df.join(after_df, "arrival_date", "left")
        .fillna(0)
        .selectExpr(
            "arrival_date",
            "files_before",
            "records_kept",
            "records - records_kept AS repeats_dropped",
            "bad_pieces",
            "files_after",
        )
    )


def net_changes_in_range(
    spark: SparkSession,
    data_dir: str,
    first: date = BACKFILL_FIRST,
    last: date = BACKFILL_LAST,
) -> DataFrame:
    """Return the net change per id in raw partitions ``first`` to ``last``, for a backfill."""
    raw_path = Workspace(spark, "backfill").path("raw")
    raw_zone.write_lines(DataFolder(spark, data_dir).table("change_lines"), raw_path)
    return net_changes(spark, raw_path, first, last)


def _compute_zone_totals(spark: SparkSession, lake: str) -> DataFrame:
    raw_df, errors_df = (
        raw_zone.read_zone(spark, lake, zone).withColumn("zone", lit(zone))
        for zone in raw_zone.ZONES
    )
    return (
        raw_df.union(errors_df)
        .groupBy("zone", "file_path")
        .agg(
            expr("count(*) AS records"),
            expr("sum(char_length(line_text)) AS characters"),
        )
        .groupBy("zone", expr(raw_zone.partition_date()).alias("lake_day"))
        .agg(F.sum("records").alias("records"), F.sum("characters").alias("characters"))
    )
