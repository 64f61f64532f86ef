"""Streaming jobs over change feed lines with the ``schemas.CHANGE_LINES`` schema."""

from __future__ import annotations

import logging
import time
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from sluiceway.jobs.silver import merge_changes
from sluiceway.operators import changes
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import cluster_for_write, read_batches
from sluiceway.sources.catalog import register_silver
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.tables import stream_files
from sluiceway.streaming.runtime import (
    deduplicate_stream,
    publish_batch,
    start_foreach_batch,
)

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300

# Outboxes share a fixed number of buckets, so files per batch do not grow with the client count.
OUTBOX_BUCKETS = 16

OUTBOX_SCHEMA = "client_id string, event_name string, event_timestamp bigint, piece string, shelf int"


def start_landing(
    lines: DataFrame, lake: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append change feed fragments to the raw or error zone, partitioned by arrival date."""
    raw_zone.create_zones(lines.sparkSession, lake)
    return start_foreach_batch(
        changes.prepare_landing_fragments(lines),
        lambda batch_df, batch_id: raw_zone.land_batch(batch_df, lake, batch_id),
        checkpoint,
        interval,
    )


def start_latest_state(
    lines: DataFrame,
    silver_path: str,
    checkpoint: str,
    interval: str | None = None,
    honour_deletes: bool = True,
) -> StreamingQuery:
    """Merge the change feed into the silver table, handling out-of-order records."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        merge_changes(
            SilverTable(batch_df.sparkSession, silver_path),
            batch_df,
            batch_id,
            honour_deletes,
        )

    return start_foreach_batch(
        lines.select("line_text"), process_batch, checkpoint, interval
    )


def take_in_new_files(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    table_name: str,
    honour_deletes: bool = False,
) -> None:
    """Merge unprocessed raw files into the silver table, then update the catalog.

    Processed files are tracked in a streaming checkpoint stored under the table path.
    """
    lines = stream_files(spark, raw_path, "line_text string", format="text")
    checkpoint = f"{silver_path}/_bookmark"
    query = start_latest_state(
        lines, silver_path, checkpoint, honour_deletes=honour_deletes
    )
    query.awaitTermination()
    register_silver(SilverTable(spark, silver_path), table_name)


def refresh_silver(
    spark: SparkSession,
    raw_path: str,
    silver_path: str,
    table_name: str,
    honour_deletes: bool = False,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> None:
    """Run ``take_in_new_files`` as the scheduled refresh, retrying once on failure."""
    run_refresh = partial(
        take_in_new_files, spark, raw_path, silver_path, table_name, honour_deletes
    )
    try:
        run_refresh()
    except (PySparkException, Py4JJavaError, OSError):
        logger.exception(
            "the refresh of %s failed and will be tried once more", silver_path
        )
        time.sleep(retry_delay_seconds)
        run_refresh()


def start_fanout(
    lines: DataFrame, outbox_path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Deliver each change once to its client's outbox. A missing client id defaults to ''."""
    routed_df = changes.parse_valid_records(lines).selectExpr(
        *changes.CHANGE_KEY,
        "coalesce(client_id, old_client_id, '') AS client_id",
        "piece",
    )
    deliveries = (
        deduplicate_stream(routed_df, changes.CHANGE_KEY)
        .drop("id", "change_id")
        .withColumn("shelf", _get_outbox_bucket(col("client_id")))
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        sorted_df = cluster_for_write(batch_df, ["shelf"]).sortWithinPartitions(
            "shelf", "client_id"
        )
        publish_batch(sorted_df, outbox_path, batch_id, ("shelf",))

    return start_foreach_batch(deliveries, process_batch, checkpoint, interval)


def read_outboxes(spark: SparkSession, outbox_path: str) -> DataFrame:
    return read_batches(spark, outbox_path, OUTBOX_SCHEMA)


def compute_outbox_totals(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Return each client's delivered change counts by type and its latest event timestamp."""
    return (
        read_outboxes(spark, outbox_path)
        .groupBy("client_id")
        .agg(
            expr("count(*) AS delivered"),
            expr("count_if(event_name = 'INSERT') AS inserts"),
            expr("count_if(event_name = 'MODIFY') AS modifies"),
            expr("count_if(event_name = 'REMOVE') AS removes"),
            expr("max(event_timestamp) AS last_event_timestamp"),
        )
    )


def read_outbox(spark: SparkSession, outbox_path: str, client_id: str) -> DataFrame:
    """Read one client's changes, pruning the scan to its bucket and row groups."""
    client_lit = lit(client_id)
    predicate = (col("shelf") == _get_outbox_bucket(client_lit)) & (
        col("client_id") == client_lit
    )
    return read_outboxes(spark, outbox_path).where(predicate).drop("shelf")


def _get_outbox_bucket(client_id: Column) -> Column:
    return pmod(F.hash(client_id), lit(OUTBOX_BUCKETS))
