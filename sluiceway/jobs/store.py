"""Event store maintenance: archive expired events."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, lit, to_date

from sluiceway.functions import times
from sluiceway.operators.reuse import evaluate_once
from sluiceway.schemas import EVENT_KEY, EVENTS
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.partitioned import PartitionedTable

TIME_TO_LIVE = timedelta(days=60)


def open_archive(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, f"{EVENTS}, created_day date", ["created_day"])


def with_creation_time(events: DataFrame) -> DataFrame:
    """Add ``created`` and ``created_day``; both are null if ``created_at`` cannot be parsed."""
    parsed_df = evaluate_once(events, created=times.parse_date_time("created_at"))
    return parsed_df.withColumn("created_day", to_date("created"))


def archive_expired(
    store: EventStore,
    archive: PartitionedTable,
    now: datetime,
    time_to_live: timedelta = TIME_TO_LIVE,
) -> None:
    """Move events older than ``time_to_live`` to the archive, skipping those of unknown age.

    The archive write is idempotent and commits first, so if a run fails between the two writes,
    the next run completes the move. Only store partitions with expired events are rewritten.
    """
    is_expired = coalesce(col("created") < lit(now - time_to_live), lit(False))
    store_partitions, archive_partitions = (
        with_creation_time(store.read_with_writes())
        .where(is_expired)
        .agg(collect_set(store.partition_name()), collect_set(archive.partition_name()))
        .first()
    )
    if not store_partitions:
        return

    events = with_creation_time(store.read(store_partitions))
    # A key can be reinserted after it has been archived, so the join also uses the creation time.
    join_keys = [*EVENT_KEY, "created_at"]
    archived_keys = archive.read(archive_partitions).select(*join_keys)
    archive.append(events.where(is_expired).join(archived_keys, join_keys, "left_anti"))
    store.replace(events.where(~is_expired), store_partitions)
