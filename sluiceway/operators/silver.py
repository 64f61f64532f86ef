"""Operators for building and querying the silver table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from sluiceway.functions.sql import is_in
from sluiceway.operators.changes import IS_DELETE, EVENT_NAME_RANK
from sluiceway.operators.keyed import last_per_key


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the ``year``, ``month`` and ``day`` of ``event_date``."""
    return df.selectExpr(
        "*",
        "year(event_date) AS year",
        "month(event_date) AS month",
        "day(event_date) AS day",
    )


def event_date() -> Column:
    """Convert ``event_timestamp`` from epoch milliseconds to a timestamp truncated to seconds."""
    return expr("timestamp_millis(event_timestamp - pmod(event_timestamp, 1000))")


def from_changes(latest_changes: DataFrame, processed_at: datetime) -> DataFrame:
    """Convert each id's latest change to a live row or a tombstone in the silver schema."""
    if "origin" not in latest_changes.columns:
        latest_changes = latest_changes.withColumn("origin", lit("change"))
    columns = {
        "event_date": event_date(),
        "processed_at": lit(processed_at),
        "state": expr(f"if({IS_DELETE}, 'removed', 'live')"),
    }
    # Tombstones are rare and small, so they share one partition per month (day=0).
    dated = with_date_parts(latest_changes.withColumns(columns))
    return dated.withColumn("day", expr("if(state = 'live', day, 0)"))


def from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot written by a legacy job to live silver rows."""
    lineage = ("string(NULL) AS change_id", "'snapshot' AS origin", "'live' AS state")
    return with_date_parts(snapshot.selectExpr("*", *lineage))


def precedence() -> Column:
    """Return the sort key for versions of an id; a greater value means a later state.

    This follows the change order. Within the same millisecond, any change takes precedence over a
    row that did not originate from a change record.
    """
    rank = f"if(origin = 'change', {EVENT_NAME_RANK}, -1)"
    return expr(f"struct(event_timestamp, {rank} AS name_rank, change_id)")


def get_current_rows(silver: DataFrame, *columns: str) -> DataFrame:
    """Return the latest row for each id, dropping stale versions in older day partitions.

    Only ``id``, ``event_timestamp`` and the given expressions are shuffled.
    """
    projected = silver.selectExpr("id", "event_timestamp", *columns)
    return last_per_key(projected, ["id"], ["event_timestamp"])


def get_current_payloads(silver: DataFrame, event_types: Sequence[str]) -> DataFrame:
    """Return the current rows of the given event types, with client, date and payload.

    An id's event type can change, so the filter must run after deduplication. Payloads of other
    types are set to null beforehand to keep them out of the shuffle.
    """
    type_filter = is_in("event_type", event_types)
    payload = f"if({type_filter}, payload, NULL) AS payload"
    return get_current_rows(
        silver, "client_id", "event_type", "event_date", payload
    ).where(type_filter)
