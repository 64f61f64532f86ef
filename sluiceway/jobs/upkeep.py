"""Incremental lake maintenance: land a batch, update silver, and expire old raw partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from sluiceway.operators.changes import prepare_landing_fragments
from sluiceway.sources import raw_zone
from sluiceway.sources.storage import Storage
from sluiceway.streaming.lake import take_in_new_files


def maintain_lake(
    lines: DataFrame,
    lake: str,
    load_id: str,
    table_name: str,
    retention_days: int = raw_zone.RETENTION_DAYS,
) -> None:
    """Complete any interrupted loads, then load a batch of change lines into the lake.

    After ingestion into silver, raw partitions dated more than ``retention_days`` before the
    latest arrival are moved to ``lake/_expired``. The lake's owner is responsible for purging it.
    """
    spark = lines.sparkSession
    raw_zone.publish_staged_files(spark, lake, raw_zone.list_staged_files(spark, lake))
    raw_zone.land_batch(prepare_landing_fragments(lines), lake, load_id)
    take_in_new_files(spark, f"{lake}/raw", f"{lake}/silver", table_name)

    raw_partitions, error_partitions = (
        raw_zone.list_day_partitions(spark, f"{lake}/{zone}") for zone in raw_zone.ZONES
    )
    latest_date = max((raw_partitions | error_partitions).values(), default=date.min)
    storage = Storage(spark, lake)
    for partition in raw_zone.find_expired_partitions(
        raw_partitions, latest_date, retention_days
    ):
        storage.move_into(f"{lake}/raw/{partition}", f"{lake}/_expired/{partition}")
