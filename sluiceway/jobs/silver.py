"""Build, merge and repair the silver table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    unix_millis,
)

from sluiceway.functions import times
from sluiceway.operators import changes, silver
from sluiceway.operators.keyed import last_per_key, lookup
from sluiceway.operators.reuse import evaluate_once
from sluiceway.parallel import run_concurrently
from sluiceway.schemas import EVENT_COLUMNS, EVENTS
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import read_batches, generate_run_id, write_batch
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.tables import ZSTD_PARQUET_OPTIONS
from sluiceway.sources.workspace import staged

logger = logging.getLogger(__name__)

# Commit note indicating that the id index covers every row in the table.
_INDEXED = "indexed"


@dataclass(frozen=True)
class MergeCounts:
    """Counts of valid records, invalid fragments and non-deleted ids in a run's input."""

    raw_records: int
    bad_pieces: int
    silver_rows: int


def build_silver(spark: SparkSession, raw_path: str, silver_path: str) -> MergeCounts:
    """Compact all raw files to the latest image per id and overwrite the resulting day partitions.

    Only records with a new image are applied, so a key-only REMOVE deletes nothing.
    Use ``rebuild_silver`` to honour deletes.
    """
    table = SilverTable(spark, silver_path)
    lines = raw_zone.read_lines(spark, raw_path)
    return _apply_latest_changes(
        table, lines, table.replace_partitions, honour_deletes=False
    )


def rebuild_silver(table: SilverTable, lines: DataFrame) -> MergeCounts:
    """Rebuild the whole table from the changes in ``lines``, including deletes."""
    return _apply_latest_changes(table, lines, table.replace_all, honour_deletes=True)


def merge_changes(
    table: SilverTable, lines: DataFrame, batch_id: str, honour_deletes: bool = True
) -> MergeCounts:
    """Merge the changes in ``lines`` that are newer than the existing rows for their ids.

    The id index determines which day partitions to read, and only those with inserts, updates or
    deletes are rewritten. Duplicate and out-of-order records are safe to merge.
    """
    return _apply_latest_changes(
        table, lines, partial(_upsert_rows, table), honour_deletes, batch_id
    )


def import_snapshot(table: SilverTable, snapshot: DataFrame) -> None:
    """Overwrite the table with a snapshot written by a legacy job."""
    table.replace_all(silver.from_snapshot(snapshot))


def remove_stale_duplicates(table: SilverTable) -> None:
    """Remove rows superseded by a later row for the same id, rewriting only affected partitions."""
    versions = table.read().select(
        "id", "event_timestamp", table.partition_name().alias("partition")
    )
    latest_per_duplicate_id = (
        versions.groupBy("id")
        .agg(
            F.min("event_timestamp").alias("earliest"),
            F.max("event_timestamp").alias("latest"),
        )
        .where("earliest < latest")
        .drop("earliest")
    )
    is_stale = "coalesce(event_timestamp < latest, false)"
    with staged(latest_per_duplicate_id) as latest_df:
        stale_df = lookup(versions, latest_df, ["id"], "inner").where(is_stale)
        if affected_partitions := _distinct_values(stale_df.select("partition")):
            retained_df = lookup(
                table.read(affected_partitions), latest_df, ["id"]
            ).where(f"NOT {is_stale}")
            table.replace(retained_df, affected_partitions)


def rebuild_from_export(
    table: SilverTable, export: DataFrame, exported_at: datetime, lines: DataFrame
) -> None:
    """Rebuild the table from an event store export plus the changes made since the export.

    Exported events with an unparseable ``created_at`` have no day partition; see ``read_undated``.
    """
    parsed_export = evaluate_once(
        export, event_timestamp=times.floor_epoch_millis("created_at")
    )
    base_df = parsed_export.where("event_timestamp IS NOT NULL").selectExpr(
        "id",
        *changes.IMAGE_COLUMNS,
        "event_timestamp",
        "'INSERT' AS event_name",
        "'export' AS origin",
    )
    changes_df = (
        changes.parse_valid_records(lines)
        .where(col("event_timestamp") >= unix_millis(lit(exported_at)))
        .selectExpr(*changes.CHANGE_KEY, *changes.IMAGE_COLUMNS, "'change' AS origin")
    )
    order_by = [
        expr("origin = 'change'"),
        *changes.change_order(),
        "event_id",
        "client_id",
    ]
    latest_df = last_per_key(
        changes_df.unionByName(base_df, allowMissingColumns=True), ["id"], order_by
    )
    undated_df = parsed_export.where("event_timestamp IS NULL").select(*EVENT_COLUMNS)
    write_batch(undated_df, f"{table.path}/_undated", generate_run_id("rebuild"))
    table.replace_all(silver.from_changes(latest_df, datetime.now(UTC)))


def read_quarantined(table: SilverTable) -> DataFrame:
    """Read the raw fragments quarantined while loading ``table``, with their occurrence counts."""
    schema = "piece string, error_type string, pieces bigint"
    return read_batches(table.spark, f"{table.path}/_unusable", schema)


def read_undated(table: SilverTable) -> DataFrame:
    """Read the exported events that rebuilds skipped because ``created_at`` was unparseable."""
    return read_batches(table.spark, f"{table.path}/_undated", EVENTS)


def _apply_latest_changes(
    table: SilverTable,
    lines: DataFrame,
    write_fn: Callable[[DataFrame], object],
    honour_deletes: bool,
    batch_id: str | None = None,
) -> MergeCounts:
    """Parse ``lines`` once, write the latest change per id, and quarantine invalid fragments."""
    batch_id = batch_id or generate_run_id("build")
    fragments = changes.parse_lines(lines.select("line_text"))
    with staged(
        changes.compact_changes(fragments, honour_deletes), **ZSTD_PARQUET_OPTIONS
    ) as compacted_df:
        latest_df = silver.from_changes(
            compacted_df.where("id IS NOT NULL"), datetime.now(UTC)
        )
        invalid_df = compacted_df.where("error_type IS NOT NULL").select(
            "piece", "error_type", "pieces"
        )
        totals = compacted_df.selectExpr(
            "coalesce(sum(if(error_type IS NULL, pieces, 0)), 0)",
            "coalesce(sum(if(error_type IS NULL, 0, pieces)), 0)",
            f"count_if(id IS NOT NULL AND NOT {changes.IS_DELETE})",
        )
        counts, *_ = run_concurrently(
            table.spark,
            lambda: MergeCounts(*totals.first()),
            lambda: write_fn(latest_df),
            lambda: write_batch(
                invalid_df.hint("rebalance"), f"{table.path}/_unusable", batch_id
            ),
        )
    logger.info("folded %s into %s: %s", batch_id, table.path, counts)
    return counts


def _upsert_rows(table: SilverTable, incoming: DataFrame) -> None:
    """Upsert staged rows (one per id), replacing existing rows only with newer versions."""
    if not table.partitions():
        table.append(incoming)
        return

    index = table.id_index()
    is_indexed = table.note == _INDEXED
    if is_indexed:
        candidate_partitions = index.rows_for(incoming, incoming.count()).select(
            "partition"
        )
        existing_df = table.read(_distinct_values(candidate_partitions))
    else:
        existing_df = table.read()
    existing_versions = (
        existing_df.join(incoming.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(
            F.max(silver.precedence()).alias("held"),
            collect_set(table.partition_name()).alias("held_in"),
        )
    )
    is_newer = col("held").isNull() | (silver.precedence() > col("held"))
    with staged(
        incoming.join(existing_versions, "id", "left").where(is_newer).drop("held")
    ) as upserts:
        index_columns = ["id", table.partition_name().alias("partition")]
        index_entries = upserts.select(index_columns)
        if not is_indexed:
            index_entries = index_entries.union(existing_df.select(index_columns))
        old_and_new_partitions = array_append(
            coalesce("held_in", array()), table.partition_name()
        )
        # Update the index before the table: stale entries are harmless, but missing ones are not.
        affected_partitions, _ = run_concurrently(
            table.spark,
            lambda: _distinct_values(upserts.select(explode(old_and_new_partitions))),
            lambda: (
                index.append(index_entries)
                if is_indexed
                else index.replace_all(index_entries)
            ),
        )
        if affected_partitions:
            retained_df = table.read(affected_partitions).join(
                upserts.select("id"), "id", "left_anti"
            )
            table.replace(
                retained_df.unionByName(upserts.select(retained_df.columns)),
                affected_partitions,
                _INDEXED,
            )
    index.compact_when_due()


def _distinct_values(partitions: DataFrame) -> set[str]:
    """Collect a column of partition names into a set; there are at most two per calendar day."""
    return {row[0] for row in partitions.distinct().collect()}
