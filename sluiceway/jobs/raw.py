"""Maintenance and replay jobs for the raw zone."""

from __future__ import annotations

from contextlib import ExitStack
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    xxhash64,
)

from sluiceway.functions import times
from sluiceway.operators import changes
from sluiceway.operators.bloom import prefilter_by_hash
from sluiceway.operators.keyed import first_per_key, lookup
from sluiceway.operators.ordered import lead, row_number, scan_in_order
from sluiceway.operators.reuse import evaluate_once, materialize
from sluiceway.parallel import run_concurrently
from sluiceway.schemas import DAY_COLUMNS
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import generate_run_id
from sluiceway.sources.hashed import BLOOM_FILTER_WORDS
from sluiceway.sources.partitioned import PartitionedTable
from sluiceway.sources.workspace import Workspace, staged

COMPACTED_FILE_BYTES = 256 * 1024 * 1024

# A record that has not arrived this long after its change is considered lost.
MAX_DELIVERY_DELAY = timedelta(days=3)

HISTORY_SCHEMA = (
    "id string, version_no bigint, event_name string, payload string, valid_from bigint, "
    "valid_to bigint, is_deleted boolean, is_current boolean, change_id string, valid_day date"
)

# History rows that match on these columns are identical.
_VERSION_COLUMNS = [
    "id",
    "version_no",
    "valid_from",
    "valid_to",
    "event_name",
    "change_id",
]


def drop_expired_partitions(
    workspace: Workspace,
    zone: str,
    today: date,
    retention_days: int = raw_zone.RETENTION_DAYS,
) -> list[date]:
    """Delete the expired daily partitions of a zone in ``workspace`` and return their dates.

    For external zones, ``raw_zone.find_expired_partitions`` lists what the owner can delete.
    """
    partition_dates = raw_zone.list_day_partitions(
        workspace.spark, workspace.path(zone)
    )
    expired = raw_zone.find_expired_partitions(partition_dates, today, retention_days)
    for partition in expired:
        workspace.remove(f"{zone}/{partition}")
    return [partition_dates[partition] for partition in expired]


def compact(
    lines: DataFrame,
    path: str,
    quarantine_path: str,
    target_file_bytes: int = COMPACTED_FILE_BYTES,
) -> DataFrame:
    """Deduplicate changes into a few large files per arrival date in a new zone at ``path``.

    Invalid fragments are quarantined. Returns one row per input date with
    ``files_before``, ``records`` (including duplicates) and ``bad_pieces``.
    """
    parsed = changes.parse_fragments(
        changes.split_lines(lines, keep_blank_lines=True)
    ).selectExpr(
        *changes.CHANGE_KEY,
        *changes.ARRIVAL_ORDER,
        "to_date(arrived_at) AS arrival_date",
        "file_name",
        "piece",
        "error_type",
    )
    with staged(parsed) as fragments:

        def write_records() -> DataFrame:
            daily_stats = materialize(
                fragments.groupBy("arrival_date").agg(
                    expr("count(DISTINCT file_name) AS files_before"),
                    expr("count_if(error_type IS NULL) AS records"),
                    expr("count(error_type, piece_no) AS bad_pieces"),
                    expr("sum(octet_length(piece)) AS bytes"),
                )
            )
            # Each (day, slot) goes to one task, so a day's file count scales with its size and
            # never exceeds its input file count. The broadcast has one row per calendar day.
            file_counts = daily_stats.selectExpr(
                "arrival_date",
                f"least(files_before, ceil(bytes / {target_file_bytes})) AS slots",
            )
            deduplicated = (
                changes.deduplicate_changes(
                    changes.filter_valid_records(fragments), "arrival_date", "piece"
                )
                .join(broadcast(file_counts), "arrival_date")
                .repartition(
                    "arrival_date", expr("pmod(xxhash64(line_id, piece_no), slots)")
                )
            )
            output = raw_zone.with_partition_columns(deduplicated).select(
                "piece", *DAY_COLUMNS
            )
            output.write.partitionBy(*DAY_COLUMNS).text(path)
            return daily_stats.drop("bytes")

        summary, _ = run_concurrently(
            lines.sparkSession,
            write_records,
            lambda: raw_zone.quarantine(
                fragments, quarantine_path, generate_run_id("compaction")
            ),
        )
    return summary


def backfill_lost_inserts(
    events: DataFrame,
    lines: DataFrame,
    lake_path: str,
    batch_id: str,
    max_delivery_delay: timedelta = MAX_DELIVERY_DELAY,
) -> None:
    """Backfill an INSERT record for each stored event that is expected in ``lines`` but missing.

    An event is expected if it was created between the first arrival and ``max_delivery_delay``
    before the last. Records that predate it belong to an earlier use of the id and are ignored.
    Backfilled records use ``created_at`` as their event time and land on the last arrival date.
    """
    arrival_range = lines.selectExpr(
        "unix_micros(min(arrived_at))", "unix_micros(max(arrived_at))"
    ).first()
    first_arrival, last_arrival = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in arrival_range
    )
    expected = evaluate_once(events, created=times.parse_date_time("created_at")).where(
        col("created").between(first_arrival, last_arrival - lit(max_delivery_delay))
    )
    last_seen = (
        changes.parse_valid_records(lines)
        .groupBy("id")
        .agg(F.max("event_timestamp").alias("heard_at"))
    )
    missing = lookup(expected, last_seen, ["id"]).where(
        "(heard_at >= unix_millis(created)) IS NOT TRUE"
    )
    records = changes.export_as_feed(missing).select(
        col("line_text").alias("piece"),
        last_arrival.alias("arrived_at"),
        lit(True).alias("is_object"),
    )
    raw_zone.land_batch(records, lake_path, batch_id)


def net_changes(
    spark: SparkSession, raw_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one upsert or delete per id for the records that arrived in the given date range."""
    change = struct(
        expr(changes.IS_DELETE).alias("removes"),
        "event_timestamp",
        "event_type",
        "payload",
    )
    return (
        changes.parse_valid_records(
            raw_zone.read_days(spark, raw_path, start_date, end_date)
        )
        .groupBy("id")
        .agg(
            max_by(change, struct(*changes.change_order())).alias("last"),
            count("*").alias("records"),
        )
        .selectExpr(
            "id",
            "if(last.removes, 'DELETE', 'UPSERT') AS operation",
            "last.event_timestamp",
            "if(last.removes, NULL, last.event_type) AS event_type",
            "if(last.removes, NULL, last.payload) AS payload",
            "records",
        )
    )


def update_history(lines: DataFrame, history_path: str) -> DataFrame:
    """Merge the changes in ``lines`` into the SCD Type 2 history table and return the table.

    Existing versions are retained even if their raw lines have expired. A late-arriving change
    is inserted in event-time order, and subsequent versions are renumbered. New versions are
    appended to the partition of their start date; a partition is rewritten only if the
    ``version_no`` or ``valid_to`` of one of its versions changes.
    """
    table = PartitionedTable(
        lines.sparkSession, history_path, HISTORY_SCHEMA, ["valid_day"]
    )
    records = changes.parse_valid_records(lines).select(
        *changes.CHANGE_KEY, "payload", *changes.ARRIVAL_ORDER
    )
    if not table.partitions():
        table.append(_assign_versions(records))
        return table.read()

    with ExitStack() as stack:
        incoming = stack.enter_context(staged(records))
        ids = incoming.select("id", xxhash64("id").alias("id_hash")).distinct()
        history = table.read().withColumn("id_hash", xxhash64("id"))
        existing = lookup(
            prefilter_by_hash(history, ids, "id_hash", BLOOM_FILTER_WORDS),
            ids,
            ["id"],
            "left_semi",
        )
        existing = stack.enter_context(staged(existing))
        existing_changes = existing.selectExpr(
            "id", "valid_from AS event_timestamp", "event_name", "change_id", "payload"
        )
        renumbered = _assign_versions(
            incoming.unionByName(existing_changes, allowMissingColumns=True)
        )
        renumbered = stack.enter_context(staged(renumbered))

        stale = lookup(existing, renumbered, _VERSION_COLUMNS, "left_anti")
        stale_partitions = [
            name
            for (name,) in stale.select(table.partition_name()).distinct().collect()
        ]
        unchanged = lookup(
            table.read(stale_partitions), stale, _VERSION_COLUMNS, "left_anti"
        )
        table.replace(
            unchanged.unionByName(
                lookup(renumbered, existing, _VERSION_COLUMNS, "left_anti")
            ),
            stale_partitions,
        )
    return table.read()


def _assign_versions(records: DataFrame) -> DataFrame:
    versions = first_per_key(records, changes.CHANGE_KEY, changes.ARRIVAL_ORDER).select(
        "id", "event_name", "payload", *changes.change_order()
    )
    return scan_in_order(
        versions,
        ["id"],
        ["event_timestamp", "name_rank", "change_id"],
        version_no=row_number(),
        valid_to=lead("event_timestamp"),
    ).selectExpr(
        "* EXCEPT (event_timestamp, name_rank)",
        "event_timestamp AS valid_from",
        "to_date(timestamp_millis(event_timestamp)) AS valid_day",
        f"{changes.IS_DELETE} AS is_deleted",
        f"valid_to IS NULL AND NOT {changes.IS_DELETE} AS is_current",
    )
