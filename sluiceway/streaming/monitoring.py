"""Streaming service metrics. Late data is never dropped; each micro-batch publishes its updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_trunc, expr, timestamp_micros, window
from pyspark.sql.streaming import StreamingQuery

from sluiceway.contracts import Registry
from sluiceway.operators import changes
from sluiceway.operators.audit import parse_log_lines
from sluiceway.operators.keyed import last_per_key, lookup
from sluiceway.operators.reuse import materialize
from sluiceway.operators.temporal import min_within_radius
from sluiceway.operators.triage import outcome_counts, receive_once
from sluiceway.parallel import run_concurrently
from sluiceway.schemas import EVENT_KEY
from sluiceway.sources.batches import read_batches, write_batch
from sluiceway.sources.partitioned import PartitionedTable
from sluiceway.sources.workspace import staged
from sluiceway.streaming.intake import validate_stream
from sluiceway.streaming.runtime import (
    deduplicate_stream,
    publish_batch,
    start_foreach_batch,
    start_publishing,
)

# Minimum sample size (receives in a one-hour window) required to raise an alert.
ALERT_MIN_RECORDS = 5

# Maximum time difference between an acknowledgement and a matching INSERT record.
MATCH_TOLERANCE_MICROS = 60_000_000

_COUNTER_COLUMNS = (
    "received",
    "unmarshal_errors",
    "processed",
    "retried",
    "sent_to_dlq",
)
_FAILURE_WINDOWS_SCHEMA = (
    "window_start timestamp, records bigint, failed bigint, retries bigint, "
    "max_duration_ms bigint, alert boolean"
)
_MATCHES_SCHEMA = "client_id string, event_id string, micros bigint, entry_id bigint, landed_at timestamp"
_OBSERVATIONS_SCHEMA = f"{_MATCHES_SCHEMA}, day_no bigint"
_DAY_MICROS = 86_400_000_000


def start_outcome_counters(
    deliveries: DataFrame,
    registry: Registry,
    faults: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count first delivery attempts by outcome and ``sent_at`` minute, appending per-batch increments."""

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        outcomes_df = receive_once(batch_df, faults)
        minute = date_trunc("minute", "sent_at").alias("minute_start")
        publish_batch(
            outcomes_df.groupBy(minute).agg(*outcome_counts()), path, batch_id
        )

    validated_df = validate_stream(deliveries, registry, "sent_at", "event_id")
    return start_foreach_batch(validated_df, process_batch, checkpoint, interval)


def read_outcome_counters(spark: SparkSession, path: str) -> DataFrame:
    """Return the per-minute counters as of the last committed batch."""
    schema = ", ".join(
        ["minute_start timestamp", *(f"{name} bigint" for name in _COUNTER_COLUMNS)]
    )
    increments = read_batches(spark, path, schema)
    return increments.groupBy("minute_start").agg(
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)
    )


def start_failure_alerts(
    log_lines: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Flag one-hour windows, sliding every 15 minutes, in which most receives failed."""
    records = parse_log_lines(log_lines).select(
        "entry_id", "logged_at", "status", "decision", "duration_ms"
    )
    window_stats = (
        deduplicate_stream(records, ["entry_id"])
        .groupBy(window("logged_at", "1 hour", "15 minutes"))
        .agg(
            expr("count(*) AS records"),
            expr("count_if(status = 'FAILED') AS failed"),
            expr("count_if(decision = 'RETRY') AS retries"),
            expr("max(duration_ms) AS max_duration_ms"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            f"records >= {ALERT_MIN_RECORDS} AND failed * 2 > records AS alert",
        )
    )
    return start_publishing(window_stats, path, checkpoint, interval, "update")


def read_failure_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Return the latest update for each window, identified by the highest record count."""
    updates = read_batches(spark, path, _FAILURE_WINDOWS_SCHEMA).drop("batch")
    return last_per_key(updates, ["window_start"], ["records"])


def start_lake_latency(
    log_lines: DataFrame,
    change_lines: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Match log acknowledgements with change feed INSERT records, regardless of arrival order.

    A stream-stream join would keep unbounded state for both inputs and produce every pair for a
    hot key. Instead, both sides are appended to an observations table, and each micro-batch
    processes only the observations close in time to its own.
    """
    acks_df = (
        parse_log_lines(log_lines)
        .where("decision = 'ACK' AND NOT is_duplicate")
        .selectExpr(*EVENT_KEY, "unix_micros(logged_at) AS micros", "entry_id")
    )
    inserts_df = (
        changes.parse_valid_records(change_lines)
        .where("event_name = 'INSERT'")
        .selectExpr(
            *EVENT_KEY, "event_timestamp * 1000 AS micros", "arrived_at AS landed_at"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        observations = PartitionedTable(
            spark, f"{path}/sightings", _OBSERVATIONS_SCHEMA, ["day_no"]
        )
        dated_df = batch_df.distinct().withColumn(
            "day_no", expr(f"micros DIV {_DAY_MICROS}")
        )
        with staged(dated_df) as staged_df:
            matches = _find_earliest_arrivals(
                _get_candidate_observations(staged_df, observations)
            )
            # A replayed batch appends duplicate observations, which does not affect the matches.
            run_concurrently(
                spark,
                lambda: write_batch(matches, f"{path}/matches", batch_id),
                lambda: observations.append(staged_df),
            )

    combined_df = acks_df.unionByName(inserts_df, allowMissingColumns=True)
    return start_foreach_batch(combined_df, process_batch, checkpoint, interval)


def read_lake_latency(spark: SparkSession, path: str) -> DataFrame:
    """Return the earliest lake arrival and latency per acknowledgement, null if not yet landed."""
    return (
        read_batches(spark, f"{path}/matches", _MATCHES_SCHEMA)
        .groupBy("entry_id", *EVENT_KEY, timestamp_micros("micros").alias("logged_at"))
        .agg(F.min("landed_at").alias("landed_at"))
        .selectExpr(
            "*", "unix_millis(landed_at) - unix_millis(logged_at) AS latency_ms"
        )
    )


def _get_candidate_observations(
    batch_df: DataFrame, history: PartitionedTable
) -> DataFrame:
    """Union a batch with earlier observations that may match, listing only relevant day partitions."""
    bounds_sql = (
        f"array(micros - {MATCH_TOLERANCE_MICROS}, micros + {MATCH_TOLERANCE_MICROS})"
    )
    days = batch_df.selectExpr(
        f"explode(transform({bounds_sql}, time -> time DIV {_DAY_MICROS}))"
    ).distinct()
    bucket_sql = f"micros DIV {MATCH_TOLERANCE_MICROS}"
    time_buckets = batch_df.selectExpr(
        *EVENT_KEY, f"explode(sequence({bucket_sql} - 1, {bucket_sql} + 1)) AS slot"
    )
    candidates = history.read([f"day_no={day}" for (day,) in days.collect()])
    candidates = candidates.withColumn("slot", expr(bucket_sql))
    nearby_df = lookup(
        candidates, time_buckets.distinct(), [*EVENT_KEY, "slot"], "left_semi"
    ).drop("slot")
    return materialize(nearby_df.unionByName(batch_df).drop("day_no"))


def _find_earliest_arrivals(observations: DataFrame) -> DataFrame:
    return min_within_radius(
        observations.where("entry_id IS NOT NULL").select(
            *EVENT_KEY, "micros", "entry_id"
        ),
        observations.where("entry_id IS NULL"),
        EVENT_KEY,
        col("micros"),
        col("micros"),
        "landed_at",
        MATCH_TOLERANCE_MICROS,
    )
