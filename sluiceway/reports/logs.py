"""Reports on the handler's audit log. ``log`` is always the result of ``audit.parse_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    percentile_approx,
    spark_partition_id,
    struct,
    timestamp_micros,
    to_date,
    when,
)

from sluiceway.operators.keyed import lookup
from sluiceway.operators.percentiles import percentile, build_ranked_histogram
from sluiceway.operators.reuse import materialize
from sluiceway.operators.totals import with_grand_total
from sluiceway.operators.validation import with_envelope
from sluiceway.schemas import EVENT_KEY

PERCENTILES = (50, 95, 99)

# Approximate percentiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000

BURST_GAP_MICROS = 5 * 60 * 1_000_000
BURST_MIN_RETRIES = 3


def summarize_processing_times(log: DataFrame) -> DataFrame:
    """Summarize processing time per day, event type and status, with exact percentiles."""
    group_keys = ["log_day", "event_type", "status"]
    records = log.withColumn("log_day", to_date("logged_at"))
    return (
        build_ranked_histogram(records, group_keys, "duration_ms")
        .groupBy(*group_keys)
        .agg(
            expr("sum(weight) AS records"),
            expr("max(total) AS timed"),
            expr(
                "try_divide(sum(double(duration_ms) * weight), max(total)) AS mean_ms"
            ),
            *(
                percentile("duration_ms", percent).alias(f"p{percent}_ms")
                for percent in PERCENTILES
            ),
            F.max("duration_ms").alias("max_ms"),
        )
    )


def estimate_times_by_client(log: DataFrame) -> DataFrame:
    """Estimate processing time percentiles per client and overall (null ``client_id``)."""
    quantiles = [percent / 100 for percent in PERCENTILES]
    return with_grand_total(
        log.where("duration_ms IS NOT NULL"),
        [["client_id"]],
        count("duration_ms").alias("timed"),
        percentile_approx("duration_ms", quantiles, RANK_ACCURACY).alias("found"),
    ).selectExpr(
        "client_id",
        "timed",
        *(
            f"double(found[{i}]) AS p{percent}_ms"
            for i, percent in enumerate(PERCENTILES)
        ),
    )


def build_attempt_history(log: DataFrame) -> DataFrame:
    """Summarize each message's attempts: ordered decisions, total duration and final status."""
    sort_keys = ["logged_at", "entry_id"]
    attempts = log.where("message_id IS NOT NULL").selectExpr(
        "message_id",
        *sort_keys,
        "1L AS attempts",
        "logged_at AS first_at",
        "coalesce(decision, 'NONE') AS decisions",
        "status",
        "status = 'FAILED' AS has_failed",
        "coalesce(duration_ms, 0) AS total_ms",
    )

    def aggregate(df: DataFrame, *group_keys: str) -> DataFrame:
        sorted_attempts = (
            f"sort_array(collect_list(struct({', '.join(sort_keys)}, decisions)))"
        )
        return (
            df.groupBy(*group_keys)
            .agg(
                expr("sum(attempts) AS attempts"),
                expr("min(first_at) AS first_at"),
                expr(f"array_join({sorted_attempts}.decisions, '>') AS decisions"),
                F.max(struct(*sort_keys, "status")).alias("last"),
                expr("bool_or(has_failed) AS has_failed"),
                expr("try_sum(total_ms) AS total_ms"),
            )
            .select("*", "last.*")
        )

    # Pre-aggregate within range partitions to limit skew: for a message with many attempts, the
    # final task receives only the concatenated decisions and partial totals, not every record.
    partitioned = attempts.repartitionByRange("message_id", *sort_keys).withColumn(
        "stretch", spark_partition_id()
    )
    return aggregate(
        aggregate(partitioned, "message_id", "stretch"), "message_id"
    ).selectExpr(
        "message_id",
        "attempts",
        "first_at",
        "logged_at AS last_at",
        "decisions",
        "status AS last_status",
        "status = 'SUCCESS' AND has_failed AS recovered",
        "total_ms",
    )


def find_lost_events(
    log: DataFrame, stored_events: DataFrame, dead_letters: DataFrame
) -> DataFrame:
    """Find logged events that should be in the store or the dead-letter queue but are missing."""
    logged_events = (
        log.where("client_id != '' AND event_id != ''")
        .groupBy(*EVENT_KEY)
        .agg(
            expr("bool_or(decision <=> 'ACK') AS was_acked"),
            expr("count(*) AS records"),
            expr("max(struct(logged_at, entry_id, decision)) AS last"),
        )
    )
    dlq_keys = (
        with_envelope(dead_letters).selectExpr(*EVENT_KEY, "true AS is_dead").distinct()
    )
    return (
        logged_events.join(stored_events, EVENT_KEY, "left_anti")
        .join(dlq_keys, EVENT_KEY, "left")
        .where("was_acked OR is_dead IS NULL")
        .selectExpr(
            *EVENT_KEY,
            "if(was_acked, 'acked_not_stored', 'unaccounted') AS finding",
            "records",
            "last.logged_at AS last_logged_at",
            "last.decision AS last_decision",
        )
    )


def find_retry_bursts(log: DataFrame) -> DataFrame:
    """Sessionize each client's retries into bursts with gaps of at most five minutes.

    All retries in a five-minute bucket belong to the same burst, so the window runs over buckets.
    The number of buckets is bounded by the time range, regardless of the client's volume.
    """
    bucket_keys = ["client_id", "slot"]
    retries = materialize(
        log.where("decision = 'RETRY'")
        .selectExpr(
            "client_id", "message_id", "duration_ms", "unix_micros(logged_at) AS micros"
        )
        .withColumn("slot", expr(f"micros - pmod(micros, {BURST_GAP_MICROS})"))
    )
    window = Window.partitionBy("client_id").orderBy("slot")
    continues_burst = col("first") - lag("last").over(window) <= BURST_GAP_MICROS
    bursts = (
        retries.groupBy(*bucket_keys)
        .agg(F.min("micros").alias("first"), F.max("micros").alias("last"))
        .withColumn("opening", when(continues_burst, None).otherwise(col("first")))
        .select(
            *bucket_keys,
            timestamp_micros(F.max("opening").over(window)).alias("started_at"),
        )
    )
    return (
        lookup(retries, bursts, bucket_keys)
        .groupBy("client_id", "started_at")
        .agg(
            expr("timestamp_micros(max(micros)) AS ended_at"),
            expr("count(*) AS retries"),
            expr("count(DISTINCT message_id) AS messages"),
            expr("max(duration_ms) AS max_duration_ms"),
        )
        .where(col("retries") >= BURST_MIN_RETRIES)
    )
