"""Reports on queue traffic and triage outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_trunc, to_date

from sluiceway.contracts import Registry
from sluiceway.functions import envelope
from sluiceway.functions.sql import digest, is_in
from sluiceway.operators import triage
from sluiceway.operators.keyed import lookup
from sluiceway.operators.ordered import running_sum, scan_in_order
from sluiceway.operators.reuse import materialize
from sluiceway.operators.totals import with_grand_total
from sluiceway.operators.validation import (
    deduplicate_messages,
    validate_messages,
    with_envelope,
)
from sluiceway.schemas import EVENT_KEY

HEAVY_HITTER_SHARE = 0.005

# Resend delay buckets, each with its exclusive upper bound in seconds.
DELAY_BANDS = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}


def build_commands(deliveries: DataFrame) -> DataFrame:
    """Flatten each message into a command with routing fields, composite id and payload."""
    commands = with_envelope(deliveries).selectExpr(
        "message_id",
        "client_id",
        "event_id",
        "event_type",
        f"{envelope.composite_id()} AS id",
        f"{envelope.payload()} AS payload",
        "sent_at",
    )
    return deduplicate_messages(commands)


def count_outcomes(receives: DataFrame) -> DataFrame:
    """Count receives by outcome per client and event type, plus a grand total with both null."""
    return with_grand_total(
        receives, [["client_id", "event_type"]], *triage.outcome_counts()
    )


def summarize_store_errors(faults: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize each store error code: its retry decision and the messages and clients affected."""
    store_faults = (
        faults.where("callee = 'STORE'")
        .selectExpr(
            "message_id", "receive_no", "coalesce(error_code, '') AS error_code"
        )
        .distinct()
    )
    clients = with_envelope(deliveries).select("message_id", "client_id").distinct()
    retryable = triage.is_retryable("error_code")
    return (
        store_faults.join(clients, "message_id")
        .groupBy(
            "error_code",
            F.expr(f"{retryable} AS retryable"),
            F.expr(f"if({retryable}, 'RETRY', 'TO_DLQ') AS decision"),
        )
        .agg(
            F.expr("count(*) AS faults"),
            F.expr("count(DISTINCT message_id) AS messages"),
            F.expr("count(DISTINCT nullif(client_id, '')) AS client_count"),
        )
    )


def compute_backlog(final_outcomes: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Compute sent, acked and dead-lettered counts and both queue depths per active minute.

    ``dead_letters`` is the content of the DLQ before the messages in ``final_outcomes`` arrived.
    """
    counts_by_minute = (
        final_outcomes.selectExpr(
            "stack(2, sent_at, 'SENT', settled_at, outcome) AS (time, step)"
        )
        .groupBy(date_trunc("minute", "time").alias("minute_start"))
        .agg(
            F.expr("count_if(step = 'SENT') AS sent"),
            F.expr("count_if(step = 'ACK') AS acked"),
            F.expr("count_if(step NOT IN ('SENT', 'ACK')) AS dead_lettered"),
        )
    )
    running_totals = scan_in_order(
        counts_by_minute,
        [],
        ["minute_start"],
        in_flight=running_sum(F.expr("sent - acked - dead_lettered")),
        dlq_depth=running_sum("dead_lettered"),
    )
    initial_dlq_depth = dead_letters.agg(count_distinct("message_id")).scalar()
    return running_totals.withColumn("dlq_depth", col("dlq_depth") + initial_dlq_depth)


def summarize_sender_quality(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Summarize the rejection rate, reasons and most rejected event type per sender and day."""
    messages = (
        validate_messages(deliveries, registry)
        .groupBy(
            "message_id",
            "sender_id",
            to_date("sent_at").alias("sent_day"),
            "event_type",
            "verdict",
            F.expr("client_id = '' OR event_id = '' AS is_keyless"),
        )
        .agg(count("*").alias("deliveries"))
    )
    count_exprs = {
        "messages": "count(*)",
        "extra_deliveries": "sum(deliveries - 1)",
        "malformed_count": "count_if(verdict = 'malformed')",
        "unknown_type_count": "count_if(verdict = 'unknown_type')",
        "invalid_count": "count_if(verdict = 'invalid')",
        "keyless_count": "count_if(is_keyless)",
    }
    counts_by_type = messages.groupBy("sender_id", "sent_day", "event_type").agg(
        *(F.expr(expr).alias(name) for name, expr in count_exprs.items()),
        F.expr("count_if(verdict != 'valid') AS refused"),
    )
    rejection_sort_key = "if(refused > 0, struct(-refused, event_type), NULL)"
    return counts_by_type.groupBy("sender_id", "sent_day").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        F.expr("sum(refused) / sum(messages) AS refused_share"),
        F.expr(f"min_by(event_type, {rejection_sort_key}) AS worst_type"),
    )


def find_heavy_hitters(
    deliveries: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find the clients that account for at least ``min_share`` of all deliveries.

    The first pass uses ``2 / min_share`` counters to find candidates, with no false negatives. The
    second counts only those candidates, so state size is independent of client cardinality.
    """
    clients = with_envelope(deliveries).select("client_id")
    candidates = clients.freqItems(["client_id"], min_share / 2).first()[0]
    return (
        clients.groupBy(
            F.expr(f"if({is_in('client_id', candidates)}, client_id, NULL) AS client")
        )
        .agg(count("*").alias("deliveries"))
        .agg(
            F.expr("collect_list(struct(client AS client_id, deliveries)) AS counted"),
            F.expr("sum(deliveries) AS total_deliveries"),
        )
        .selectExpr("inline(counted)", "total_deliveries")
        .where(
            f"client_id IS NOT NULL AND deliveries >= {min_share} * total_deliveries"
        )
    )


def summarize_resend_delays(deliveries: DataFrame) -> DataFrame:
    """Summarize the delay between an event's first message and each resend, by resending sender.

    ``within`` is the smallest bucket (second, minute, hour or day) that exceeds the delay, or
    ``longer``. It shows what a short deduplication window would miss. ``changed`` counts resends
    whose payload differs from the original; the store ignores those changes.
    """
    messages = materialize(
        with_envelope(deliveries)
        .where("event_id != ''")
        .withColumn("text", F.expr(digest(envelope.payload())))
        .select(*EVENT_KEY, "message_id", "sender_id", "sent_at", "text")
        .distinct()
    )
    resent_events = (
        messages.groupBy(*EVENT_KEY)
        .agg(
            F.expr("min(struct(sent_at, message_id, text)) AS first"),
            F.expr("count(*) AS sends"),
        )
        .where("sends > 1")
    )
    bucket_cases = " ".join(
        f"WHEN delay_ms < {seconds * 1000} THEN '{name}'"
        for name, seconds in DELAY_BANDS.items()
    )
    return (
        lookup(messages, resent_events, EVENT_KEY, "inner")
        .where("message_id != first.message_id")
        .withColumn(
            "delay_ms", F.expr("timestampdiff(MILLISECOND, first.sent_at, sent_at)")
        )
        .groupBy(
            "sender_id", F.expr(f"CASE {bucket_cases} ELSE 'longer' END AS within")
        )
        .agg(
            F.expr("count(*) AS resends"),
            F.expr("count_if(text != first.text) AS changed"),
            F.expr("max(delay_ms) AS max_delay_ms"),
        )
    )
