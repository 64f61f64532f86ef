"""Event store reports: duplicates, id collisions, storage usage, and reconciliation with silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_trunc, expr, when

from sluiceway.contracts import Registry
from sluiceway.functions import envelope, times
from sluiceway.functions.sql import digest
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import evaluate_once, materialize
from sluiceway.operators.silver import get_current_rows
from sluiceway.operators.validation import IS_STORABLE, validate_messages, with_envelope
from sluiceway.schemas import EVENT_COLUMNS, EVENT_KEY


def find_duplicates(
    deliveries: DataFrame, registry: Registry, stored_events: DataFrame
) -> DataFrame:
    """Find storable messages with a duplicate event key and compare them with the original."""
    incoming = materialize(
        validate_messages(deliveries, registry)
        .where(IS_STORABLE)
        .withColumn("text", expr(digest(envelope.payload())))
        .select("message_id", *EVENT_KEY, "sent_at", "event_type", "text")
        .distinct()
    )
    # Stored events have a null sent_at, so they sort before every incoming message.
    existing = stored_events.selectExpr(
        *EVENT_KEY, "event_type", f"{digest('payload')} AS text"
    )
    duplicate_keys = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(*EVENT_KEY)
        .agg(
            expr("min(struct(sent_at, message_id, event_type, text)) AS kept"),
            expr("count(*) AS contenders"),
        )
        .where("contenders > 1")
    )
    return (
        lookup(incoming, duplicate_keys, EVENT_KEY, "inner")
        .where("NOT message_id <=> kept.message_id")
        .selectExpr(
            "message_id",
            *EVENT_KEY,
            "if(kept.message_id IS NULL, 'store', 'batch') AS found_in",
            "kept.message_id AS winner_message_id",
            "event_type = kept.event_type AS same_type",
            "text = kept.text AS same_payload",
        )
    )


def find_id_collisions(deliveries: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Find distinct keys that share a composite id, such as ``a#b`` + ``c`` and ``a`` + ``b#c``."""
    queued = with_envelope(deliveries).where("event_id != ''")
    # A composite id has one possible split per "#", so only keys containing "#" can collide. This
    # filters out most keys before the shuffle and bounds the size of each window partition.
    return (
        stored_events.selectExpr(*EVENT_KEY, "true AS is_stored")
        .unionByName(queued.selectExpr(*EVENT_KEY, "false AS is_stored"))
        .where("contains(client_id, '#') OR contains(event_id, '#')")
        .groupBy(*EVENT_KEY, expr(f"{envelope.composite_id()} AS id"))
        .agg(
            expr("bool_or(is_stored) AS in_store"),
            expr("bool_or(NOT is_stored) AS in_queue"),
        )
        .withColumn("keys_sharing", count("*").over(Window.partitionBy("id")))
        .where("keys_sharing > 1")
        .select(*EVENT_KEY, "id", "keys_sharing", "in_store", "in_queue")
    )


def reconcile_with_silver(stored_events: DataFrame, silver: DataFrame) -> DataFrame:
    """Find events that are missing from silver, exist only in silver, or differ from the store.

    An event newer than every row in silver is reported as ``not_yet_in_silver``, which is
    expected lag.
    """
    content_expr = (
        f"struct(client_id, event_id, event_type, {digest('payload')} AS payload)"
    )
    events = stored_events.selectExpr("id", "created_at", f"{content_expr} AS event")
    current_silver = materialize(get_current_rows(silver, f"{content_expr} AS copy"))

    mismatch_exprs = ", ".join(
        f"if(event.{name} <=> copy.{name}, NULL, '{name}')"
        for name in (*EVENT_KEY, "event_type", "payload")
    )
    watermark_millis = silver.agg(F.max("event_timestamp")).scalar()
    created_millis = expr(times.ceil_epoch_millis("created_at"))
    is_pending = created_millis > coalesce(watermark_millis, created_millis - 1)
    store_findings = (
        lookup(events, current_silver, ["id"])
        .withColumn(
            "differing",
            expr(f"if(copy IS NULL, NULL, concat_ws(',', {mismatch_exprs}))"),
        )
        .where("differing IS DISTINCT FROM ''")
        .select(
            "id",
            "event.client_id",
            "event.event_id",
            when(col("copy").isNotNull(), "differs")
            .when(is_pending, "not_yet_in_silver")
            .otherwise("missing_in_silver")
            .alias("finding"),
            "differing",
        )
    )
    silver_only = current_silver.join(
        stored_events.select("id").distinct(), "id", "left_anti"
    ).selectExpr("id", "copy.client_id", "copy.event_id", "'only_in_silver' AS finding")
    return store_findings.unionByName(silver_only, allowMissingColumns=True)


def summarize_usage_by_client(stored_events: DataFrame) -> DataFrame:
    """Summarize each client's storage usage and peak write minute.

    ``stored_bytes`` is the UTF-8 length of all six columns. Events with an unparseable
    ``created_at`` are excluded from the peak; ties are broken by the earliest minute.
    """
    size_expr = " + ".join(f"bigint(octet_length({name}))" for name in EVENT_COLUMNS)
    usage_by_minute = (
        evaluate_once(
            stored_events, created=times.parse_date_time("created_at"), bytes=size_expr
        )
        .groupBy("client_id", date_trunc("minute", "created").alias("minute"))
        .agg(
            expr("count(*) AS events"),
            expr("sum(bytes) AS bytes"),
            expr("max(bytes) AS largest"),
        )
    )
    return usage_by_minute.groupBy("client_id").agg(
        expr("sum(events) AS event_count"),
        expr("sum(bytes) AS stored_bytes"),
        expr("max(largest) AS largest_event_bytes"),
        expr(
            "min_by(minute, if(minute IS NULL, NULL, struct(-events, minute))) AS peak_minute"
        ),
        expr("max(if(minute IS NULL, 0, events)) AS peak_events"),
    )
