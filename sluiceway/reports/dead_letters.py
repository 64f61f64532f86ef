"""Reports on the dead-letter queue, whose messages do not include a failure reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from sluiceway.contracts import Registry
from sluiceway.functions import envelope
from sluiceway.operators.audit import parse_log_lines
from sluiceway.operators.keyed import lookup
from sluiceway.operators.temporal import as_of_join
from sluiceway.operators.validation import (
    deduplicate_messages,
    validate_and_deduplicate,
)
from sluiceway.schemas import EVENT_KEY

# A logged error matches a dead-letter message if it is within this interval of its sent_at.
ERROR_MATCH_WINDOW = "INTERVAL 5 MINUTES"


def peek(dead_letters: DataFrame, limit: int = 5) -> DataFrame:
    """Return the oldest ``limit`` messages with all their attributes and the queue ``depth``.

    Ranking uses only the timestamp and id, which avoids shuffling the other messages' bodies.
    """
    messages = dead_letters.select("sent_at", "message_id").distinct()
    oldest = (
        messages.orderBy("sent_at", "message_id")
        .limit(limit)
        .selectExpr("posexplode(sort_array(collect_list(struct(sent_at, message_id))))")
        .selectExpr("pos + 1 AS place", "col.message_id")
    )
    contents = dead_letters.join(broadcast(oldest), "message_id").selectExpr(
        "place",
        "message_id",
        "sent_at",
        "body",
        f"{envelope.attribute_text()} AS attribute_text",
    )
    return deduplicate_messages(contents).withColumn(
        "depth", messages.agg(count("*")).scalar()
    )


def diagnose(
    dead_letters: DataFrame,
    registry: Registry,
    log_lines: DataFrame,
    stored_events: DataFrame,
) -> DataFrame:
    """Return each message's verdict, its key's last logged error, and whether the key is stored."""
    messages = validate_and_deduplicate(dead_letters, registry).select(
        "message_id", *EVENT_KEY, "event_type", "verdict", "sent_at"
    )
    errors = (
        parse_log_lines(log_lines)
        .where("error IS NOT NULL AND event_id != ''")
        .selectExpr(*EVENT_KEY, "struct(logged_at, entry_id, error) AS logged")
        .distinct()
    )
    cutoff = expr(f"sent_at + {ERROR_MATCH_WINDOW}")
    enriched = as_of_join(
        messages, errors, EVENT_KEY, cutoff, col("logged.logged_at"), "logged"
    )
    stored_keys = stored_events.selectExpr(*EVENT_KEY, "true AS is_stored")
    return lookup(enriched, stored_keys, EVENT_KEY).selectExpr(
        "message_id",
        *EVENT_KEY,
        "event_type",
        "verdict",
        f"if(logged.logged_at >= sent_at - {ERROR_MATCH_WINDOW}, logged.error, NULL) AS last_error",
        "is_stored IS NOT NULL AS in_store",
    )
