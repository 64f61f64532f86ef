"""Validate queue messages against their contracts, in both batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.contracts import Registry
from sluiceway.functions import envelope, jsons
from sluiceway.operators.reuse import evaluate_once

ROUTING_FIELDS = ("client_id", "event_id", "event_type")

# Whether a validated message can be written to the store, which requires a non-empty event id.
IS_STORABLE = "verdict = 'valid' AND event_id != ''"


def with_envelope(messages: DataFrame) -> DataFrame:
    """Add the routing fields from the message attributes set by the producer."""
    fields = (f"{envelope.attribute(name)} AS {name}" for name in ROUTING_FIELDS)
    return messages.selectExpr("*", *fields)


def deduplicate_messages(deliveries: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate by ``message_id``. Delivery is at-least-once, and duplicates are identical.

    Input that is already partitioned by ``partition_cols``, which must be derived from the message
    id, is not shuffled again.
    """
    return deliveries.dropDuplicates([*partition_cols, "message_id"])


def with_document(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Parse ``json_col`` into ``document``, which is null unless it is exactly one JSON value."""
    return evaluate_once(df, document=jsons.parse(json_col))


def with_verdict(
    df: DataFrame, registry: Registry, json_col: str = "body"
) -> DataFrame:
    """Validate each row against its ``event_type`` contract, adding ``document`` and ``verdict``."""
    return evaluate_once(
        with_document(df, json_col), verdict=registry.verdict("document", json_col)
    )


def validate_messages(messages: DataFrame, registry: Registry) -> DataFrame:
    """Add the routing fields and the ``verdict`` to every row, without a shuffle."""
    return with_verdict(with_envelope(messages), registry).drop("document")


def validate_and_deduplicate(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Return deduplicated messages with their routing fields and ``verdict``.

    Validation runs before deduplication, so a report that does not need the message bodies
    never shuffles them.
    """
    return deduplicate_messages(validate_messages(deliveries, registry))
