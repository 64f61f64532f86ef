"""Reports that profile the structure of stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.contracts import Registry
from sluiceway.functions import jsons
from sluiceway.functions.sql import is_in, switch
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import evaluate_once, materialize
from sluiceway.operators.silver import get_current_payloads
from sluiceway.operators.validation import with_document


def detect_schema_drift(silver: DataFrame, registry: Registry) -> DataFrame:
    """Find top-level payload fields that are not declared in the contract."""
    declared = {
        contract.event_type: is_in("name", contract.properties) for contract in registry
    }
    undeclared = f"filter(names, name -> NOT {switch('event_type', declared, 'false')})"
    payloads = get_current_payloads(silver, registry.event_types)
    # Also count each event once under a null field name to get the total per event type.
    counts = materialize(
        evaluate_once(payloads, names=f"map_keys({jsons.parse_object('payload')})")
        .withColumn(
            "member_name", expr(f"explode(array_append({undeclared}, string(NULL)))")
        )
        .groupBy("event_type", "member_name")
        .agg(
            expr("count(*) AS event_count"),
            expr("count(DISTINCT client_id) AS client_count"),
            expr("min(event_date) AS first_seen"),
            expr("max(event_date) AS last_seen"),
        )
    )
    totals = counts.where("member_name IS NULL").selectExpr(
        "event_type", "event_count AS total"
    )
    return lookup(
        counts.where("member_name IS NOT NULL"), totals, ["event_type"]
    ).selectExpr(
        "event_type",
        "member_name",
        "event_count",
        "event_count / total AS event_share",
        "client_count",
        "first_seen",
        "last_seen",
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile every path and JSON type in the payloads at any depth; array indices become ``*``."""
    nodes = jsons.flatten_nodes("document", "payload")
    path_and_type = (
        f"struct(node.path AS path, {jsons.kind('node.value')} AS json_type)"
    )
    # Flag the first of each (path, type) pair in a payload's sorted list to count the event once.
    flagged = (
        "struct(one.path, one.json_type, NOT one <=> get(shapes, no - 1) AS is_first)"
    )
    return (
        evaluate_once(
            with_document(events, "payload").where("document IS NOT NULL"),
            shapes=f"sort_array(transform({nodes}, node -> {path_and_type}))",
        )
        .selectExpr(
            "event_type",
            "client_id",
            f"inline(transform(shapes, (one, no) -> {flagged}))",
        )
        .groupBy("event_type", "path", "json_type")
        .agg(
            expr("count(*) AS value_count"),
            expr("count_if(is_first) AS event_count"),
            expr("count(DISTINCT client_id) AS client_count"),
        )
    )
