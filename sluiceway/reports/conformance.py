"""Reports on the contract conformance of messages and stored events."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, regexp_replace

from sluiceway.contracts import Contract, Registry, compiler, files, policies
from sluiceway.contracts.keywords import Schema
from sluiceway.functions import jsons
from sluiceway.functions.sql import is_in, literal, switch, text_array
from sluiceway.operators.reuse import evaluate_once
from sluiceway.operators.validation import (
    deduplicate_messages,
    validate_and_deduplicate,
    with_document,
    with_envelope,
    with_verdict,
)

# A name beyond this edit distance from every registered type is treated as a new type, not a typo.
MAX_TYPO_DISTANCE = 3

_CLIENT_COUNT = "count(DISTINCT nullif(client_id, '')) AS client_count"


def violations(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Return one row per message, JSON Pointer and failing schema keyword."""
    all_violations = _explode_violations(deliveries, registry)
    return all_violations.select(
        "message_id", "path", "keyword", "event_type"
    ).distinct()


def summarize_violations(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Summarize violations per sender and rule, with the latest message as an example.

    Numeric path segments are replaced with ``*``, so all elements of an array are grouped together.
    """
    group_keys = ["sender_id", "event_type", "path", "keyword"]
    return (
        _explode_violations(deliveries, registry)
        .withColumn("path", regexp_replace("path", r"/[0-9]+(?=/|\z)", "/*"))
        .select(*group_keys, "message_id", "client_id", "sent_at")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS messages"),
            expr(_CLIENT_COUNT),
            expr("min(sent_at) AS first_sent_at"),
            expr("max(sent_at) AS last_sent_at"),
            expr(
                "max_by(message_id, struct(sent_at, message_id)) AS example_message_id"
            ),
        )
    )


def find_format_violations(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Find strings in valid messages that violate their declared date or date-time format."""
    checked = evaluate_once(
        _parse_documents(deliveries), findings=registry.bad_formats("document")
    )
    # Format violations are rare, so filter first and validate only the affected messages.
    candidates = checked.where("size(findings) > 0")
    return (
        evaluate_once(candidates, verdict=registry.verdict("document", "body"))
        .where("verdict = 'valid'")
        .selectExpr("message_id", "event_type", "inline(findings)")
        .groupBy("message_id", "path", "event_type", "found")
        .agg(F.min("keyword").alias("format_name"))
        .select("message_id", "path", "event_type", "format_name", "found")
    )


def usage(
    deliveries: DataFrame, stored_events: DataFrame, registry: Registry
) -> DataFrame:
    """Count messages, rejections and stored events per contract, including unused contracts."""
    traffic = (
        validate_and_deduplicate(deliveries, registry)
        .groupBy("event_type")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(verdict = 'valid') AS valid_count"),
            expr("count_if(verdict = 'invalid') AS invalid_count"),
            expr("count_if(verdict = 'malformed') AS malformed_count"),
            expr(_CLIENT_COUNT),
            expr("max(sent_at) AS last_sent_at"),
        )
    )
    stored_counts = stored_events.groupBy("event_type").agg(
        count("*").alias("stored_count")
    )
    registered_types = stored_events.sparkSession.sql(
        f"SELECT explode({text_array(registry.event_types)}) AS event_type"
    )
    return (
        registered_types.join(traffic, "event_type", "left")
        .join(stored_counts, "event_type", "left")
        .fillna(0)
        .withColumn("registry_size", lit(len(registry)).cast("bigint"))
    )


def find_unknown_types(deliveries: DataFrame, registry: Registry) -> DataFrame:
    """Summarize well-formed messages per unregistered type and suggest a close registered type."""

    def normalize(column: str) -> str:
        return f"translate(trim({column}), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"

    known = registry.event_types
    distance = f"levenshtein({normalize('event_type')}, {normalize('name')})"
    candidates = (
        f"transform({text_array(known)}, name -> struct({distance} AS distance, name))"
    )
    unknown = with_document(
        with_envelope(deliveries).where(f"NOT {is_in('event_type', known)}")
    )
    by_type = (
        deduplicate_messages(unknown.where("document IS NOT NULL").drop("document"))
        .groupBy("event_type")
        .agg(
            expr("count(*) AS messages"),
            expr("count(DISTINCT sender_id) AS senders"),
            expr("min(sent_at) AS first_sent_at"),
            expr("max(sent_at) AS last_sent_at"),
        )
    )
    return evaluate_once(by_type, nearest=f"array_min({candidates})").selectExpr(
        *by_type.columns,
        f"if(nearest.distance <= {MAX_TYPO_DISTANCE}, nearest.name, NULL) AS suggestion",
    )


def compute_change_impact(
    deliveries: DataFrame, old: Registry, new: Registry
) -> DataFrame:
    """Count messages and clients per event type and verdict under the old and new registries."""
    validated = evaluate_once(
        with_document(with_envelope(deliveries)),
        old_verdict=old.verdict("document", "body"),
        new_verdict=new.verdict("document", "body"),
    )
    return (
        deduplicate_messages(validated.drop("document"))
        .groupBy("event_type", "old_verdict", "new_verdict")
        .agg(
            expr("count(*) AS messages"),
            expr(_CLIENT_COUNT),
            expr("min(message_id) AS example_message_id"),
        )
    )


def evaluate_draft_contracts(
    deliveries: DataFrame, contract_files: DataFrame
) -> DataFrame:
    """Evaluate each valid draft contract against well-formed messages of its type in one pass."""
    spark = deliveries.sparkSession
    entries = files.loadable_entries(contract_files)
    drafts = [entry for entry in entries.collect() if files.is_valid(entry.schema_json)]
    checks = defaultdict(list)
    for draft_no, draft in enumerate(drafts, 1):
        schema = Contract.parse(spark, draft.event_type, draft.schema_json).schema
        checks[draft.event_type].append(
            f"{draft_no}, {compiler.conforms(schema, 'document')}"
        )
    by_type = {
        event_type: f"map({', '.join(pairs)})" for event_type, pairs in checks.items()
    }

    evaluated = evaluate_once(
        _parse_documents(deliveries).where(is_in("event_type", by_type)),
        overflows=jsons.has_overflow("body"),
        results=switch("event_type", by_type, "CAST(NULL AS map<int, boolean>)"),
    )
    draft_stats = (
        deduplicate_messages(evaluated.select("message_id", "overflows", "results"))
        .selectExpr(
            "message_id", "overflows", "explode(results) AS (draft_no, conforms)"
        )
        .withColumn("passes", expr("conforms AND NOT overflows"))
        .groupBy("draft_no")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(passes) AS passed"),
            expr("min(if(passes, NULL, message_id)) AS first_failed_message_id"),
        )
    )
    draft_keys = text_array(f"{draft.entry_no} {draft.file_name}" for draft in drafts)
    numbered_drafts = entries.selectExpr(
        "file_name",
        "entry_no",
        "event_type",
        f"array_position({draft_keys}, concat_ws(' ', entry_no, file_name)) AS draft_no",
    ).where("draft_no > 0")
    return (
        numbered_drafts.join(draft_stats, "draft_no", "left").drop("draft_no").fillna(0)
    )


def evaluate_policies(
    deliveries: DataFrame, registry: Registry, policies_by_name: Mapping[str, Schema]
) -> DataFrame:
    """Evaluate each policy against every well-formed message of a registered type."""
    spark = deliveries.sparkSession
    checks = (
        f"{literal(name)}, {policies.compile_policy(spark, name, policy, registry, 'document')}"
        for name, policy in policies_by_name.items()
    )
    evaluated = evaluate_once(
        _parse_documents(deliveries).where(is_in("event_type", registry.event_types)),
        verdict=registry.verdict("document", "body"),
        overflows=jsons.has_overflow("body"),
        results=f"CAST(map({', '.join(checks)}) AS map<string, boolean>)",
    )
    return (
        deduplicate_messages(evaluated.drop("document"))
        .selectExpr("*", "explode(results) AS (policy, obeys)")
        .selectExpr(
            "message_id",
            "policy",
            "event_type",
            "obeys AND NOT overflows AS passes",
            "verdict = 'valid' AND NOT obeys AS newly_refused",
        )
    )


def find_rejected_events(stored_events: DataFrame, registry: Registry) -> DataFrame:
    """Find stored events that ``registry`` would reject, with the first violation for each."""
    rejected = with_verdict(stored_events, registry, "payload").where(
        "verdict != 'valid'"
    )
    findings = registry.violations("document", "payload")
    return evaluate_once(
        rejected,
        broken=f"if(verdict = 'invalid', sort_array({findings}), {compiler.NO_FINDINGS})",
    ).selectExpr(
        "client_id",
        "event_id",
        "event_type",
        "verdict",
        "bigint(size(broken)) AS violations",
        "get(broken, 0).path AS first_path",
        "get(broken, 0).keyword AS first_keyword",
    )


def _parse_documents(deliveries: DataFrame) -> DataFrame:
    return with_document(with_envelope(deliveries)).where("document IS NOT NULL")


def _explode_violations(deliveries: DataFrame, registry: Registry) -> DataFrame:
    registered = _parse_documents(deliveries).where(
        is_in("event_type", registry.event_types)
    )
    return registered.selectExpr(
        "*", f"inline({registry.violations('document', 'body')})"
    )
