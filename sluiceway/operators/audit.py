"""Audit records: one JSON line per delivery attempt, written by triage and read by log reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluiceway.contracts import Registry
from sluiceway.functions import jsons
from sluiceway.operators.reuse import evaluate_once
from sluiceway.operators.triage import RedeliveryPolicy

AUDIT_MESSAGE = "message processed"

AUDIT_RECORDS = (
    "time timestamp, level string, msg string, duration_ms bigint, message_id string, "
    "client_id string, event_id string, event_type string, processing_decision string, "
    "status string, error string, dynamodb_error string, is_idempotency_error boolean, "
    "is_retryable boolean, sent_to_dlq boolean, error_sending_to_dlq string, receive_no int, "
    "reason string, redeliver boolean, outcome string, settled_at timestamp, "
    "rule_path string, rule_keyword string"
)

_ERROR_SQL = """CASE reason
    WHEN 'malformed' THEN 'the body is not one JSON value'
    WHEN 'unknown_type' THEN concat('no contract for event type "', event_type, '"')
    WHEN 'invalid' THEN concat(
        'the payload breaks the contract "', event_type, '": ',
        broken.keyword, ' at "', broken.path, '"')
    WHEN 'store_retryable' THEN concat('the store is unavailable (', store_error, ')')
    WHEN 'store_fatal' THEN concat('the store refused the write (', store_error, ')')
    WHEN 'empty_key' THEN 'the event id is empty'
END"""
_SEND_ERROR_SQL = (
    "if(decision = 'TO_DLQ', concat('send failed (', dlq_error, ')'), NULL)"
)


def get_first_violations(validated_df: DataFrame, registry: Registry) -> DataFrame:
    """Return each invalid message's id, with its first contract violation as ``broken``."""
    invalid_df = validated_df.where("verdict = 'invalid'")
    return invalid_df.selectExpr(
        "message_id", f"{registry.first_violation('body')} AS broken"
    )


def build_audit_records(
    attempts: DataFrame, duration_ms: int, policy: RedeliveryPolicy = RedeliveryPolicy()
) -> DataFrame:
    """Build a record for every delivery attempt. Requires ``stored`` and ``broken`` columns."""
    return attempts.selectExpr(
        f"{policy.time_of('receive_no')} AS time",
        "if(decision = 'ACK', 'INFO', 'ERROR') AS level",
        f"'{AUDIT_MESSAGE}' AS msg",
        f"{duration_ms}L AS duration_ms",
        "message_id",
        "client_id",
        "event_id",
        "event_type",
        "if(reason = 'malformed', NULL, decision) AS processing_decision",
        "if(decision = 'ACK', 'SUCCESS', 'FAILED') AS status",
        f"{_ERROR_SQL} AS error",
        "if(reason IN ('store_retryable', 'store_fatal'), store_error, NULL) AS dynamodb_error",
        "decision = 'ACK' AND NOT stored AS is_idempotency_error",
        "reason = 'store_retryable' AS is_retryable",
        "decision = 'TO_DLQ' AS sent_to_dlq",
        f"{_SEND_ERROR_SQL} AS error_sending_to_dlq",
        "receive_no",
        "if(decision = 'ACK', if(stored, 'stored', 'duplicate'), reason) AS reason",
        "redeliver",
        "outcome",
        "settled_at",
        "broken.path AS rule_path",
        "broken.keyword AS rule_keyword",
    )


def get_final_outcomes(audit_records: DataFrame) -> DataFrame:
    """Return each message's final outcome and settlement time from all its audit records."""
    return audit_records.where("outcome IS NOT NULL").selectExpr(
        "message_id",
        "client_id",
        "event_id",
        "receive_no AS receives",
        "outcome",
        "if(outcome = 'ACK', 'accepted', reason) AS reason",
        "settled_at",
        "reason = 'stored' AS stored",
    )


def with_log_fields(log_lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Filter to audit records and extract the given JSON fields as ``members``. Keeps duplicates."""
    fields_expr = jsons.fields(jsons.parse("line_text"), ["msg", *field_names])
    return evaluate_once(log_lines, members=fields_expr).where(
        f"{jsons.string('members.msg')} = '{AUDIT_MESSAGE}'"
    )


def parse_log_lines(log_lines: DataFrame) -> DataFrame:
    """Parse the audit records in ``log_lines`` into typed columns, keeping duplicates."""
    audit_records = with_log_fields(
        log_lines, [member for member, _ in _LOG_COLUMN_PARSERS.values()]
    )
    typed_exprs = (
        f"{parser(f'members.{member}')} AS {column}"
        for column, (member, parser) in _LOG_COLUMN_PARSERS.items()
    )
    return audit_records.selectExpr("entry_id", "logged_at", *typed_exprs)


def parse_log(log_lines: DataFrame) -> DataFrame:
    """Parse audit records into typed rows, deduplicating lines shipped more than once."""
    return parse_log_lines(log_lines).dropDuplicates(["entry_id"])


def _text_or_empty(value: str) -> str:
    return f"coalesce({jsons.string(value)}, '')"


def _duration(value: str) -> str:
    return f"nullif(greatest({jsons.integer_literal(value)}, -1), -1)"


def _is_true(value: str) -> str:
    return f"coalesce({jsons.boolean(value)}, false)"


def _is_text(value: str) -> str:
    return f"coalesce({jsons.is_string(value)}, false)"


# Maps each typed log column to its source JSON member and parser.
_LOG_COLUMN_PARSERS = {
    "message_id": ("message_id", jsons.string),
    "client_id": ("client_id", _text_or_empty),
    "event_id": ("event_id", _text_or_empty),
    "event_type": ("event_type", _text_or_empty),
    "status": ("status", _text_or_empty),
    "decision": ("processing_decision", jsons.string),
    "error": ("error", jsons.string),
    "duration_ms": ("duration_ms", _duration),
    "is_duplicate": ("is_idempotency_error", _is_true),
    "is_retryable": ("is_retryable", _is_true),
    "sent_to_dlq": ("sent_to_dlq", _is_true),
    "dlq_send_failed": ("error_sending_to_dlq", _is_text),
}
