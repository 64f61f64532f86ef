"""Parse the four main banking event types from silver-layer JSON payloads into typed rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from sluiceway.functions import jsons, money, times
from sluiceway.functions.sql import let
from sluiceway.operators.keyed import first_per_key
from sluiceway.operators.reuse import evaluate_once
from sluiceway.operators.silver import get_current_payloads

ACCOUNT_CREATED = "ACCOUNT_CREATED"
TRANSACTION_AUTHORIZED = "TRANSACTION_AUTHORIZED"
CARD_ISSUED = "CARD_ISSUED"
CREDIT_ANALYSIS_APPROVED = "CREDIT_ANALYSIS_APPROVED"

# A transaction may be published under several event ids; deduplication keeps the earliest event.
TRANSACTION_KEY = ["client_id", "transaction_id"]
TRANSACTION_EVENT_ORDER = ["occurred_at", "id"]
TRANSACTION_FIELDS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "method",
    "amount_cents",
    "occurred_at",
)

IS_VALID_TRANSACTION = (
    " AND ".join(f"{name} IS NOT NULL" for name in TRANSACTION_FIELDS)
    + " AND transaction_type IN ('CREDIT', 'DEBIT')"
)
SIGNED_CENTS = "if(transaction_type = 'CREDIT', amount_cents, -amount_cents)"


def _parse_timestamp(value: str) -> str:
    return let(jsons.string(value), times.parse_date_time)


def _parse_cents(member: str, value: str) -> str:
    raw_fields = jsons.fields(jsons.parse_numbers_as_strings("payload"), [member])
    return money.to_cents(value, jsons.number_text(f"{raw_fields}.{member}"))


def _parse_risk_score(value: str) -> str:
    return let(
        jsons.whole_number(value),
        lambda score: f"if({score} >= 0 AND {score} <= 1000, int({score}), NULL)",
    )


# Maps each field to its JSON member and parser. Others default to the same-named string member.
_TYPED_FIELDS = {
    "amount_cents": ("amount", partial(_parse_cents, "amount")),
    "occurred_at": ("timestamp", _parse_timestamp),
    "approved_limit": ("approved_limit", money.amount),
    "limit_cents": ("approved_limit", partial(_parse_cents, "approved_limit")),
    "risk_score": ("risk_score", _parse_risk_score),
}


def with_typed_fields(payloads: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``is_object`` and typed ``fields``, each null if its JSON member is missing or invalid."""
    field_specs = {
        name: _TYPED_FIELDS.get(name, (name, jsons.string)) for name in fields
    }
    member_names = sorted({member for member, _ in field_specs.values()})
    parsed_df = evaluate_once(
        payloads, members=jsons.fields(jsons.parse("payload"), member_names)
    )
    typed_exprs = {
        name: parser(f"members.{member}")
        for name, (member, parser) in field_specs.items()
    }
    return evaluate_once(
        parsed_df, is_object="members IS NOT NULL", **typed_exprs
    ).drop("members")


def get_typed_events(
    silver: DataFrame, event_types: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return current events of the given types that have object payloads, with typed ``fields``."""
    typed_events = with_typed_fields(get_current_payloads(silver, event_types), fields)
    return typed_events.where("is_object").drop("payload", "is_object")


def filter_valid_transactions(typed_events: DataFrame) -> DataFrame:
    """Return the valid transaction events. Requires the ``TRANSACTION_FIELDS`` columns."""
    return typed_events.where(
        f"event_type = '{TRANSACTION_AUTHORIZED}' AND {IS_VALID_TRANSACTION}"
    ).selectExpr("id", "coalesce(client_id, '') AS client_id", *TRANSACTION_FIELDS)


def get_transaction_events(silver: DataFrame) -> DataFrame:
    """Return all valid transaction events in silver, without deduplicating transactions."""
    return filter_valid_transactions(
        get_typed_events(silver, [TRANSACTION_AUTHORIZED], TRANSACTION_FIELDS)
    )


def deduplicate_transactions(transaction_events: DataFrame) -> DataFrame:
    """Keep the earliest event for each transaction."""
    return first_per_key(transaction_events, TRANSACTION_KEY, TRANSACTION_EVENT_ORDER)


def get_transactions(silver: DataFrame) -> DataFrame:
    """Return the valid, deduplicated transactions in silver."""
    return deduplicate_transactions(get_transaction_events(silver))


def filter_account_holder_events(typed_events: DataFrame) -> DataFrame:
    """Return the account creation events that have both an account id and a customer id."""
    return typed_events.where(
        f"event_type = '{ACCOUNT_CREATED}' AND account_id IS NOT NULL AND customer_id IS NOT NULL"
    )
