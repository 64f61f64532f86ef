"""Row-by-row reference models for payload schema analysis and banking reports."""

import math
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

from tests.models import values
from tests.models.intake import load_live_registry
from tests.models.lake import current_rows
from tests.models.values import (
    count,
    distinct,
    group_by,
    kind,
    select_columns,
    get_nested_string,
)

ACCOUNT = "ACCOUNT_CREATED"
TRANSACTION = "TRANSACTION_AUTHORIZED"
CARD = "CARD_ISSUED"
CREDIT = "CREDIT_ANALYSIS_APPROVED"

TEXT_FIELDS = (
    "transaction_id account_id customer_id card_id method transaction_type product_type"
)


def to_cents(amount):
    if kind(amount) != "number" or abs(amount) >= 10**12:
        return None
    return int(Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP) * 100)


def risk_score(score):
    return (
        int(score)
        if kind(score) == "number" and 0 <= score <= 1000 and score % 1 == 0
        else None
    )


@cache
def readable(tables):
    """Return current silver rows whose payload is a JSON object, oldest first."""
    rows = []
    for row in sorted(
        current_rows(tables), key=lambda row: (row["event_timestamp"], row["id"])
    ):
        payload = values.decode_object(row["payload"], parse_float=Decimal)
        if payload is not None:
            text_fields = {
                name: get_nested_string(payload, name) for name in TEXT_FIELDS.split()
            }
            rows.append({**row, **text_fields, "members": payload})
    return rows


def events(tables, event_type, required_columns=""):
    return [
        row
        for row in readable(tables)
        if row["event_type"] == event_type
        and None not in select_columns(row, required_columns).values()
    ]


def summarize_occurrences(rows):
    return {
        "client_count": distinct(rows, "client_id"),
        "first_seen": min(row["event_date"] for row in rows),
        "last_seen": max(row["event_date"] for row in rows),
    }


def typed_event_tables(tables):
    registry = load_live_registry(tables)
    null_values = dict.fromkeys(
        ["string_value", "number_value", "integer_value", "boolean_value"]
    )
    for row in readable(tables):
        for name, value in row["members"].items():
            declared_type = values.get_nested(
                registry, row["event_type"], "properties", name, "type"
            )
            is_single_type_list = (
                isinstance(declared_type, list) and len(declared_type) == 1
            )
            match declared_type[0] if is_single_type_list else declared_type, kind(
                value
            ):
                case ("string", "string") | ("boolean", "boolean"):
                    typed_value = {f"{kind(value)}_value": value}
                case "number", "number" if math.isfinite(Decimal(value)):
                    typed_value = {"number_value": float(value)}
                case "integer", "number" if (
                    -(2**63) <= value < 2**63 and value % 1 == 0
                ):
                    typed_value = {"integer_value": int(value)}
                case _:
                    continue
            yield {
                **select_columns(row, "id event_type"),
                "field_name": name,
                **null_values,
                **typed_value,
            }


def payload_schema_drift(tables):
    for event_type, schema in load_live_registry(tables).items():
        event_rows = events(tables, event_type)
        declared_fields = values.get_nested(schema, "properties") or {}
        for name in {name for row in event_rows for name in row["members"]} - set(
            declared_fields
        ):
            rows = [row for row in event_rows if name in row["members"]]
            yield {
                "event_type": event_type,
                "member_name": name,
                "event_count": len(rows),
                "event_share": len(rows) / len(event_rows),
                **summarize_occurrences(rows),
            }


def payload_field_profile(tables):
    def walk_json(value, path):
        yield {"path": path, "json_type": kind(value)}
        for name, member in value.items() if isinstance(value, dict) else []:
            yield from walk_json(member, values.append_json_pointer(path, name))
        for item in value if isinstance(value, list) else []:
            yield from walk_json(item, f"{path}/*")

    node_rows = [
        {**event, **node, "event_no": event_no}
        for event_no, event in enumerate(tables.stored_events)
        if (value := values.decode(event["payload"])) is not values.INVALID_JSON
        for node in walk_json(value, "")
    ]
    for rows in group_by(node_rows, "event_type path json_type").values():
        yield {
            **select_columns(rows[0], "event_type path json_type"),
            "value_count": len(rows),
            "event_count": distinct(rows, "event_no"),
            "client_count": distinct(rows, "client_id"),
        }


def draft_contracts(tables):
    for event_type, rows in group_by(tables.stored_events, "event_type").items():
        decoded = (
            values.decode_object(row["payload"], parse_int=float) for row in rows
        )
        payloads = [payload for payload in decoded if payload is not None]
        for name in {name for payload in payloads for name in payload}:
            field_values = [payload[name] for payload in payloads if name in payload]
            numbers = [value for value in field_values if kind(value) == "number"]
            finite_numbers = list(filter(math.isfinite, numbers))
            number_type = (
                "integer"
                if all(number.is_integer() for number in numbers)
                else "number"
            )
            json_types = {
                kind(value).replace("number", number_type) for value in field_values
            }
            is_enum = (
                json_types == {"string"}
                and len(field_values) >= 20
                and len(set(field_values)) <= 8
            )
            yield {
                "event_type": event_type,
                "member_name": name,
                "present": len(field_values),
                "is_required": len(field_values) == len(payloads),
                "json_types": ",".join(sorted(json_types)),
                "allowed_values": (
                    "|".join(sorted(set(field_values))) if is_enum else None
                ),
                "least_number": min(finite_numbers, default=None),
                "greatest_number": max(finite_numbers, default=None),
            }


@cache
def typed_transactions(tables):
    rows = []
    for event in events(tables, TRANSACTION, "transaction_id account_id method"):
        row = {
            **select_columns(
                event, "id transaction_id account_id transaction_type method"
            ),
            "client_id": event["client_id"] or "",
            "amount_cents": to_cents(event["members"].get("amount")),
            "occurred_at": values.instant(event["members"].get("timestamp")),
        }
        if None not in row.values() and row["transaction_type"] in ("CREDIT", "DEBIT"):
            rows.append(row)
    rows.sort(key=lambda row: (row["occurred_at"], row["id"]))
    first_ids = {
        row["id"] for row in values.deduplicate(rows, "client_id transaction_id")
    }
    return [{**row, "is_first": row["id"] in first_ids} for row in rows]


def transactions(tables, **filters):
    return [
        row
        for row in typed_transactions(tables)
        if count([row], is_first=True, **filters)
    ]


def total(rows, transaction_type):
    return sum(
        row["amount_cents"]
        for row in rows
        if row["transaction_type"] == transaction_type
    )


def net(rows):
    return total(rows, "CREDIT") - total(rows, "DEBIT")


def daily_transaction_totals(tables):
    all_transactions = transactions(tables)
    rollup_groups = {
        **group_by(
            all_transactions, lambda row: (row["occurred_at"].date(), row["method"])
        ),
        **group_by(all_transactions, lambda row: (row["occurred_at"].date(), None)),
        (None, None): all_transactions,
    }
    for (day, method), rows in rollup_groups.items():
        yield {
            "transaction_day": day,
            "method": method,
            "transaction_count": len(rows),
            "accounts": distinct(rows, "account_id"),
            "credit_cents": total(rows, "CREDIT"),
            "debit_cents": total(rows, "DEBIT"),
            "net_cents": net(rows),
        }


def account_running_balance(tables):
    for rows in group_by(transactions(tables), "account_id").values():
        for row_number, row in enumerate(rows, 1):
            rows_with_age = [
                (row["occurred_at"] - other["occurred_at"], other) for other in rows
            ]
            window_rows = [
                other
                for age, other in rows_with_age
                if timedelta(0) <= age < timedelta(hours=24)
            ]
            yield {
                **select_columns(row, "id account_id occurred_at"),
                "signed_cents": net([row]),
                "balance_cents": net(rows[:row_number]),
                "debit_cents_24h": total(window_rows, "DEBIT"),
            }


def repeated_transactions(tables):
    content_columns = "account_id transaction_type method amount_cents occurred_at"
    for rows in group_by(
        typed_transactions(tables), "client_id transaction_id"
    ).values():
        if len(rows) > 1:
            yield {
                **select_columns(rows[0], "client_id transaction_id"),
                "event_count": len(rows),
                "first_id": rows[0]["id"],
                "surplus_cents": sum(row["amount_cents"] for row in rows[1:]),
                "conflicting": len(group_by(rows, content_columns)) > 1,
            }


def top_accounts_per_client(tables):
    debits = transactions(tables, transaction_type="DEBIT")
    debits_by_client_month = group_by(
        debits, lambda row: (row["client_id"], row["occurred_at"].date().replace(day=1))
    )
    for (client_id, month_start), rows in debits_by_client_month.items():
        debits_by_account = group_by(rows, "account_id")
        ranked_accounts = sorted(
            debits_by_account,
            key=lambda account: (-total(debits_by_account[account], "DEBIT"), account),
        )
        for rank, account_id in enumerate(ranked_accounts[:3], 1):
            yield {
                "client_id": client_id,
                "month_start": month_start,
                "place": rank,
                "account_id": account_id,
                "debit_cents": total(debits_by_account[account_id], "DEBIT"),
                "debits": len(debits_by_account[account_id]),
                "client_debit_cents": total(rows, "DEBIT"),
            }


def card_spend_against_limit(tables):
    holders_by_account = group_by(
        events(tables, ACCOUNT, "account_id customer_id"), "account_id"
    )
    analyses = group_by(
        events(tables, CREDIT, "customer_id"), "customer_id product_type"
    )
    for row in transactions(tables, transaction_type="DEBIT", method="CREDIT_CARD"):
        customer_id = next(
            (holder["customer_id"] for holder in holders_by_account[row["account_id"]]),
            None,
        )
        approved_at = limit_cents = None
        for analysis in analyses[customer_id, "CREDIT_CARD"]:
            approved_cents = to_cents(analysis["members"].get("approved_limit"))
            if (
                approved_cents is not None
                and analysis["event_date"] <= row["occurred_at"]
            ):
                approved_at = analysis["event_date"]
                limit_cents = approved_cents
        yield {
            **select_columns(row, "id amount_cents"),
            "customer_id": customer_id,
            "approved_at": approved_at,
            "limit_cents": limit_cents,
            "over_limit": (
                None if limit_cents is None else row["amount_cents"] > limit_cents
            ),
        }


def group_activity_by_account(tables):
    rows = [
        row
        for name in (ACCOUNT, TRANSACTION, CARD)
        for row in events(tables, name, "account_id")
    ]
    return group_by(rows, "account_id")


def orphan_account_references(tables):
    for account_id, rows in group_activity_by_account(tables).items():
        if not count(rows, event_type=ACCOUNT):
            yield {
                "account_id": account_id,
                "transaction_events": count(rows, event_type=TRANSACTION),
                "card_events": count(rows, event_type=CARD),
                **summarize_occurrences(rows),
            }


def account_activation_funnel(tables):
    accounts = []
    for rows in group_activity_by_account(tables).values():
        opened_at = min(
            (row["event_date"] for row in rows if row["event_type"] == ACCOUNT),
            default=None,
        )
        if opened_at is None:
            continue
        window_rows = [
            row
            for row in rows
            if opened_at <= row["event_date"] < opened_at + timedelta(days=30)
        ]
        card_times, transaction_times = (
            [
                row["event_date"]
                for row in window_rows
                if row["event_type"] == event_type
            ]
            for event_type in (CARD, TRANSACTION)
        )
        accounts.append(
            {
                "cohort_week": opened_at.date() - timedelta(days=opened_at.weekday()),
                "accounts": 1,
                "with_card": bool(card_times),
                "with_transaction": bool(transaction_times),
                "card_then_transaction": bool(card_times)
                and any(time >= min(card_times) for time in transaction_times),
            }
        )
    steps = ("accounts", "with_card", "with_transaction", "card_then_transaction")
    for week, rows in group_by(accounts, "cohort_week").items():
        yield {
            "cohort_week": week,
            **{step: sum(row[step] for row in rows) for step in steps},
        }


def customer_overview(tables):
    accounts_by_customer = group_by(
        events(tables, ACCOUNT, "customer_id"), "customer_id"
    )
    analyses_by_customer = group_by(
        events(tables, CREDIT, "customer_id"), "customer_id"
    )
    cards_by_account = group_by(events(tables, CARD, "card_id"), "account_id")
    transactions_by_account = group_by(transactions(tables), "account_id")
    for customer_id in {*accounts_by_customer, *analyses_by_customer}:
        accounts = {row["account_id"] for row in accounts_by_customer[customer_id]} - {
            None
        }
        customer_transactions = [
            row for account in accounts for row in transactions_by_account[account]
        ]
        analyses = analyses_by_customer[customer_id]
        yield {
            "customer_id": customer_id,
            "accounts": len(accounts),
            "cards": len(
                {
                    row["card_id"]
                    for account in accounts
                    for row in cards_by_account[account]
                }
            ),
            "transaction_count": len(customer_transactions),
            "net_cents": net(customer_transactions),
            "analyses": len(analyses),
            "risk_score": (
                risk_score(analyses[-1]["members"].get("risk_score"))
                if analyses
                else None
            ),
        }


def credit_risk_bands(tables):
    approvals = [
        {**row, "band_start": min(score // 100 * 100, 900), "limit": float(limit)}
        for row in events(tables, CREDIT, "product_type customer_id")
        if (score := risk_score(row["members"].get("risk_score"))) is not None
        and to_cents(limit := row["members"].get("approved_limit")) is not None
    ]
    for rows in group_by(approvals, "product_type band_start").values():
        limits = [row["limit"] for row in rows]
        yield {
            **select_columns(rows[0], "product_type band_start"),
            "analyses": len(rows),
            "customers": distinct(rows, "customer_id"),
            "total_limit": sum(limits),
            "mean_limit": sum(limits) / len(limits),
            "max_limit": max(limits),
        }


def linked_customer_groups(tables):
    edges = events(tables, ACCOUNT, "account_id customer_id")
    by_customer = group_by(edges, "customer_id")
    by_account = group_by(edges, "account_id")
    unvisited = set(by_customer)
    while unvisited:
        component, accounts, frontier = set(), set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            adjacent_accounts = {
                row["account_id"]
                for customer in frontier
                for row in by_customer[customer]
            }
            frontier = {
                row["customer_id"]
                for account in adjacent_accounts - accounts
                for row in by_account[account]
            }
            frontier -= component
            accounts |= adjacent_accounts
        unvisited -= component
        for customer_id in component:
            yield {
                "customer_id": customer_id,
                "group_id": min(component),
                "group_customers": len(component),
                "group_accounts": len(accounts),
            }
