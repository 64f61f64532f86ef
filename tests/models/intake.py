"""Row-by-row reference implementations of contract, triage, event store and dead-letter queries."""

import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache

from tests.models import values
from tests.models.logs import parse_audit_logs
from tests.models.values import count, distinct, group_by, select_columns, deduplicate

RETRYABLE_ERROR_CODES = {
    "DeadlineExceeded",
    "NetworkTimeout",
    "ProvisionedThroughputExceeded",
    "RequestLimitExceeded",
    "Throttling",
    "InternalServerError",
}
REDELIVERY_DELAY = timedelta(seconds=30)
EXPORT_TIME = datetime(2025, 1, 7, tzinfo=UTC)


def key(row):
    return row["client_id"], row["event_id"]


def opened(message):
    attributes = dict(message["attributes"] or [])
    fields = {
        name: values.get_nested_string(attributes, name, "string_value") or ""
        for name in ("client_id", "event_id", "event_type")
    }
    return {
        **message,
        **fields,
        "id": "#".join(key(fields)),
        "payload": message["body"].strip(" \t\r\n"),
    }


def attribute_text(message):
    def format_attribute(name, entry):
        value = entry.get("string_value")
        if value is None:
            value = (entry.get("binary_value") or b"").hex().upper()
        return f"{name}={entry.get('data_type') or ''}:{value}"

    attributes = dict(message["attributes"] or [])
    return ";".join(
        format_attribute(name, attributes[name] or {}) for name in sorted(attributes)
    )


def load_live_registry(tables):
    return {
        row["event_type"]: values.decode_floats(row["schema_json"])
        for row in tables.event_contracts
    }


def parse_contract_entries(tables):
    for file in sorted(
        tables.contract_files, key=lambda file: (file["loaded_at"], file["file_name"])
    ):
        entries = values.decode_floats(file["file_text"])
        for entry_no, entry in enumerate(
            entries if isinstance(entries, list) else [], 1
        ):
            if (
                not values.get_nested_string(entry, "event_type")
                or "schema" not in entry
            ):
                break
            yield {**entry, "file_name": file["file_name"], "entry_no": entry_no}


def revised_registry(tables):
    return load_live_registry(tables) | {
        entry["event_type"]: entry["schema"] for entry in parse_contract_entries(tables)
    }


def validate_messages(deliveries, registry):
    messages = sorted(
        deduplicate(deliveries, "message_id"),
        key=lambda row: (row["sent_at"], row["message_id"]),
    )
    return [
        {**row, "verdict": values.verdict(registry, row["event_type"], row["body"])}
        for row in map(opened, messages)
    ]


@cache
def judged(tables):
    return validate_messages(tables.queue_messages, load_live_registry(tables))


def receive(message, receive_no, faults):
    attempt_key = (message["message_id"], receive_no)
    if message["verdict"] != "valid":
        reason = message["verdict"]
    elif (*attempt_key, "STORE") in faults:
        code = faults[*attempt_key, "STORE"][0]["error_code"]
        reason = "store_retryable" if code in RETRYABLE_ERROR_CODES else "store_fatal"
    else:
        reason = "accepted" if message["event_id"] else "empty_key"
    decision = {
        "accepted": "ACK",
        "malformed": "RETRY",
        "store_retryable": "RETRY",
    }.get(reason, "TO_DLQ")
    redeliver = (
        decision == "RETRY" or decision == "TO_DLQ" and (*attempt_key, "DLQ") in faults
    )
    return {**message, "reason": reason, "decision": decision, "redeliver": redeliver}


def mark_stored(rows, tables, should_write):
    stored_keys = set(map(key, tables.stored_events))
    for row in rows:
        stored = should_write(row) and key(row) not in stored_keys
        if stored:
            stored_keys.add(key(row))
        yield {**row, "stored": stored}


@cache
def first_receives(tables):
    faults = group_by(tables.call_faults, "message_id receive_no callee")
    received = [receive(message, 1, faults) for message in judged(tables)]
    return [
        {
            **row,
            "reason": (
                "stored"
                if row["stored"]
                else row["reason"].replace("accepted", "duplicate")
            ),
        }
        for row in mark_stored(received, tables, lambda row: row["decision"] == "ACK")
    ]


@cache
def settled(tables):
    faults = group_by(tables.call_faults, "message_id receive_no callee")
    rows = []
    for message in judged(tables):
        settled_at = message["sent_at"]
        for receive_no in (1, 2, 3):
            row = receive(message, receive_no, faults)
            if not row["redeliver"]:
                outcome = "ACK" if row["decision"] == "ACK" else "SENT_TO_DLQ"
                break
            settled_at = settled_at + REDELIVERY_DELAY
            outcome = "MOVED_TO_DLQ"
        rows.append(
            {
                **row,
                "receives": receive_no,
                "outcome": outcome,
                "settled_at": settled_at,
            }
        )
    rows.sort(key=lambda row: (row["settled_at"], row["message_id"]))
    return list(mark_stored(rows, tables, lambda row: row["outcome"] == "ACK"))


def simulate_conditional_puts(tables):
    valid_rows = [
        row for row in judged(tables) if row["verdict"] == "valid" and row["event_id"]
    ]
    return list(mark_stored(valid_rows, tables, lambda row: True))


def counters(rows):
    return {
        "received": len(rows),
        "unmarshal_errors": count(rows, reason="malformed"),
        "processed": count(rows, decision="ACK"),
        "retried": count(rows, reason="store_retryable"),
        "sent_to_dlq": count(rows, decision="TO_DLQ"),
    }


def minute(moment):
    return moment.replace(second=0, microsecond=0)


def envelope_extract(tables):
    return [
        select_columns(
            row, "message_id client_id event_id event_type id payload sent_at"
        )
        for row in judged(tables)
    ]


def validate_payloads(tables):
    return [
        select_columns(row, "message_id event_type verdict") for row in judged(tables)
    ]


def seed_contracts(tables):
    live_registry = load_live_registry(tables)
    latest_entries = {
        entry["event_type"]: entry for entry in parse_contract_entries(tables)
    }
    for event_type, schema in revised_registry(tables).items():
        if event_type not in latest_entries:
            effect = "untouched"
        elif event_type not in live_registry:
            effect = "added"
        else:
            effect = (
                "same" if values.same(schema, live_registry[event_type]) else "replaced"
            )
        source_file = values.get_nested(latest_entries, event_type, "file_name")
        yield {"event_type": event_type, "source_file": source_file, "effect": effect}


def contract_violations(tables):
    registry = load_live_registry(tables)
    return [
        {
            **select_columns(row, "message_id event_type"),
            "path": path,
            "keyword": keyword,
        }
        for row in judged(tables)
        if row["verdict"] == "invalid"
        for path, keyword in values.find_payload_violations(
            registry[row["event_type"]], row["body"]
        )
    ]


def check_payload_policies(tables):
    def has_no_empty_values(value):
        children = value.values() if isinstance(value, dict) else value
        is_container = isinstance(value, dict | list)
        return value not in (None, "", [], {}) and (
            not is_container or all(map(has_no_empty_values, children))
        )

    registry = load_live_registry(tables)
    strict_keywords = {"unevaluatedProperties": False, "unevaluatedItems": False}
    for row in (
        row for row in judged(tables) if row["verdict"] in ("valid", "invalid")
    ):
        body = row["body"]
        contract = registry[row["event_type"]]
        results = {
            "declared_only": not values.find_payload_violations(
                {"allOf": [contract], **strict_keywords}, body
            ),
            "nothing_empty": has_no_empty_values(values.decode(body))
            and not values.has_numeric_overflow(body),
        }
        for policy, passes in results.items():
            outcome = {
                "passes": passes,
                "newly_refused": row["verdict"] == "valid" and not passes,
            }
            yield {
                **select_columns(row, "message_id event_type"),
                "policy": policy,
                **outcome,
            }


def violation_summary(tables):
    messages = {row["message_id"]: row for row in judged(tables)}
    violations = [
        {
            **messages[row["message_id"]],
            **row,
            "path": re.sub(r"/\d+(?![^/])", "/*", row["path"]),
        }
        for row in contract_violations(tables)
    ]
    group_columns = "sender_id event_type path keyword"
    for rows in group_by(violations, group_columns).values():
        yield {
            **select_columns(rows[0], group_columns),
            "messages": distinct(rows, "message_id"),
            "client_count": distinct(rows, "client_id", without=[""]),
            "first_sent_at": rows[0]["sent_at"],
            "last_sent_at": rows[-1]["sent_at"],
            "example_message_id": rows[-1]["message_id"],
        }


def resend_delay_profile(tables):
    delay_buckets = [
        (name, timedelta(**{f"{name}s": 1}))
        for name in ("second", "minute", "hour", "day")
    ]
    resends = []
    for first, *duplicates in group_by(
        [row for row in judged(tables) if row["event_id"]], key
    ).values():
        for row in duplicates:
            delay = row["sent_at"] - first["sent_at"]
            bucket = next(
                (name for name, bound in delay_buckets if delay < bound), "longer"
            )
            changed = row["payload"] != first["payload"]
            resends.append(
                {**row, "delay": delay, "within": bucket, "changed": changed}
            )
    for rows in group_by(resends, "sender_id within").values():
        yield {
            **select_columns(rows[0], "sender_id within"),
            "resends": len(rows),
            "changed": count(rows, changed=True),
            "max_delay_ms": max(row["delay"] for row in rows)
            // timedelta(milliseconds=1),
        }


def client_storage_usage(tables):
    for client_id, events in group_by(tables.stored_events, "client_id").items():
        sizes = [len("".join(event.values()).encode()) for event in events]
        timestamps = sorted(
            filter(None, (values.instant(event["created_at"]) for event in events))
        )
        peak_minute, peak_events = next(
            iter(Counter(map(minute, timestamps)).most_common(1)), (None, 0)
        )
        yield {
            "client_id": client_id,
            "event_count": len(events),
            "stored_bytes": sum(sizes),
            "largest_event_bytes": max(sizes),
            "peak_minute": peak_minute,
            "peak_events": peak_events,
        }


def format_violations(tables):
    registry = load_live_registry(tables)
    return [
        {
            **select_columns(row, "message_id event_type"),
            "path": path,
            "format_name": name,
            "found": value,
        }
        for row in judged(tables)
        if row["verdict"] == "valid"
        for path, name, value in set(
            values.bad_formats(registry[row["event_type"]], values.decode(row["body"]))
        )
    ]


def contract_usage(tables):
    messages_by_type = group_by(judged(tables), "event_type")
    for event_type in load_live_registry(tables):
        rows = messages_by_type[event_type]
        yield {
            "event_type": event_type,
            "messages": len(rows),
            **{
                f"{name}_count": count(rows, verdict=name)
                for name in ("valid", "invalid", "malformed")
            },
            "client_count": distinct(rows, "client_id", [""]),
            "last_sent_at": max((row["sent_at"] for row in rows), default=None),
            "stored_count": count(tables.stored_events, event_type=event_type),
            "registry_size": len(tables.event_contracts),
        }


def unknown_event_types(tables):
    def normalize(name):
        return "".join(
            char.upper() if char.isascii() else char for char in name.strip(" ")
        )

    @cache
    def levenshtein(left, right):
        if not left or not right:
            return len(left + right)
        return min(
            levenshtein(left[1:], right) + 1,
            levenshtein(left, right[1:]) + 1,
            levenshtein(left[1:], right[1:]) + (left[0] != right[0]),
        )

    unknown_rows = [row for row in judged(tables) if row["verdict"] == "unknown_type"]
    for event_type, rows in group_by(unknown_rows, "event_type").items():
        candidates = [
            (levenshtein(normalize(event_type), normalize(name)), name)
            for name in load_live_registry(tables)
        ]
        distance, nearest = min(candidates, default=(4, None))
        yield {
            "event_type": event_type,
            "messages": len(rows),
            "senders": distinct(rows, "sender_id"),
            "first_sent_at": rows[0]["sent_at"],
            "last_sent_at": rows[-1]["sent_at"],
            "suggestion": nearest if distance <= 3 else None,
        }


def contract_change_impact(tables):
    revalidated = validate_messages(tables.queue_messages, revised_registry(tables))
    transitions = [
        {**old, "old_verdict": old["verdict"], "new_verdict": new["verdict"]}
        for old, new in zip(judged(tables), revalidated)
    ]
    for rows in group_by(transitions, "event_type old_verdict new_verdict").values():
        yield {
            **select_columns(rows[0], "event_type old_verdict new_verdict"),
            "messages": len(rows),
            "client_count": distinct(rows, "client_id", [""]),
            "example_message_id": min(row["message_id"] for row in rows),
        }


def evaluate_contract_entry(tables, entry):
    rows = [
        row
        for row in judged(tables)
        if row["event_type"] == entry["event_type"] and row["verdict"] != "malformed"
    ]
    failed_ids = [
        row["message_id"]
        for row in rows
        if values.find_payload_violations(entry["schema"], row["body"])
    ]
    return {
        **select_columns(entry, "file_name entry_no event_type"),
        "messages": len(rows),
        "passed": len(rows) - len(failed_ids),
        "first_failed_message_id": min(failed_ids, default=None),
    }


def revalidate_stored_events(tables):
    registry = revised_registry(tables)
    for event in tables.stored_events:
        verdict = values.verdict(registry, event["event_type"], event["payload"])
        schema = registry.get(event["event_type"])
        violations = (
            values.find_payload_violations(schema, event["payload"])
            if verdict == "invalid"
            else []
        )
        path, keyword = min(violations, default=(None, None))
        if verdict != "valid":
            yield {
                **select_columns(event, "client_id event_id event_type"),
                "verdict": verdict,
                "violations": len(violations),
                "first_path": path,
                "first_keyword": keyword,
            }


def triage_messages(tables):
    columns = "message_id client_id event_id event_type decision reason redeliver"
    return [select_columns(row, columns) for row in first_receives(tables)]


def redeliver_until_settled(tables):
    columns = "message_id client_id event_id receives outcome reason settled_at stored"
    return [select_columns(row, columns) for row in settled(tables)]


def triage_stream(tables):
    return [
        select_columns(row, "message_id client_id event_id receives outcome reason")
        for row in settled(tables)
    ]


def audit_records(tables):
    for row in first_receives(tables):
        yield {
            **select_columns(row, "message_id client_id event_id event_type"),
            "processing_decision": (
                None if row["reason"] == "malformed" else row["decision"]
            ),
            "status": "SUCCESS" if row["decision"] == "ACK" else "FAILED",
            "is_idempotency_error": row["reason"] == "duplicate",
            "is_retryable": row["reason"] == "store_retryable",
            "sent_to_dlq": row["decision"] == "TO_DLQ",
            "dlq_send_failed": row["decision"] == "TO_DLQ" and row["redeliver"],
        }


def retry_set(tables):
    for row in first_receives(tables):
        if row["redeliver"]:
            yield {
                **select_columns(row, "message_id client_id event_id body"),
                "cause": (
                    "dlq_send_failed" if row["decision"] == "TO_DLQ" else row["reason"]
                ),
                "visible_at": row["sent_at"] + REDELIVERY_DELAY,
            }


def outcome_counters(tables):
    all_rows = first_receives(tables)
    groups = {**group_by(all_rows, "client_id event_type"), (None, None): all_rows}
    return [
        {"client_id": client_id, "event_type": event_type, **counters(rows)}
        for (client_id, event_type), rows in groups.items()
    ]


def stream_outcome_counters(tables):
    rows_by_minute = group_by(
        first_receives(tables), lambda row: minute(row["sent_at"])
    )
    return [
        {"minute_start": start, **counters(rows)}
        for start, rows in rows_by_minute.items()
    ]


def stream_contract_restart(tables):
    revalidated = validate_messages(tables.queue_messages, revised_registry(tables))
    for old, new in zip(judged(tables), revalidated):
        is_before_restart = old["sent_at"] < datetime(2025, 1, 10, tzinfo=UTC)
        yield {
            **select_columns(
                old if is_before_restart else new, "message_id event_type verdict"
            ),
            "run_no": 2 - is_before_restart,
        }


def store_error_classes(tables):
    client_by_message = {row["message_id"]: row["client_id"] for row in judged(tables)}
    faults = [
        {**fault, "client_id": client_by_message[fault["message_id"]]}
        for fault in deduplicate(tables.call_faults, "message_id receive_no callee")
        if fault["callee"] == "STORE" and fault["message_id"] in client_by_message
    ]
    for code, rows in group_by(faults, lambda fault: fault["error_code"] or "").items():
        yield {
            "error_code": code,
            "retryable": code in RETRYABLE_ERROR_CODES,
            "decision": "RETRY" if code in RETRYABLE_ERROR_CODES else "TO_DLQ",
            "faults": len(rows),
            "messages": distinct(rows, "message_id"),
            "client_count": distinct(rows, "client_id", [""]),
        }


def queue_backlog(tables):
    sent_by_minute = group_by(settled(tables), lambda row: minute(row["sent_at"]))
    settled_by_minute = group_by(settled(tables), lambda row: minute(row["settled_at"]))
    in_flight = 0
    dlq_depth = distinct(tables.dead_letter_messages, "message_id")
    for start in sorted({*sent_by_minute, *settled_by_minute}):
        acked = count(settled_by_minute[start], outcome="ACK")
        in_flight += len(sent_by_minute[start]) - len(settled_by_minute[start])
        dlq_depth += len(settled_by_minute[start]) - acked
        yield {
            "minute_start": start,
            "sent": len(sent_by_minute[start]),
            "acked": acked,
            "dead_lettered": len(settled_by_minute[start]) - acked,
            "in_flight": in_flight,
            "dlq_depth": dlq_depth,
        }


def sender_quality(tables):
    def get_sender_day(row):
        return row["sender_id"], row["sent_at"].date()

    deliveries = group_by(tables.queue_messages, get_sender_day)
    for (sender_id, day), rows in group_by(judged(tables), get_sender_day).items():
        rejected_counts = Counter(
            row["event_type"] for row in rows if row["verdict"] != "valid"
        )
        yield {
            "sender_id": sender_id,
            "sent_day": day,
            "messages": len(rows),
            "extra_deliveries": len(deliveries[sender_id, day]) - len(rows),
            **{
                f"{name}_count": count(rows, verdict=name)
                for name in ("malformed", "unknown_type", "invalid")
            },
            "keyless_count": sum("" in key(row) for row in rows),
            "refused_share": rejected_counts.total() / len(rows),
            "worst_type": min(
                rejected_counts,
                key=lambda name: (-rejected_counts[name], name),
                default=None,
            ),
        }


def queue_to_silver(tables):
    stored_rows = [
        {**row, "event_timestamp": values.to_millis(row["settled_at"])}
        for row in settled(tables)
        if row["stored"]
    ]
    for rows in group_by(stored_rows, "id").values():
        row = max(rows, key=lambda row: (row["event_timestamp"], row["message_id"]))
        columns = "id client_id event_id event_type payload event_timestamp"
        yield {**select_columns(row, columns), **values.day_parts(row["settled_at"])}


def conditional_put(tables):
    existing = [{**event, "message_id": None} for event in tables.stored_events]
    inserted = [row for row in simulate_conditional_puts(tables) if row["stored"]]
    return [
        select_columns(row, "client_id event_id id event_type payload message_id")
        for row in existing + inserted
    ]


def compact_event_store(tables):
    return [{**event, "files_after": 1} for event in tables.stored_events]


def stream_conditional_put(tables):
    return [
        {**row, "is_new": row["message_id"] is not None}
        for row in conditional_put(tables)
    ]


def duplicate_report(tables):
    store = {key(event): event for event in conditional_put(tables)}
    for row in simulate_conditional_puts(tables):
        stored_event = store[key(row)]
        if not row["stored"]:
            yield {
                **select_columns(row, "message_id client_id event_id"),
                "found_in": "store" if stored_event["message_id"] is None else "batch",
                "winner_message_id": stored_event["message_id"],
                "same_type": stored_event["event_type"] == row["event_type"],
                "same_payload": stored_event["payload"] == row["payload"],
            }


def composite_id_collisions(tables):
    stored_keys = set(map(key, tables.stored_events))
    queued_keys = {key(row) for row in judged(tables) if row["event_id"]}
    for composite_id, event_keys in group_by(
        stored_keys | queued_keys, "#".join
    ).items():
        for event_key in event_keys if len(event_keys) > 1 else []:
            yield {
                "client_id": event_key[0],
                "event_id": event_key[1],
                "id": composite_id,
                "keys_sharing": len(event_keys),
                "in_store": event_key in stored_keys,
                "in_queue": event_key in queued_keys,
            }


def archive_expired_events(tables):
    for event in tables.stored_events:
        created_at = values.instant(event["created_at"])
        yield {
            **select_columns(event, "client_id event_id event_type payload"),
            "kept_in": (
                "archive"
                if created_at and created_at < EXPORT_TIME - timedelta(days=60)
                else "store"
            ),
            "created_day": created_at and created_at.date(),
        }


def dead_letter_routing(tables):
    return [
        {
            **select_columns(row, "message_id body"),
            "attribute_text": attribute_text(row),
        }
        for row in settled(tables)
        if row["outcome"] != "ACK"
    ]


def dead_letter_peek(tables):
    dlq_messages = validate_messages(tables.dead_letter_messages, {})
    for position, row in enumerate(dlq_messages[:5], 1):
        fields = select_columns(row, "message_id sent_at body")
        yield {
            **fields,
            "place": position,
            "attribute_text": attribute_text(row),
            "depth": len(dlq_messages),
        }


def dead_letter_diagnosis(tables):
    logs_by_key = group_by(parse_audit_logs(tables), key)
    stored_keys = set(map(key, tables.stored_events))
    for row in validate_messages(
        tables.dead_letter_messages, load_live_registry(tables)
    ):
        errors = [
            record["error"]
            for record in logs_by_key[key(row)]
            if record["error"] is not None
            and abs(record["logged_at"] - row["sent_at"]) <= timedelta(minutes=5)
        ]
        yield {
            **select_columns(row, "message_id client_id event_id event_type verdict"),
            "last_error": errors[-1] if errors and row["event_id"] else None,
            "in_store": key(row) in stored_keys,
        }


def dead_letter_redrive(tables):
    def can_redrive(row):
        return row["verdict"] == "valid" and row["event_id"] != ""

    for row in mark_stored(
        validate_messages(tables.dead_letter_messages, revised_registry(tables)),
        tables,
        can_redrive,
    ):
        if can_redrive(row):
            outcome = "stored" if row["stored"] else "duplicate"
        else:
            outcome = "empty_key" if row["verdict"] == "valid" else row["verdict"]
        fields = select_columns(row, "message_id client_id event_id event_type")
        yield {**fields, "outcome": outcome, "stays_dead": not can_redrive(row)}


def zero_loss_audit(tables):
    stored_keys = set(map(key, tables.stored_events))
    dlq_keys = {key(opened(message)) for message in tables.dead_letter_messages}
    for event_key, rows in group_by(parse_audit_logs(tables), key).items():
        acked = count(rows, decision="ACK")
        if (
            "" not in event_key
            and event_key not in stored_keys
            and (acked or event_key not in dlq_keys)
        ):
            yield {
                **select_columns(rows[0], "client_id event_id"),
                "finding": "acked_not_stored" if acked else "unaccounted",
                "records": len(rows),
                "last_logged_at": rows[-1]["logged_at"],
                "last_decision": rows[-1]["decision"],
            }
