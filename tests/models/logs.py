"""Row-by-row reference models for audit log parsing and reporting."""

from collections import defaultdict
from datetime import timedelta
from functools import cache

from tests.models.values import (
    count,
    decode_object,
    distinct,
    group_by,
    nearest_rank_percentile,
    get_nested_string,
    deduplicate,
)


def get_durations(rows):
    return [row["duration_ms"] for row in rows if row["duration_ms"] is not None]


@cache
def parse_audit_logs(tables):
    records = []
    for line in deduplicate(tables.handler_logs, "entry_id"):
        entry = decode_object(line["line_text"])
        if get_nested_string(entry, "msg") != "message processed":
            continue
        duration = entry.get("duration_ms")
        non_null_fields = ("client_id", "event_id", "event_type", "status")
        records.append(
            {
                "entry_id": line["entry_id"],
                "logged_at": line["logged_at"],
                "message_id": get_nested_string(entry, "message_id"),
                **{
                    name: get_nested_string(entry, name) or ""
                    for name in non_null_fields
                },
                "decision": get_nested_string(entry, "processing_decision"),
                "error": get_nested_string(entry, "error"),
                "duration_ms": (
                    duration
                    if type(duration) is int and 0 <= duration < 2**63
                    else None
                ),
                "is_duplicate": entry.get("is_idempotency_error") is True,
                "is_retryable": entry.get("is_retryable") is True,
                "sent_to_dlq": entry.get("sent_to_dlq") is True,
                "dlq_send_failed": get_nested_string(entry, "error_sending_to_dlq")
                is not None,
            }
        )
    return sorted(records, key=lambda row: (row["logged_at"], row["entry_id"]))


def processing_time_stats(tables):
    records = [
        {**row, "log_day": row["logged_at"].date()} for row in parse_audit_logs(tables)
    ]
    for (day, event_type, status), rows in group_by(
        records, "log_day event_type status"
    ).items():
        durations = get_durations(rows)
        yield {
            "log_day": day,
            "event_type": event_type,
            "status": status,
            "records": len(rows),
            "timed": len(durations),
            "mean_ms": sum(durations) / len(durations) if durations else None,
            **{
                f"p{percent}_ms": nearest_rank_percentile(durations, percent)
                for percent in (50, 95, 99)
            },
            "max_ms": max(durations, default=None),
        }


def message_attempt_history(tables):
    for message_id, rows in group_by(parse_audit_logs(tables), "message_id").items():
        decisions = (
            "NONE" if row["decision"] is None else row["decision"] for row in rows
        )
        if message_id is not None:
            yield {
                "message_id": message_id,
                "attempts": len(rows),
                "first_at": rows[0]["logged_at"],
                "last_at": rows[-1]["logged_at"],
                "decisions": ">".join(decisions),
                "last_status": rows[-1]["status"],
                "recovered": (
                    rows[-1]["status"] == "SUCCESS"
                    and count(rows[:-1], status="FAILED") > 0
                ),
                "total_ms": sum(get_durations(rows)),
            }


def retry_bursts(tables):
    retries = [row for row in parse_audit_logs(tables) if row["decision"] == "RETRY"]
    for client_id, rows in group_by(retries, "client_id").items():
        bursts = [[rows[0]]]
        for previous_row, row in zip(rows, rows[1:]):
            if row["logged_at"] - previous_row["logged_at"] > timedelta(minutes=5):
                bursts.append([])
            bursts[-1].append(row)
        for burst in bursts:
            if len(burst) >= 3:
                yield {
                    "client_id": client_id,
                    "started_at": burst[0]["logged_at"],
                    "ended_at": burst[-1]["logged_at"],
                    "retries": len(burst),
                    "messages": distinct(burst, "message_id"),
                    "max_duration_ms": max(get_durations(burst), default=None),
                }


def stream_failure_alerts(tables):
    windows = defaultdict(list)
    for row in parse_audit_logs(tables):
        logged_at = row["logged_at"]
        latest_window_start = logged_at.replace(
            minute=logged_at.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            windows[latest_window_start - timedelta(minutes=15 * offset)].append(row)
    for window_start, rows in windows.items():
        failed_count = count(rows, status="FAILED")
        yield {
            "window_start": window_start,
            "records": len(rows),
            "failed": failed_count,
            "retries": count(rows, decision="RETRY"),
            "max_duration_ms": max(get_durations(rows), default=None),
            "alert": len(rows) >= 5 and failed_count > len(rows) / 2,
        }
