"""Row-by-row reference models for the change feed, raw zone and silver layer."""

import re
from datetime import UTC, date, datetime, timedelta
from functools import cache

from tests.models import values
from tests.models.intake import EXPORT_TIME
from tests.models.logs import parse_audit_logs
from tests.models.values import (
    count,
    distinct,
    from_millis,
    group_by,
    to_millis,
    select_columns,
    get_nested_string,
)

STATE_COLUMNS = "id client_id event_id payload event_type event_name event_timestamp"


def cut(line):
    """Split a line on line breaks and between concatenated JSON objects."""
    fragments = []
    for segment in re.split("[\r\n]", line):
        start = 0
        in_string = False
        escaped = False
        after_brace = False
        for index, character in enumerate(segment):
            if in_string:
                in_string = escaped or character != '"'
                escaped = not escaped and character == "\\"
            elif character not in " \t":
                if after_brace and character == "{":
                    fragments.append(segment[start:index])
                    start = index
                in_string = character == '"'
                after_brace = character == "}"
        fragments.append(segment[start:])
    return [piece.strip(" \t") for piece in fragments if piece.strip(" \t")]


def parse(piece):
    record = values.decode_object(piece)
    body = values.get_nested(record, "dynamodb")
    image_id = get_nested_string(body, "NewImage", "id", "S")
    item_id = (
        get_nested_string(body, "Keys", "id", "S") if image_id is None else image_id
    )
    timestamp = values.get_nested(body, "ApproximateCreationDateTime")
    if record is None:
        error_type = "not_object"
    elif item_id is None:
        error_type = "no_id"
    else:
        error_type = (
            None
            if type(timestamp) is int and 0 <= timestamp <= 253402300799999
            else "no_time"
        )
    attributes = ("client_id", "event_id", "event_type", "payload")
    return {
        "body": body,
        "error_type": error_type,
        "id": item_id,
        "event_timestamp": timestamp,
        **{name: get_nested_string(body, "NewImage", name, "S") for name in attributes},
        "old_payload": get_nested_string(body, "OldImage", "payload", "S"),
        "event_name": get_nested_string(record, "eventName"),
        "change_id": get_nested_string(record, "eventID"),
        "has_image": image_id is not None,
    }


def arrival_date(row):
    return row["arrived_at"].date()


@cache
def pieces(tables):
    rows, seen_keys = [], set()
    for line in sorted(
        tables.change_lines, key=lambda line: (line["arrived_at"], line["line_id"])
    ):
        for piece_no, piece in enumerate(cut(line["line_text"]), 1):
            row = {
                **line,
                **parse(piece),
                "piece_no": piece_no,
                "piece": piece,
                "is_repeat": None,
            }
            if row["error_type"] is None:
                dedup_key = tuple(
                    select_columns(
                        row, "id event_timestamp event_name change_id"
                    ).values()
                )
                row["is_repeat"] = dedup_key in seen_keys
                seen_keys.add(dedup_key)
            rows.append({**row, "arrival_date": arrival_date(line)})
    return rows


def records(tables):
    return [row for row in pieces(tables) if row["error_type"] is None]


def get_deduplicated_records(tables):
    return [row for row in records(tables) if not row["is_repeat"]]


def group_changes_by_id(rows):
    def sort_key(row):
        rank = {"INSERT": 1, "MODIFY": 2, "REMOVE": 3}.get(row["event_name"], 0)
        return (
            row["event_timestamp"],
            rank,
            row["change_id"] is not None,
            row["change_id"] or "",
        )

    return group_by(sorted(rows, key=sort_key), "id")


def latest(rows):
    return [changes[-1] for changes in group_changes_by_id(rows).values()]


def removes(row):
    return row["event_name"] in ("REMOVE", None)


def silver_rows(rows, extra_columns=""):
    for row in rows:
        event_time = from_millis(row["event_timestamp"])
        if not removes(row):
            dated_row = {**row, "event_date": event_time.replace(microsecond=0)}
            yield {
                **select_columns(dated_row, f"{STATE_COLUMNS} {extra_columns}"),
                **values.day_parts(event_time),
            }


@cache
def current_rows(tables):
    version_groups = group_by(tables.silver_snapshot, "id").values()
    return [
        max(rows, key=lambda row: row["event_timestamp"]) for rows in version_groups
    ]


def emit_change_feed(tables):
    for event in tables.stored_events:
        created_at = values.instant(event["created_at"])
        yield {
            **event,
            "event_name": "INSERT",
            "event_timestamp": created_at and to_millis(created_at),
        }


def backfill_lost_changes(tables):
    changes_by_id = group_by(records(tables), "id")
    arrival_times = sorted(line["arrived_at"] for line in tables.change_lines)
    for row in emit_change_feed(tables) if arrival_times else []:
        created_at = values.instant(row["created_at"])
        in_backfill_window = created_at and arrival_times[
            0
        ] <= created_at <= arrival_times[-1] - timedelta(days=3)
        change_timestamps = (
            record["event_timestamp"] for record in changes_by_id.get(row["id"], [])
        )
        if in_backfill_window and all(
            timestamp < row["event_timestamp"] for timestamp in change_timestamps
        ):
            yield row


def split_change_lines(tables):
    return [select_columns(row, "line_id piece_no piece") for row in pieces(tables)]


def change_records(tables):
    return [
        select_columns(
            row, f"line_id piece_no change_id {STATE_COLUMNS} has_image is_repeat"
        )
        for row in records(tables)
    ]


def bad_change_records(tables):
    columns = "line_id piece_no error_type arrival_date piece"
    return [select_columns(row, columns) for row in pieces(tables) if row["error_type"]]


def change_image_attributes(tables):
    def flatten_attribute(attribute, path):
        if not isinstance(attribute, dict) or len(attribute) != 1:
            return
        match next(iter(attribute.items())):
            case ("S" | "N" | "B") as tag, str(text):
                yield path, tag, text
            case "BOOL", bool(flag):
                yield path, "BOOL", str(flag).lower()
            case "NULL", _:
                yield path, "NULL", None
            case "M", dict(members):
                for name, member in members.items():
                    yield from flatten_attribute(
                        member, values.append_json_pointer(path, name)
                    )
            case "L", list(items):
                for index, item in enumerate(items):
                    yield from flatten_attribute(item, f"{path}/{index}")
            case ("SS" | "NS" | "BS") as tag, list(items) if set(map(type, items)) == {
                str
            }:
                yield from (
                    (f"{path}/{index}", tag[0], item)
                    for index, item in enumerate(items)
                )

    return [
        {
            **select_columns(row, "line_id piece_no"),
            "path": path,
            "type_tag": tag,
            "text_value": text,
        }
        for row in get_deduplicated_records(tables)
        if row["has_image"]
        for path, tag, text in flatten_attribute({"M": row["body"]["NewImage"]}, "")
    ]


def lake_run_counts(tables):
    rows_with_image = [row for row in records(tables) if row["has_image"]]
    silver = list(silver_build(tables))
    yield {
        "line_count": len(tables.change_lines),
        "pieces": len(pieces(tables)),
        "bad_pieces": len(bad_change_records(tables)),
        "records": len(records(tables)),
        "without_image": count(records(tables), has_image=False),
        "superseded": len(rows_with_image) - distinct(rows_with_image, "id"),
        "dropped": sum(map(removes, latest(rows_with_image))),
        "silver_rows": len(silver),
        "silver_days": len(group_by(silver, "year month day")),
    }


def event_version_history(tables):
    for changes in group_changes_by_id(get_deduplicated_records(tables)).values():
        for version_no, (row, next_row) in enumerate(
            zip(changes, [*changes[1:], None]), 1
        ):
            yield {
                **select_columns(row, "id event_name payload"),
                "version_no": version_no,
                "valid_from": row["event_timestamp"],
                "valid_to": next_row and next_row["event_timestamp"],
                "is_deleted": removes(row),
                "is_current": next_row is None and not removes(row),
            }


def payload_field_changes(tables):
    for row in get_deduplicated_records(tables):
        old, new = (
            values.decode_object(row[name], parse_int=float)
            for name in ("old_payload", "payload")
        )
        if row["event_name"] != "MODIFY" or old is None or new is None:
            continue
        for name in {*old, *new}:
            difference = (
                "added"
                if name not in old
                else "removed" if name not in new else "changed"
            )
            if difference != "changed" or not values.same(old[name], new[name]):
                base_fields = select_columns(row, "line_id piece_no id event_timestamp")
                yield {**base_fields, "member_name": name, "difference": difference}


def change_feed_gaps(tables):
    for changes in group_changes_by_id(get_deduplicated_records(tables)).values():
        for version_no, (previous_row, row) in enumerate(zip(changes, changes[1:]), 2):
            payloads = {previous_row["payload"], row["old_payload"]}
            match previous_row["event_name"], row["event_name"]:
                case "INSERT" | "MODIFY", "INSERT":
                    issue = "insert_over_live"
                case "REMOVE", "MODIFY" | "REMOVE":
                    issue = "change_after_remove"
                case _ if len(payloads - {None}) == 2:
                    issue = "old_image_mismatch"
                case _:
                    continue
            yield {
                **select_columns(row, "id event_name event_timestamp"),
                "version_no": version_no,
                "issue": issue,
                "previous_event_name": previous_row["event_name"],
            }


def change_arrival_lag(tables):
    for day, rows in group_by(get_deduplicated_records(tables), "arrival_date").items():
        lags = [to_millis(row["arrived_at"]) - row["event_timestamp"] for row in rows]
        late_event_days = [
            event_day
            for row in rows
            if (event_day := from_millis(row["event_timestamp"]).date()) < day
        ]
        yield {
            "arrival_date": day,
            "records": len(rows),
            "late_records": len(late_event_days),
            "older_days": len(set(late_event_days)),
            "p50_lag_ms": values.nearest_rank_percentile(lags, 50),
            "p99_lag_ms": values.nearest_rank_percentile(lags, 99),
            "max_lag_ms": max(lags),
        }


def silver_as_of(tables):
    as_of_ms = to_millis(datetime(2025, 2, 1, tzinfo=UTC))
    for changes in group_changes_by_id(records(tables)).values():
        history = [row for row in changes if row["event_timestamp"] <= as_of_ms]
        later_timestamps = [row["event_timestamp"] for row in changes[len(history) :]]
        if history and not removes(history[-1]):
            yield {
                **select_columns(history[-1], STATE_COLUMNS),
                "next_change_timestamp": min(later_timestamps, default=None),
            }


def land_raw_changes(tables):
    def partition_key(row):
        return "errors" if row["error_type"] == "not_object" else "raw", row[
            "arrival_date"
        ]

    for (zone, day), rows in group_by(pieces(tables), partition_key).items():
        character_count = sum(len(row["piece"]) for row in rows)
        yield {
            "zone": zone,
            **values.day_parts(day),
            "records": len(rows),
            "characters": character_count,
        }


def lake_upkeep(tables):
    def get_partition_date(row):
        return date(row["year"], row["month"], row["day"])

    partitions = list(land_raw_changes(tables))
    for row in partitions:
        if (
            row["zone"] == "errors"
            or (max(map(get_partition_date, partitions)) - get_partition_date(row)).days
            <= 60
        ):
            yield {
                **select_columns(row, "zone records characters"),
                "lake_day": get_partition_date(row),
            }
    for day, rows in group_by(silver_build(tables), get_partition_date).items():
        character_count = sum(len(row["payload"] or "") for row in rows)
        yield {
            "zone": "silver",
            "lake_day": day,
            "records": len(rows),
            "characters": character_count,
        }


def expire_raw_changes(tables):
    lines_by_day = group_by(tables.change_lines, arrival_date)
    for day, lines in lines_by_day.items():
        expired = (max(lines_by_day) - day).days > 60
        yield {
            "arrival_date": day,
            "line_count": len(lines),
            "file_count": distinct(lines, "file_name"),
            "expired": expired,
            "lines_left": 0 if expired else len(lines),
        }


def compact_raw_files(tables):
    pieces_by_day = group_by(pieces(tables), "arrival_date")
    for day, lines in group_by(tables.change_lines, arrival_date).items():
        yield {
            "arrival_date": day,
            "files_before": distinct(lines, "file_name"),
            "records_kept": count(pieces_by_day[day], is_repeat=False),
            "repeats_dropped": count(pieces_by_day[day], is_repeat=True),
            "bad_pieces": count(pieces_by_day[day], is_repeat=None),
            "files_after": min(1, count(pieces_by_day[day], is_repeat=False)),
        }


def net_changes_in_range(tables):
    changes_in_range = [
        row
        for row in records(tables)
        if date(2025, 1, 1) <= row["arrival_date"] <= date(2025, 1, 31)
    ]
    for changes in group_changes_by_id(changes_in_range).values():
        row = changes[-1]
        yield {
            **select_columns(row, "id event_timestamp"),
            "operation": "DELETE" if removes(row) else "UPSERT",
            **{
                name: None if removes(row) else row[name]
                for name in ("event_type", "payload")
            },
            "records": len(changes),
        }


def silver_build(tables):
    return silver_rows(
        latest(row for row in records(tables) if row["has_image"]), "event_date"
    )


def silver_scheduled_refresh(tables):
    return silver_build(tables)


def silver_build_with_deletes(tables):
    return silver_rows(latest(records(tables)), "event_date")


def stream_latest_state(tables):
    return silver_rows(latest(records(tables)))


def silver_merge_changes(tables):
    rows_by_id = {
        row["id"]: {**row, "origin": "snapshot"} for row in current_rows(tables)
    }
    for row in latest(records(tables)):
        if row["event_timestamp"] >= rows_by_id.get(row["id"], row)["event_timestamp"]:
            rows_by_id[row["id"]] = {**row, "origin": "change"}
    return silver_rows(rows_by_id.values(), "origin")


def silver_rebuild_from_export(tables):
    export_rows = [
        row for row in emit_change_feed(tables) if row["event_timestamp"] is not None
    ]
    export_rows.sort(
        key=lambda row: (row["event_timestamp"], row["event_id"], row["client_id"])
    )
    changes_since_export = latest(
        row
        for row in records(tables)
        if row["event_timestamp"] >= to_millis(EXPORT_TIME)
    )
    rows_by_id = {row["id"]: {**row, "origin": "export"} for row in export_rows}
    rows_by_id |= {
        row["id"]: {**row, "origin": "change"} for row in changes_since_export
    }
    return silver_rows(rows_by_id.values(), "origin")


def silver_stale_copy_repair(tables):
    def get_event_day(row):
        return row["event_date"].date()

    current_rows_by_day = group_by(current_rows(tables), get_event_day)
    for day, rows in group_by(tables.silver_snapshot, get_event_day).items():
        current_count = len(current_rows_by_day[day])
        yield {
            "event_day": day,
            "rows_before": len(rows),
            "stale_rows": len(rows) - current_count,
            "rows_after": current_count,
            "treatment": {len(rows): "untouched", 0: "dropped"}.get(
                current_count, "rewritten"
            ),
        }


def register_silver_table(tables):
    for day, rows in group_by(
        tables.silver_snapshot, lambda row: row["event_date"].date()
    ).items():
        yield {
            **values.day_parts(day),
            "row_count": len(rows),
            "ids": distinct(rows, "id"),
            "min_event_timestamp": min(row["event_timestamp"] for row in rows),
            "max_event_timestamp": max(row["event_timestamp"] for row in rows),
        }


def silver_sql_daily_volume(tables):
    groups = group_by(
        current_rows(tables),
        lambda row: (row["event_date"].date(), row["event_type"] or ""),
    )
    for (day, event_type), rows in groups.items():
        yield {
            "event_day": day,
            "event_type": event_type,
            "event_count": len(rows),
            "client_count": distinct(rows, "client_id"),
            "modified": count(rows, event_name="MODIFY"),
            "payload_bytes": sum(len((row["payload"] or "").encode()) for row in rows),
        }


def store_silver_reconcile(tables):
    silver_by_id = {row["id"]: row for row in current_rows(tables)}
    high_watermark = max(
        (row["event_timestamp"] for row in silver_by_id.values()), default=float("-inf")
    )
    for event in tables.stored_events:
        base_fields = select_columns(event, "id client_id event_id")
        if silver_row := silver_by_id.get(event["id"]):
            columns = ("client_id", "event_id", "event_type", "payload")
            if mismatched_columns := ",".join(
                name for name in columns if silver_row[name] != event[name]
            ):
                yield {
                    **base_fields,
                    "finding": "differs",
                    "differing": mismatched_columns,
                }
        else:
            created_seconds = values.parse_epoch_seconds(event["created_at"])
            is_pending = (
                created_seconds is not None and created_seconds * 1000 > high_watermark
            )
            finding = "not_yet_in_silver" if is_pending else "missing_in_silver"
            yield {**base_fields, "finding": finding, "differing": None}
    for unmatched_id in silver_by_id.keys() - {
        event["id"] for event in tables.stored_events
    }:
        base_fields = select_columns(
            silver_by_id[unmatched_id], "id client_id event_id"
        )
        yield {**base_fields, "finding": "only_in_silver", "differing": None}


def outbox_of(row):
    if row["client_id"] is not None:
        return row["client_id"]
    return get_nested_string(row["body"], "OldImage", "client_id", "S") or ""


def stream_client_fanout(tables):
    for client_id, rows in group_by(
        get_deduplicated_records(tables), outbox_of
    ).items():
        yield {
            "client_id": client_id,
            "delivered": len(rows),
            "inserts": count(rows, event_name="INSERT"),
            "modifies": count(rows, event_name="MODIFY"),
            "removes": count(rows, event_name="REMOVE"),
            "last_event_timestamp": max(row["event_timestamp"] for row in rows),
        }


def stream_lake_latency(tables):
    changes_by_key = group_by(records(tables), "client_id event_id event_name")
    for row in parse_audit_logs(tables):
        if row["decision"] != "ACK" or row["is_duplicate"]:
            continue
        arrival_times = [
            insert["arrived_at"]
            for insert in changes_by_key[row["client_id"], row["event_id"], "INSERT"]
            if abs(
                from_millis(insert["event_timestamp"]) - row["logged_at"]
            ).total_seconds()
            <= 60
        ]
        landed_at = min(arrival_times, default=None)
        yield {
            **select_columns(row, "entry_id client_id event_id logged_at"),
            "landed_at": landed_at,
            "latency_ms": landed_at
            and to_millis(landed_at) - to_millis(row["logged_at"]),
        }
