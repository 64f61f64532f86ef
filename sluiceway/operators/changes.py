"""Serialise, split and parse the records of the store's change data capture (CDC) feed.

A record identifies the change with ``eventID`` and ``eventName``. Its ``dynamodb`` field holds the
timestamp and the item's key, new image and old image, whose attributes are tagged with their type,
as in ``{"id": {"S": "client#event"}}``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, from_json, max_by, struct

from sluiceway.functions import jsons, times
from sluiceway.functions.sql import literal
from sluiceway.operators.keyed import first_per_key, flag_first
from sluiceway.operators.reuse import evaluate_once
from sluiceway.schemas import EVENT_COLUMNS, EVENT_KEY

# 9999-12-31T23:59:59.999Z
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Deduplication key: deliveries that match on these columns are the same change.
CHANGE_KEY = ["id", "event_timestamp", "event_name", "change_id"]
ARRIVAL_ORDER = ["arrived_at", "line_id", "piece_no"]
IMAGE_COLUMNS = ("client_id", "event_id", "payload", "event_type")

# Tiebreaker for changes in the same millisecond: INSERT, then MODIFY, then REMOVE.
EVENT_NAME_RANK = """CASE event_name WHEN 'INSERT' THEN 1
                               WHEN 'MODIFY' THEN 2
                               WHEN 'REMOVE' THEN 3
                               ELSE 0 END"""

# Treat a null event name as a delete, since the record may not describe a live item.
IS_DELETE = "coalesce(event_name = 'REMOVE', true)"

# A fragment ends at a line break, or after the first unquoted "}" that is followed by a "{".
# All quantifiers are possessive, so matching is linear and long lines cannot overflow the stack.
_STRING_PATTERN = r'"(?:[^"\\\r\n]++|\\[^\r\n]?)*+"?'
_FRAGMENT_PATTERN = rf'(?:[^"}}\r\n]++|{_STRING_PATTERN}|\}}(?![ \t]*+\{{))*+\}}?'
_BLANKS = " \t"

# Only the fields that the jobs use. Leaf fields are variants so their JSON type can be checked.
RECORD_SCHEMA = """struct<
    eventID: variant,
    eventName: variant,
    dynamodb: struct<
        ApproximateCreationDateTime: variant,
        Keys: struct<id: struct<S: variant>>,
        NewImage: struct<
            id: struct<S: variant>,
            client_id: struct<S: variant>,
            event_id: struct<S: variant>,
            payload: struct<S: variant>,
            event_type: struct<S: variant>>,
        OldImage: struct<client_id: struct<S: variant>, payload: struct<S: variant>>>>"""


def change_order() -> list[Column]:
    """Return the sort columns for an id's changes, independent of arrival order."""
    return [
        col("event_timestamp"),
        expr(EVENT_NAME_RANK).alias("name_rank"),
        col("change_id"),
    ]


def build_insert_record(change_id: str, event_timestamp: str) -> Column:
    """Serialise a stored event as a single-line JSON INSERT record, omitting a null timestamp."""

    def build_attribute_struct(*names: str) -> str:
        attributes = (f"'{name}', named_struct('S', {name})" for name in names)
        return f"named_struct({', '.join(attributes)})"

    return expr(
        f"""to_json(named_struct(
            'eventID', {change_id},
            'eventName', 'INSERT',
            'dynamodb', named_struct(
                'ApproximateCreationDateTime', {event_timestamp},
                'Keys', {build_attribute_struct("id", "event_id")},
                'NewImage', {build_attribute_struct(*EVENT_COLUMNS)})), map('ignoreNullFields', 'true'))"""
    )


def export_as_feed(events: DataFrame) -> DataFrame:
    """Export each event as an INSERT record in ``line_text``, timestamped with ``created_at``."""
    change_id = "sha2(to_json(array(client_id, event_id)), 256)"
    created_millis = times.floor_epoch_millis("created_at")
    return events.select(
        build_insert_record(change_id, created_millis).alias("line_text")
    )


def decode_export(lines: DataFrame) -> DataFrame:
    """Parse ``export_as_feed`` output into events, with each record's event name and timestamp."""
    image_fields = ", ".join(f"{name}: struct<S: string>" for name in EVENT_COLUMNS)
    dynamodb_schema = (
        f"struct<ApproximateCreationDateTime: bigint, NewImage: struct<{image_fields}>>"
    )
    record = from_json("line_text", f"eventName string, dynamodb {dynamodb_schema}")
    columns = dict.fromkeys([*EVENT_KEY, *EVENT_COLUMNS])
    return lines.withColumn("record", record).selectExpr(
        *(f"record.dynamodb.NewImage.{name}.S AS {name}" for name in columns),
        "record.eventName AS event_name",
        "record.dynamodb.ApproximateCreationDateTime AS event_timestamp",
        "line_text AS record_text",
    )


def split_lines(lines: DataFrame, keep_blank_lines: bool = False) -> DataFrame:
    """Explode ``line_text`` into one row per fragment, with ``piece`` and a 1-based ``piece_no``.

    Concatenated records are split, but never inside a JSON string. With ``keep_blank_lines``, a
    line with no fragments yields one row in which both columns are null.
    """
    regex_split = f"regexp_extract_all(line_text, {literal(_FRAGMENT_PATTERN)}, 0)"
    parts = f"if({_may_need_splitting()}, {regex_split}, array(line_text))"
    fragments = f"array_remove(transform({parts}, part -> {jsons.trim_whitespace('part', _BLANKS)}), '')"
    explode = "posexplode_outer" if keep_blank_lines else "posexplode"
    return (
        lines.selectExpr("*", f"{explode}({fragments}) AS (piece_no, piece)")
        .withColumn("piece_no", expr("piece_no + 1"))
        .drop("line_text")
    )


def prepare_landing_fragments(lines: DataFrame) -> DataFrame:
    """Return each fragment with its arrival time and ``is_object``, used to route it to a zone."""
    is_object = jsons.is_object(jsons.parse("piece"))
    return split_lines(lines).selectExpr(
        "arrived_at", "piece", f"{is_object} AS is_object"
    )


def _may_need_splitting() -> str:
    """Return a cheap SQL predicate that lets most lines skip the fragment regex."""

    def contains_char(character: str) -> str:
        # For a single character, ``split`` is several times faster than ``contains``.
        return f"size(split(line_text, {literal(character)}, 2)) > 1"

    maybe_concatenated = f"contains(line_text, '}}{{') OR {contains_char(' ')} AND contains(line_text, '}} ')"
    return " OR ".join([maybe_concatenated, *map(contains_char, "\t\r\n")])


def parse_fragments(fragments: DataFrame) -> DataFrame:
    """Parse each fragment into flat columns, setting ``error_type`` if it is invalid."""

    def extract_attribute(image: str, name: str) -> str:
        return jsons.string(f"record.dynamodb.{image}.{name}.S")

    timestamp_expr = jsons.integer_literal(
        "record.dynamodb.ApproximateCreationDateTime"
    )
    parsed = evaluate_once(
        evaluate_once(
            fragments, record=jsons.cast(jsons.parse("piece"), RECORD_SCHEMA)
        ),
        image_id=extract_attribute("NewImage", "id"),
        key_id=extract_attribute("Keys", "id"),
        event_timestamp=timestamp_expr,
    )
    return parsed.selectExpr(
        *fragments.columns,
        f"{jsons.string('record.eventID')} AS change_id",
        "coalesce(image_id, key_id) AS id",
        *(f"{extract_attribute('NewImage', name)} AS {name}" for name in IMAGE_COLUMNS),
        f"{jsons.string('record.eventName')} AS event_name",
        "event_timestamp",
        "image_id IS NOT NULL AS has_image",
        f"{extract_attribute('OldImage', 'client_id')} AS old_client_id",
        f"{extract_attribute('OldImage', 'payload')} AS old_payload",
        f"""CASE WHEN record IS NULL THEN 'not_object'
                 WHEN image_id IS NULL AND key_id IS NULL THEN 'no_id'
                 WHEN event_timestamp BETWEEN 0 AND {MAX_EPOCH_MILLIS} THEN NULL
                 ELSE 'no_time' END AS error_type""",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split and parse lines, keeping both valid and invalid fragments."""
    return parse_fragments(split_lines(lines))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Keep only the fragments that are valid change records."""
    return parsed.where("error_type IS NULL").drop("error_type")


def parse_valid_records(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` and return the valid records, including duplicates."""
    return filter_valid_records(parse_lines(lines))


def with_duplicate_flag(records: DataFrame) -> DataFrame:
    """Add ``is_repeat``, which is true if the same change was delivered earlier."""
    flagged = flag_first(records, CHANGE_KEY, ARRIVAL_ORDER, "is_first")
    return flagged.selectExpr(*records.columns, "NOT is_first AS is_repeat")


def deduplicate_changes(records: DataFrame, *columns: str) -> DataFrame:
    """Keep the first delivery of each change, with its key, arrival columns and ``columns``."""
    projected = records.selectExpr(*CHANGE_KEY, *ARRIVAL_ORDER, *columns)
    return first_per_key(projected, CHANGE_KEY, ARRIVAL_ORDER)


def compact_changes(parsed: DataFrame, apply_deletes: bool = True) -> DataFrame:
    """Compact parsed fragments in one shuffle; ``pieces`` is the fragment count of each group.

    Returns one row per ``id`` with its latest change, and one row per distinct invalid ``piece``
    with its ``error_type``. If ``apply_deletes`` is false, valid records without a new image are
    grouped into a single row with a null ``id`` and ``piece``.
    """
    is_applicable = (
        "error_type IS NULL" if apply_deletes else "error_type IS NULL AND has_image"
    )
    change = struct(*IMAGE_COLUMNS, "event_name", "event_timestamp", "change_id")
    return (
        parsed.groupBy(
            expr(f"if({is_applicable}, id, NULL) AS id"),
            expr("if(error_type IS NULL, NULL, piece) AS piece"),
            "error_type",
        )
        .agg(
            count("*").alias("pieces"),
            max_by(change, struct(*change_order())).alias("last"),
        )
        .select("id", "last.*", "piece", "error_type", "pieces")
    )
