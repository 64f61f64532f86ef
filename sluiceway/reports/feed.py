"""Reports on the change feed. Each takes raw feed lines matching ``schemas.CHANGE_LINES``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from sluiceway.functions import images, jsons, times
from sluiceway.functions.sql import digest, let
from sluiceway.operators import changes
from sluiceway.operators.ordered import lag, row_number, scan_in_order
from sluiceway.operators.percentiles import percentile, build_ranked_histogram
from sluiceway.operators.reuse import evaluate_once


def flatten_records(lines: DataFrame) -> DataFrame:
    """Flatten each valid record's new image into columns and flag duplicate deliveries."""
    records = changes.parse_valid_records(lines).select(
        *changes.ARRIVAL_ORDER,
        "change_id",
        "id",
        *changes.IMAGE_COLUMNS,
        "event_name",
        "event_timestamp",
        "has_image",
    )
    return changes.with_duplicate_flag(records).drop("arrived_at")


def extract_image_attributes(lines: DataFrame) -> DataFrame:
    """Extract every scalar value from the new images, including attributes omitted from silver."""
    image = f"variant_get({jsons.parse('piece')}, '$.dynamodb.NewImage')"
    return (
        changes.deduplicate_changes(
            changes.parse_valid_records(lines), "has_image", "piece"
        )
        .where("has_image")
        .selectExpr(
            "line_id", "piece_no", f"inline({images.flatten_image(image, 'piece')})"
        )
    )


def compute_run_counts(lines: DataFrame) -> DataFrame:
    """Return one row of counts reconciling a silver build, from lines read to rows written."""
    conditions = {
        "line_count": "coalesce(piece_no, 1) = 1",
        "pieces": "piece_no IS NOT NULL",
        "bad_pieces": "piece_no IS NOT NULL AND error_type IS NOT NULL",
        "records": "error_type IS NULL",
        "without_image": "error_type IS NULL AND NOT has_image",
    }
    silver_day = expr(f"if({changes.IS_DELETE}, NULL, event_timestamp DIV 86400000)")
    # To count in a single pass, group invalid fragments and records with no image under a null id.
    by_id = (
        changes.parse_fragments(changes.split_lines(lines, keep_blank_lines=True))
        .groupBy(expr("if(error_type IS NULL AND has_image, id, NULL) AS imaged_id"))
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in conditions.items()
            ),
            max_by(silver_day, struct(*changes.change_order())).alias("last_day"),
        )
    )
    return by_id.agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in conditions),
        expr("coalesce(sum(if(imaged_id IS NULL, 0, records - 1)), 0) AS superseded"),
        expr("count_if(imaged_id IS NOT NULL AND last_day IS NULL) AS dropped"),
        expr("count(imaged_id, last_day) AS silver_rows"),
        expr("count(DISTINCT if(imaged_id IS NULL, NULL, last_day)) AS silver_days"),
    )


def find_field_changes(lines: DataFrame) -> DataFrame:
    """Find the top-level payload fields added, removed or changed by each MODIFY record."""

    def parse_normalized(column: str) -> str:
        fields = let(jsons.normalize_numbers(column), jsons.parse_object)
        return f"if({jsons.parse(column)} IS NULL, NULL, {fields})"

    records = changes.parse_valid_records(lines).where("event_name = 'MODIFY'")
    updates = evaluate_once(
        changes.deduplicate_changes(records, "old_payload", "payload"),
        before=parse_normalized("old_payload"),
        after=parse_normalized("payload"),
    )
    old = "before[member_name]"
    new = "after[member_name]"
    difference = f"""CASE WHEN {old} IS NULL THEN 'added'
                          WHEN {new} IS NULL THEN 'removed'
                          WHEN to_json({old}) != to_json({new}) THEN 'changed' END"""
    field_diffs = (
        "transform(array_union(map_keys(before), map_keys(after)), "
        f"member_name -> struct(member_name, {difference} AS difference))"
    )
    return (
        updates.selectExpr("*", f"inline({field_diffs})")
        .where("difference IS NOT NULL")
        .select(
            "line_id", "piece_no", "member_name", "id", "event_timestamp", "difference"
        )
    )


def find_sequence_gaps(lines: DataFrame) -> DataFrame:
    """Find changes inconsistent with the previous change to an id, indicating a missing record."""
    records = changes.deduplicate_changes(
        changes.parse_valid_records(lines),
        f"{digest('payload')} AS new_text",
        f"{digest('old_payload')} AS old_text",
    )
    with_previous = scan_in_order(
        records.select(
            "id", "event_name", "new_text", "old_text", *changes.change_order()
        ),
        ["id"],
        ["event_timestamp", "name_rank", "change_id"],
        version_no=row_number(),
        previous_event_name=lag("event_name"),
        previous_text=lag("new_text"),
    )
    issue = """CASE
        WHEN event_name = 'INSERT' AND previous_event_name IN ('INSERT', 'MODIFY')
            THEN 'insert_over_live'
        WHEN event_name IN ('MODIFY', 'REMOVE') AND previous_event_name = 'REMOVE'
            THEN 'change_after_remove'
        WHEN old_text != previous_text
            THEN 'old_image_mismatch'
    END"""
    return (
        with_previous.withColumn("issue", expr(issue))
        .where("issue IS NOT NULL")
        .select(
            "id",
            "version_no",
            "issue",
            "event_name",
            "previous_event_name",
            "event_timestamp",
        )
    )


def compute_arrival_lag(lines: DataFrame) -> DataFrame:
    """Compute lag statistics and the number of distinct earlier event dates per arrival date."""
    event_date = times.epoch_millis_to_date("event_timestamp")
    lags = (
        changes.parse_valid_records(lines)
        .groupBy(*changes.CHANGE_KEY)
        .agg(F.min("arrived_at").alias("arrived_at"))
        .selectExpr(
            "to_date(arrived_at) AS arrival_date",
            "unix_millis(arrived_at) - event_timestamp AS lag_ms",
            f"if({event_date} < to_date(arrived_at), {event_date}, NULL) AS older_day",
        )
    )
    return (
        build_ranked_histogram(lags, ["arrival_date"], "lag_ms", keep=["older_day"])
        .groupBy("arrival_date")
        .agg(
            expr("sum(weight) AS records"),
            expr("sum(if(older_day IS NULL, 0, weight)) AS late_records"),
            expr("count(DISTINCT older_day) AS older_days"),
            percentile("lag_ms", 50).alias("p50_lag_ms"),
            percentile("lag_ms", 99).alias("p99_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
        )
    )


def get_state_as_of(lines: DataFrame, as_of: datetime) -> DataFrame:
    """Return a snapshot of the store at ``as_of``, with the timestamp of each row's next change."""
    is_applied = col("event_timestamp") <= unix_millis(lit(as_of))
    state = struct(*changes.IMAGE_COLUMNS, "event_name", "event_timestamp")
    return (
        changes.parse_valid_records(lines)
        .groupBy("id")
        .agg(
            max_by(state, when(is_applied, struct(*changes.change_order()))).alias(
                "state"
            ),
            F.min(when(~is_applied, col("event_timestamp"))).alias(
                "next_change_timestamp"
            ),
        )
        .select("id", "state.*", "next_change_timestamp")
        .where(f"NOT {changes.IS_DELETE}")
    )
