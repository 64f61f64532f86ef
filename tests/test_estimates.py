"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter
from datetime import timedelta

from sluiceway.jobs import summaries
from sluiceway.plans import estimates
from tests.models import intake
from tests.models.logs import parse_audit_logs
from tests.models.values import group_by
from tests.support import snapshot_files, collect_sorted, collect_rows


def test_distinct_counts_are_within_five_percent(spark, tables):
    keyed_logs = [row for row in parse_audit_logs(tables) if all(intake.key(row))]
    logs_by_day = group_by(keyed_logs, lambda row: row["logged_at"].date())
    rows = collect_rows(estimates.approx_distinct_events(spark, tables.folder))
    assert sorted(row["log_day"] for row in rows) == sorted(logs_by_day)
    for row in rows:
        assert row["records"] == len(logs_by_day[row["log_day"]])
        for window, days in (("day", 1), ("week", 7)):
            dates = [row["log_day"] - timedelta(days=offset) for offset in range(days)]
            events = {
                intake.key(record)
                for day in dates
                for record in logs_by_day.get(day, [])
            }
            exact_counts = {
                "events": len(events),
                "clients": len({client for client, _ in events}),
            }
            for metric, count in exact_counts.items():
                assert abs(row[f"{window}_{metric}"] - count) <= max(3, 0.05 * count)


def test_daily_sketches_stay_small_and_update_incrementally(spark, tmp_path):
    def make_logs_df(day, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            f"TIMESTAMP '2025-01-0{day}' AS logged_at",
            "'c' AS client_id",
            "string(id) AS event_id",
        )

    summaries.update_daily_sketches(
        make_logs_df(1, 0, 200_000).union(make_logs_df(2, 0, 5)), str(tmp_path)
    )
    summaries.update_daily_sketches(make_logs_df(2, 100_000, 300_000), str(tmp_path))
    counts_df = summaries.estimate_distinct_counts(spark, str(tmp_path))
    assert collect_sorted(counts_df, "records", "round(week_events, -4)") == [
        (200_000, 200_000),
        (200_000, 300_000),
    ]
    assert sum(map(len, snapshot_files(tmp_path).values())) < 100_000


def test_percentile_rank_error_is_within_half_a_percent(spark, tables):
    timed_logs = [
        row for row in parse_audit_logs(tables) if row["duration_ms"] is not None
    ]
    groups = {**group_by(timed_logs, "client_id"), None: timed_logs}
    rows = collect_rows(estimates.approx_duration_percentiles(spark, tables.folder))
    assert Counter(row["client_id"] for row in rows) == Counter(groups.keys())
    for row in rows:
        durations = sorted(record["duration_ms"] for record in groups[row["client_id"]])
        count = len(durations)
        assert row["timed"] == count
        for percent in (50, 95, 99) if count else ():
            min_rank = max(1, math.floor((percent - 0.5) * count / 100))
            max_rank = min(count, math.ceil((percent + 0.5) * count / 100 + 1))
            assert (
                durations[min_rank - 1]
                <= row[f"p{percent}_ms"]
                <= durations[max_rank - 1]
            )


def test_heavy_hitter_clients_match_exact_counts(spark, tables):
    counts = Counter(intake.opened(row)["client_id"] for row in tables.queue_messages)
    total = counts.total()
    heavy_hitters_df = estimates.approx_heavy_clients(spark, tables.folder)
    assert collect_sorted(
        heavy_hitters_df, "client_id", "deliveries", "total_deliveries"
    ) == sorted(
        (client, count, total)
        for client, count in counts.items()
        if count * 200 >= total
    )


def test_stored_key_filter_has_no_false_negatives(spark, tables):
    stored_keys = set(map(intake.key, tables.stored_events))
    incoming_keys = {
        intake.key(row) for row in intake.judged(tables) if row["event_id"]
    }
    rows = collect_rows(estimates.approx_stored_key_screen(spark, tables.folder))
    assert sorted(map(intake.key, rows)) == sorted(incoming_keys)
    candidate_keys = {intake.key(row) for row in rows if row["maybe_stored"]}
    assert incoming_keys & stored_keys <= candidate_keys
    assert (
        len(candidate_keys - stored_keys) <= 0.02 * len(incoming_keys - stored_keys) + 3
    )
