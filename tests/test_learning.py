"""Evaluate the ML models on held-out data or on synthetic data with known patterns.

The payments and error messages in this file are synthetic test data.
"""

import json
import math
import random
from collections import Counter
from datetime import timedelta
from statistics import fmean

from sluiceway.learning import load_forecast
from sluiceway.learning.anomalies import score_transactions
from sluiceway.learning.error_templates import mine_templates
from sluiceway.learning.segments import SHARE_FEATURES, segment_clients
from sluiceway.plans import learning
from tests.models import intake, payloads, values
from tests.models.logs import parse_audit_logs
from tests.support import (
    START,
    make_input_df,
    collect_sorted,
    collect_rows,
    make_stored_event,
)


def test_classifier_trained_on_stored_events_predicts_queue_event_types(
    spark, realistic
):
    label_counts = Counter(event["event_type"] for event in realistic.stored_events)
    rows = collect_rows(learning.infer_event_type(spark, realistic.folder))
    eval_rows = [row for row in rows if label_counts[row["declared_type"]] >= 5]
    assert (
        fmean(row["predicted_type"] == row["declared_type"] for row in eval_rows)
        >= 0.95
    )


def test_every_json_object_message_is_classified_by_body_only(spark, tables):
    bodies = {row["message_id"]: row["body"] for row in intake.judged(tables)}
    expected_ids = [
        message_id
        for message_id, body in bodies.items()
        if values.decode_object(body) is not None
    ]
    rows = collect_rows(learning.infer_event_type(spark, tables.folder))
    assert sorted(row["message_id"] for row in rows) == sorted(expected_ids)
    assert all(0 <= row["confidence"] <= 1 for row in rows)
    for same_body_rows in values.group_by(
        rows, lambda row: bodies[row["message_id"]]
    ).values():
        assert (
            len({(row["predicted_type"], row["confidence"]) for row in same_body_rows})
            == 1
        )


def test_forecast_error_is_within_tolerance_of_seasonal_baseline(spark, realistic):
    timestamps = [row["logged_at"] for row in parse_audit_logs(realistic)]
    hourly_counts = Counter(
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    )
    start_time = min(hourly_counts).replace(hour=0)

    def compute_seasonal_mean(hour):
        num_weeks = (hour - start_time) // timedelta(weeks=1)
        return fmean(
            hourly_counts[hour - timedelta(weeks=offset + 1)]
            for offset in range(num_weeks)
        )

    rows = collect_rows(learning.forecast_hourly_volume(spark, realistic.folder))
    assert len(rows) == 168 and all(
        row["actual"] == hourly_counts[row["hour_start"]] for row in rows
    )
    mae = fmean(abs(row["forecast"] - row["actual"]) for row in rows)
    assert mae <= 1.05 * fmean(
        abs(compute_seasonal_mean(row["hour_start"]) - row["actual"]) for row in rows
    )


def test_backtest_excludes_holdout_week_from_training(spark):
    def make_logs(hours_df):
        return hours_df.selectExpr(
            "TIMESTAMP '2025-01-06' + id * INTERVAL 1 HOUR AS logged_at"
        )

    baseline_df = make_logs(spark.range(14 * 24))
    spike_df = make_logs(spark.range(7 * 24, 14 * 24))
    assert set(
        collect_sorted(
            load_forecast.backtest(baseline_df.union(spike_df)), "actual", "forecast"
        )
    ) == {(2, 1)}
    assert load_forecast.backtest(make_logs(spark.range(13 * 24))).isEmpty()


def test_segments_are_compact_and_assign_clients_to_nearest_centroid(spark, realistic):
    rows = collect_rows(learning.client_segments(spark, realistic.folder))

    def get_features(row):
        return [row[feature] for feature in SHARE_FEATURES]

    def compute_centroid(members):
        return [
            fmean(feature_values) for feature_values in zip(*map(get_features, members))
        ]

    centroids = {
        segment: compute_centroid(members)
        for segment, members in values.group_by(rows, "segment").items()
    }
    distances = [
        math.dist(get_features(row), centroids[row["segment"]]) for row in rows
    ]
    min_distances = [
        min(math.dist(get_features(row), centroid) for centroid in centroids.values())
        for row in rows
    ]
    global_mean = compute_centroid(rows)
    assert sorted(centroids) == [0, 1, 2, 3]
    assert (
        fmean(
            distance <= min_distance + 0.01
            for distance, min_distance in zip(distances, min_distances)
        )
        >= 0.98
    )
    assert math.sumprod(distances, distances) <= 0.6 * sum(
        math.dist(get_features(row), global_mean) ** 2 for row in rows
    )


def test_clients_with_same_event_type_distribution_share_a_segment(spark):
    events = [make_stored_event("e", client_id=client_id) for client_id in "abc"]
    events[2]["event_type"] = "CARD_ISSUED"
    segments_df = segment_clients(make_input_df(spark, "stored_events", events))
    assert collect_sorted(segments_df, "client_id", "segment") == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]


def test_event_type_shares_are_exact_for_every_client(spark, tables):
    events_by_client = values.group_by(tables.stored_events, "client_id")
    rows = collect_rows(learning.client_segments(spark, tables.folder))
    assert sorted(row["client_id"] for row in rows) == sorted(events_by_client)
    for row in rows:
        events = events_by_client[row["client_id"]]
        for feature, event_type in SHARE_FEATURES.items():
            assert row[feature] == values.count(events, event_type=event_type) / len(
                events
            )


def test_injected_anomalies_get_highest_scores(spark):
    rng = random.Random(2)
    profiles = {"small": (2_000, "PIX", 10), "large": (900_000, "TED", 22)}

    def make_payment(payment_id, account_id, base_cents, method, hour):
        amount_cents = round(base_cents * rng.uniform(0.8, 1.2))
        return (
            payment_id,
            "c",
            account_id,
            method,
            amount_cents,
            START + timedelta(hours=hour),
        )

    inliers = [
        make_payment(f"{account}{i}", account, *profiles[account])
        for account in profiles
        for i in range(500)
    ]
    anomalies = [
        make_payment("amount", "small", 900_000, "PIX", 10),
        make_payment("method", "small", 2_000, "TED", 10),
        make_payment("hour", "small", 2_000, "PIX", 22),
        make_payment("sign", "small", -2_000, "PIX", 10),
    ]
    columns = ["id", "client_id", "account_id", "method", "amount_cents", "occurred_at"]
    scored_df = score_transactions(spark.createDataFrame(inliers + anomalies, columns))
    top_rows = collect_sorted(scored_df, "-anomaly_score", "id", "main_reason")[:4]
    assert {(payment_id, reason) for _, payment_id, reason in top_rows} == {
        (row[0], row[0]) for row in anomalies
    }
    assert collect_sorted(scored_df.where("is_unusual"), "id") == ["amount", "sign"]


def test_every_transaction_gets_a_finite_score(spark, tables):
    rows = collect_rows(learning.transaction_anomaly_scores(spark, tables.folder))
    expected_ids = [
        row["id"] for row in payloads.typed_transactions(tables) if row["is_first"]
    ]
    assert sorted(row["id"] for row in rows) == sorted(expected_ids)
    assert all(0 <= row["anomaly_score"] < math.inf for row in rows)


def test_errors_differing_only_in_values_share_a_template(spark):
    errors = {
        day: f"request 7f3a{day:04} to '{day}x' failed after {day} tries"
        for day in range(30)
    }
    errors[30] = "disk is full"
    errors |= {-i: f"host {'x' * i} is down" for i in range(1, 13)}
    log_entries = [
        {
            "entry_id": day,
            "logged_at": START + timedelta(days=day),
            "line_text": json.dumps({"msg": "message processed", "error": error}),
        }
        for day, error in errors.items()
    ]
    templates_df = mine_templates(
        make_input_df(spark, "handler_logs", log_entries + log_entries)
    )
    assert collect_sorted(
        templates_df, "template", "occurrences", "is_new", "example"
    ) == [
        ("disk is full", 1, True, errors[30]),
        ("host <word> is down", 12, False, errors[-1]),
        ("request <id> to <text> failed after <number> tries", 30, False, errors[29]),
    ]


def test_every_logged_error_maps_to_one_template(spark, tables):
    templates_df = learning.error_templates(spark, tables.folder).where(
        "source = 'error'"
    )
    error_count = sum(row["error"] is not None for row in parse_audit_logs(tables))
    assert sum(collect_sorted(templates_df, "occurrences")) == error_count
