"""Test that streaming results are unchanged when rows, including duplicates, are batched randomly."""

from unittest.mock import patch

import pytest

from sluiceway.plans import raw_zone, silver, streams
from sluiceway.plans.inputs import DataFolder
from sluiceway.streaming.replay import Replay
from tests.models import compute_expected_rows, intake, values
from tests.support import assert_same_rows, collect_rows, run_selected_queries

QUERIES = [
    raw_zone.land_raw_changes,
    silver.silver_scheduled_refresh,
    silver.stream_latest_state,
    streams.triage_stream,
    streams.stream_outcome_counters,
    streams.stream_client_fanout,
    streams.stream_lake_latency,
    streams.stream_failure_alerts,
]


def replay_at_random(data, name, workspace, as_text=None):
    random_arrival_expr = "timestamp_micros(floor(rand(7) * 3))"
    return Replay(
        data.table(name), random_arrival_expr, [1, 2], workspace.path(name), as_text
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    with patch.object(DataFolder, "replay", replay_at_random):
        return run_selected_queries(request, spark, tables)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_independent_of_arrival_order(results, tables, query):
    assert_same_rows(
        results[query].result().to_pylist(), compute_expected_rows(query, tables)
    )


def test_conditional_put_stores_one_message_per_key_in_any_arrival_order(spark, tables):
    with patch.object(DataFolder, "replay", replay_at_random):
        rows = collect_rows(streams.stream_conditional_put(spark, tables.folder))
    expected = compute_expected_rows(streams.stream_conditional_put, tables)
    assert_same_rows(
        rows,
        (
            values.select_columns(row, "client_id event_id id is_new")
            for row in expected
        ),
    )
    put_attempts = {
        row["message_id"]: row for row in intake.simulate_conditional_puts(tables)
    }
    columns = "client_id event_id event_type payload"
    for row in filter(lambda row: row["is_new"], rows):
        assert values.select_columns(row, columns) == values.select_columns(
            put_attempts[row["message_id"]], columns
        )
