"""Test that every deterministic query exactly matches its brute-force reference implementation."""

import json
from datetime import timedelta

import pytest

from sluiceway.jobs.typed_tables import (
    QUARANTINED_TRANSACTION_SCHEMA,
    build_transactions,
)
from sluiceway.plans import (
    contracts,
    customers,
    dead_letters,
    feed,
    logs,
    payloads,
    raw_zone,
    silver,
    store,
    streams,
    transactions,
    triage,
)
from sluiceway.plans.inputs import DataFolder
from tests.models import compute_expected_rows, intake, lake, values
from tests.support import (
    assert_same_rows,
    collect_sorted,
    collect_rows,
    run_selected_queries,
)

QUERIES = [
    triage.envelope_extract,
    triage.triage_messages,
    triage.redeliver_until_settled,
    triage.retry_set,
    triage.outcome_counters,
    triage.store_error_classes,
    triage.queue_backlog,
    triage.sender_quality,
    triage.resend_delay_profile,
    triage.queue_to_silver,
    contracts.validate_payloads,
    contracts.contract_violations,
    contracts.violation_summary,
    contracts.format_violations,
    contracts.contract_usage,
    contracts.unknown_event_types,
    contracts.contract_change_impact,
    contracts.check_payload_policies,
    contracts.revalidate_stored_events,
    store.duplicate_report,
    store.composite_id_collisions,
    store.store_silver_reconcile,
    store.client_storage_usage,
    store.compact_event_store,
    store.archive_expired_events,
    dead_letters.dead_letter_routing,
    dead_letters.dead_letter_peek,
    dead_letters.dead_letter_diagnosis,
    dead_letters.dead_letter_redrive,
    feed.backfill_lost_changes,
    feed.split_change_lines,
    feed.change_records,
    feed.bad_change_records,
    feed.change_image_attributes,
    feed.lake_run_counts,
    feed.event_version_history,
    feed.payload_field_changes,
    feed.change_feed_gaps,
    feed.change_arrival_lag,
    feed.silver_as_of,
    raw_zone.land_raw_changes,
    raw_zone.lake_upkeep,
    raw_zone.expire_raw_changes,
    raw_zone.compact_raw_files,
    raw_zone.net_changes_in_range,
    silver.silver_scheduled_refresh,
    silver.stream_latest_state,
    silver.silver_merge_changes,
    silver.silver_stale_copy_repair,
    silver.silver_rebuild_from_export,
    silver.register_silver_table,
    silver.silver_sql_daily_volume,
    payloads.typed_event_tables,
    payloads.payload_schema_drift,
    payloads.payload_field_profile,
    payloads.draft_contracts,
    logs.parse_audit_logs,
    logs.processing_time_stats,
    logs.message_attempt_history,
    logs.zero_loss_audit,
    logs.retry_bursts,
    transactions.typed_transactions,
    transactions.daily_transaction_totals,
    transactions.account_running_balance,
    transactions.repeated_transactions,
    transactions.top_accounts_per_client,
    transactions.card_spend_against_limit,
    customers.orphan_account_references,
    customers.account_activation_funnel,
    customers.customer_overview,
    customers.credit_risk_bands,
    customers.linked_customer_groups,
    streams.stream_conditional_put,
    streams.stream_outcome_counters,
    streams.stream_contract_restart,
    streams.stream_client_fanout,
    streams.stream_lake_latency,
    streams.stream_failure_alerts,
]


def run_and_check_query(query, spark, tables):
    """Run a query, check its deterministic columns against the reference, and return its rows."""
    rows = collect_rows(query(spark, tables.folder))
    assert_same_rows(rows, compute_expected_rows(query, tables))
    return rows


@pytest.fixture(scope="module")
def results(request, spark, tables):
    return run_selected_queries(request, spark, tables)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_brute_force(results, tables, query):
    assert_same_rows(
        results[query].result().to_pylist(), compute_expected_rows(query, tables)
    )


def test_audit_records_include_error_for_every_failure(spark, tables):
    for row in run_and_check_query(triage.audit_records, spark, tables):
        assert (row["error"] is None) if row["status"] == "SUCCESS" else row["error"]
        assert row["duration_ms"] >= 0


def test_seeded_registry_contains_highest_precedence_schemas(spark, tables):
    expected = intake.revised_registry(tables)
    for row in run_and_check_query(contracts.seed_contracts, spark, tables):
        assert values.same(
            values.decode_floats(row["schema_json"]), expected[row["event_type"]]
        )


def test_every_valid_draft_contract_is_evaluated(spark, tables):
    entries = list(intake.parse_contract_entries(tables))
    check_results = collect_rows(contracts.contract_check(spark, tables.folder))
    expected_entries = [{**entry, "origin": entry["file_name"]} for entry in entries]
    expected_entries += [
        {**row, "origin": "registry", "entry_no": 0} for row in tables.event_contracts
    ]
    assert_same_rows(
        check_results,
        (
            values.select_columns(row, "origin entry_no event_type")
            for row in expected_entries
        ),
    )

    valid_keys = {
        (row["origin"], row["entry_no"]) for row in check_results if row["is_valid"]
    }
    drafts = [
        entry
        for entry in entries
        if (entry["file_name"], entry["entry_no"]) in valid_keys
    ]
    trial_results = collect_rows(
        contracts.trial_contract_versions(spark, tables.folder)
    )
    assert_same_rows(
        trial_results,
        (intake.evaluate_contract_entry(tables, draft) for draft in drafts),
    )


def test_transactions_failing_type_conversion_are_quarantined(spark, tables, tmp_path):
    paths = str(tmp_path / "typed"), str(tmp_path / "quarantine")
    typed_ids = set(
        collect_sorted(
            build_transactions(DataFolder(spark, tables.folder).silver(), *paths), "id"
        )
    )
    expected = (
        values.select_columns(row, "id client_id payload event_timestamp")
        for row in lake.current_rows(tables)
        if row["event_type"] == "TRANSACTION_AUTHORIZED" and row["id"] not in typed_ids
    )
    assert_same_rows(
        collect_rows(
            spark.read.schema(QUARANTINED_TRANSACTION_SCHEMA).parquet(paths[1])
        ),
        expected,
    )


def test_conditional_put_sets_created_at_only_on_new_events(spark, tables):
    created_at_by_key = {
        intake.key(event): event["created_at"] for event in tables.stored_events
    }
    for row in run_and_check_query(store.conditional_put, spark, tables):
        if row["message_id"] is None:
            assert row["created_at"] == created_at_by_key[intake.key(row)]
        else:
            assert values.instant(row["created_at"]) and row["created_at"].endswith("Z")


def test_emitted_change_records_are_well_formed_and_unique(spark, tables):
    rows = run_and_check_query(feed.emit_change_feed, spark, tables)
    for row in rows:
        body = json.loads(row["record_text"])["dynamodb"]
        assert lake.cut(row["record_text"]) == [row["record_text"]]
        assert body["Keys"] == {
            "id": {"S": row["id"]},
            "event_id": {"S": row["event_id"]},
        }
        assert all(
            value == {"S": row[name]} for name, value in body["NewImage"].items()
        )
        assert ("ApproximateCreationDateTime" in body) == (
            row["event_timestamp"] is not None
        )
    assert len({json.loads(row["record_text"])["eventID"] for row in rows}) == len(rows)


@pytest.mark.parametrize(
    "build", [silver.silver_build, silver.silver_build_with_deletes]
)
def test_silver_build_sets_same_processed_at_on_all_rows(spark, tables, build):
    timestamps = {
        row["processed_at"] for row in run_and_check_query(build, spark, tables)
    }
    assert len(timestamps) <= 1 and None not in timestamps


def test_streaming_triage_stores_each_new_key_once(spark, tables):
    stored_rows = [
        row
        for row in run_and_check_query(streams.triage_stream, spark, tables)
        if row["stored"]
    ]
    new_keys = [intake.key(row) for row in intake.settled(tables) if row["stored"]]
    assert sorted(map(intake.key, stored_rows)) == sorted(new_keys)
    assert all(row["outcome"] == "ACK" for row in stored_rows)


def test_resends_within_an_hour_are_deduplicated(spark, tables):
    deduped_rows = collect_rows(streams.stream_bounded_dedup(spark, tables.folder))
    messages_by_id = {
        row["message_id"]: row for row in intake.judged(tables) if row["event_id"]
    }
    assert len({row["message_id"] for row in deduped_rows}) == len(deduped_rows)
    assert all(
        row.items() <= messages_by_id[row["message_id"]].items() for row in deduped_rows
    )

    deduped_by_key = values.group_by(deduped_rows, intake.key)
    for key, rows in values.group_by(messages_by_id.values(), intake.key).items():
        is_within_window = rows[-1]["sent_at"] - rows[0]["sent_at"] < timedelta(hours=1)
        assert (
            len(deduped_by_key[key]) == 1 if is_within_window else deduped_by_key[key]
        )
