"""Tests for the triage job and event store: routing, outputs, and failure recovery.

All messages, including the truncated one, are synthetic test data.
"""

import gzip
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluiceway.contracts import ContractError, Registry
from sluiceway.jobs.flow import run_pipeline
from sluiceway.jobs.invocations import RESPONSE_SCHEMA, process_invocations
from sluiceway.jobs.redrive import redrive
from sluiceway.jobs.store import archive_expired, open_archive
from sluiceway.jobs.triage import (
    RETRY_SCHEMA,
    TriageInputs,
    TriageOutputs,
    read_audit,
    read_counters,
    run_triage,
)
from sluiceway.operators.audit import parse_log, get_final_outcomes
from sluiceway.operators.validation import with_envelope
from sluiceway.schemas import MESSAGES
from sluiceway.sources import raw_zone
from sluiceway.sources.batches import batch_folder, read_batches, write_batch
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.messages import read_messages
from tests.support import (
    START,
    SimulatedFailure,
    make_fault,
    snapshot_files,
    make_input_df,
    collect_sorted,
    message,
    outage_at,
    collect_rows,
    make_stored_event,
    write_file,
    write_text,
)

QUEUE_MESSAGES = [
    message("first", ' {"text": "kept"}\n', event_id="e1"),
    message("resent", '{"text": "ignored"}', seconds=1, event_id="e1"),
    message("other_client", event_id="e1", client_id="d"),
    message("cut_off", '{"text": "'),
    message("unknown", event_type="memo"),
    message("invalid", '{"text": 5}', event_id="e2"),
    message("corrected", seconds=1, event_id="e2"),
    message("throttled"),
    message("denied"),
    message("keyless", event_id=""),
    message("unsendable", "[]"),
]
FAULTS = [
    make_fault("throttled", 1),
    make_fault("denied", 1, error_code="AccessDenied"),
    make_fault("invalid", 1),
    make_fault("unsendable", 1, "DLQ"),
]
EXPECTED_OUTCOMES = [
    ("corrected", 1, "ACK"),
    ("cut_off", 3, "MOVED_TO_DLQ"),
    ("denied", 1, "SENT_TO_DLQ"),
    ("first", 1, "ACK"),
    ("invalid", 1, "SENT_TO_DLQ"),
    ("keyless", 1, "SENT_TO_DLQ"),
    ("other_client", 1, "ACK"),
    ("resent", 1, "ACK"),
    ("throttled", 2, "ACK"),
    ("unknown", 1, "SENT_TO_DLQ"),
    ("unsendable", 2, "SENT_TO_DLQ"),
]
EXPECTED_STORED_IDS = ["corrected", "first", "other_client", "throttled"]
EXPECTED_DLQ_IDS = [
    message_id for message_id, _, outcome in EXPECTED_OUTCOMES if outcome != "ACK"
]


def write_contract(directory, schema):
    contract = {"event_type": "note", "schema_json": json.dumps(schema)}
    return write_file(directory / "contracts.parquet", "event_contracts", [contract])


@pytest.fixture
def inputs(tmp_path):
    return TriageInputs(
        write_file(
            tmp_path / "queue.parquet",
            "queue_messages",
            QUEUE_MESSAGES + QUEUE_MESSAGES[:4],
        ),
        write_contract(
            tmp_path, {"type": "object", "properties": {"text": {"type": "string"}}}
        ),
        write_file(tmp_path / "faults.parquet", "call_faults", FAULTS),
    )


@pytest.fixture
def outputs(tmp_path):
    return TriageOutputs.under(str(tmp_path / "out"), lake=str(tmp_path / "out/lake"))


def put(store, batch_id, *messages):
    events_df = with_envelope(make_input_df(store.spark, "queue_messages", messages))
    return collect_sorted(store.put(events_df, batch_id), "message_id")


def test_classifies_routes_and_counts_first_deliveries(
    spark, inputs, outputs, tmp_path
):
    counters = run_triage(spark, inputs, outputs, "b1")
    assert dict(
        collect_sorted(read_audit(spark, outputs.audit), "message_id", "reason")
    ) == {
        "first": "stored",
        "resent": "duplicate",
        "other_client": "stored",
        "cut_off": "malformed",
        "unknown": "unknown_type",
        "invalid": "invalid",
        "corrected": "stored",
        "throttled": "store_retryable",
        "denied": "store_fatal",
        "keyless": "empty_key",
        "unsendable": "invalid",
    }
    assert collect_sorted(EventStore(spark, outputs.store).read(), "id", "payload") == [
        ("c#e1", '{"text": "kept"}'),
        ("c#e2", "{}"),
        ("d#e1", "{}"),
    ]
    assert collect_sorted(
        read_audit(spark, outputs.audit).where("reason = 'invalid'"), "error"
    ) == [
        'the payload breaks the contract "note": type at ""',
        'the payload breaks the contract "note": type at "/text"',
    ]
    dlq_rows = collect_rows(
        spark.read.parquet(batch_folder(outputs.dead_letters, "b1"))
    )
    assert len(dlq_rows) == 4 and all(row in QUEUE_MESSAGES for row in dlq_rows)
    assert collect_sorted(
        read_batches(spark, outputs.retries, RETRY_SCHEMA), "message_id", "cause"
    ) == [
        ("cut_off", "malformed"),
        ("throttled", "store_retryable"),
        ("unsendable", "dlq_send_failed"),
    ]
    counter_cols = (
        "received",
        "unmarshal_errors",
        "processed",
        "retried",
        "sent_to_dlq",
    )
    assert collect_sorted(read_counters(spark, outputs.counters), *counter_cols) == [
        (11, 1, 4, 1, 5)
    ]

    audit_lines_df = raw_zone.read_lines(spark, outputs.audit).selectExpr(
        "xxhash64(line_text) AS entry_id", "now() AS logged_at", "line_text"
    )
    assert collect_sorted(
        parse_log(audit_lines_df).where("is_duplicate"), "message_id"
    ) == ["resent"]

    files_before = snapshot_files(tmp_path / "out")
    assert run_triage(spark, inputs, outputs, "b1") == counters
    assert snapshot_files(tmp_path / "out") == files_before


def test_retries_bring_every_message_to_a_final_outcome(spark, inputs, outputs):
    for batch_id in ("b1", "b2", "b3"):
        run_triage(spark, inputs, replace(outputs, lake=None), batch_id)
        inputs = replace(inputs, messages=batch_folder(outputs.retries, batch_id))
    outcomes_df = get_final_outcomes(read_audit(spark, outputs.audit))
    assert (
        collect_sorted(outcomes_df, "message_id", "receives", "outcome")
        == EXPECTED_OUTCOMES
    )
    assert read_messages(spark, inputs.messages).isEmpty()


def test_invalid_contract_fails_job_before_any_write(spark, inputs, outputs, tmp_path):
    write_contract(tmp_path, {"type": "money"})
    with pytest.raises(ContractError):
        run_triage(spark, inputs, outputs, "b1")
    assert not (tmp_path / "out").exists()


def test_pipeline_recovers_from_failure_at_every_stage(
    spark, inputs, outputs, tmp_path
):
    for stage in ("store/_changes", "lake/raw/", "/counters/", "silver/_changes"):
        with outage_at(stage), pytest.raises(Exception, match=stage):
            run_pipeline(spark, inputs, outputs, "stopped_flow", "b1")
        # Validation results must stay consistent within a batch if contracts change between attempts.
        write_contract(tmp_path, False)
    run_pipeline(spark, inputs, outputs, "stopped_flow", "b1")

    assert (
        collect_sorted(EventStore(spark, outputs.store).read(), "message_id")
        == EXPECTED_STORED_IDS
    )
    assert (
        collect_sorted(
            read_batches(spark, outputs.dead_letters, MESSAGES), "message_id"
        )
        == EXPECTED_DLQ_IDS
    )
    outcomes_df = get_final_outcomes(read_audit(spark, outputs.audit))
    assert (
        collect_sorted(outcomes_df, "message_id", "receives", "outcome")
        == EXPECTED_OUTCOMES
    )
    assert (
        collect_sorted(outcomes_df.where("stored"), "message_id") == EXPECTED_STORED_IDS
    )
    assert raw_zone.read_lines(spark, f"{outputs.lake}/raw").count() == len(
        EXPECTED_STORED_IDS
    )
    assert collect_sorted(spark.table("stopped_flow"), "id") == [
        "c#e1",
        "c#e2",
        "c#throttled",
        "d#e1",
    ]


def test_resuming_failed_batch_rejects_changed_messages(spark, inputs, outputs):
    with outage_at("starts/contracts"), pytest.raises(SimulatedFailure):
        run_triage(spark, inputs, outputs, "b1")
    write_file(
        inputs.messages, "queue_messages", [*QUEUE_MESSAGES, message("newcomer")]
    )
    with pytest.raises(ValueError, match="have changed"):
        run_triage(spark, inputs, outputs, "b1")


def test_sqs_events_are_read_as_messages(spark, tmp_path):
    record = {
        "messageId": "m1",
        "body": "{}",
        "attributes": {
            "SenderId": "sender",
            "SentTimestamp": str(int(START.timestamp()) * 1000),
            "ApproximateReceiveCount": "3",
        },
        "messageAttributes": {"trace": {"dataType": "Binary", "binaryValue": "AKs="}},
    }
    write_text(tmp_path / "events.json", json.dumps({"Records": [record]}))
    trace = {"data_type": "Binary", "string_value": None, "binary_value": b"\x00\xab"}
    trace |= {"string_list_values": None, "binary_list_values": None}
    assert collect_rows(read_messages(spark, str(tmp_path), "sqs")) == [
        {**message("m1"), "attributes": [("trace", trace)], "receive_count": 2}
    ]


def test_every_invocation_gets_response_and_dlq_preserves_list_attributes(
    spark, inputs, outputs, tmp_path
):
    attributes = {
        "route": {"stringListValues": ["a", "a"], "binaryListValues": ["AKs="]}
    }
    truncated, rejected = (
        {"messageId": message_id, "body": body, "messageAttributes": attributes}
        for message_id, body in [("cut_off", "{"), ("refused", "{}")]
    )
    sqs_events = [
        {"Records": [truncated, rejected]},
        {"Records": [rejected]},
        {"Records": []},
    ]
    write_text(tmp_path / "events.json", *map(json.dumps, sqs_events))
    inputs = replace(inputs, messages=f"{tmp_path}/events.json")
    responses_path = f"{tmp_path}/answers"
    process_invocations(spark, inputs, outputs, responses_path, "b1")

    responses_df = read_batches(spark, responses_path, RESPONSE_SCHEMA, "json")
    assert collect_sorted(responses_df, "batchItemFailures.itemIdentifier") == [
        [],
        [],
        ["cut_off"],
    ]
    dlq_attributes_df = spark.read.parquet(outputs.dead_letters).selectExpr(
        "inline(map_values(attributes))"
    )
    assert collect_sorted(
        dlq_attributes_df, "string_list_values", "binary_list_values"
    ) == [(["a", "a"], [b"\x00\xab"])]


def read_gzipped_records(directory):
    """Read records from all gzipped JSON Lines part files under a directory, without Spark."""
    contents = (
        gzip.decompress(file.read_bytes()) for file in Path(directory).rglob("part-*")
    )
    return [json.loads(line) for content in contents for line in content.splitlines()]


def test_audit_log_is_gzipped_and_contains_every_message(spark, inputs, outputs):
    run_triage(spark, inputs, outputs, "b1")
    logged_ids = sorted(
        record["message_id"] for record in read_gzipped_records(outputs.audit)
    )
    assert logged_ids == sorted(msg["message_id"] for msg in QUEUE_MESSAGES)


def test_pipeline_compresses_output_and_reads_uncompressed_input(
    spark, inputs, outputs
):
    new_image = {"id": {"S": "c#older"}}
    change_record = {"ApproximateCreationDateTime": 0, "NewImage": new_image}
    raw_path = Path(outputs.lake, "raw")
    write_text(
        raw_path / "older.txt",
        json.dumps({"eventName": "INSERT", "dynamodb": change_record}),
    )
    run_pipeline(spark, inputs, outputs, "compressed_flow", "b1")

    assert (
        sorted(record["eventID"] for record in read_gzipped_records(raw_path))
        == EXPECTED_STORED_IDS
    )
    ids = collect_sorted(spark.table("compressed_flow"), "id")
    assert ids == ["c#e1", "c#e2", "c#older", "c#throttled", "d#e1"]
    for table_path in (Path(outputs.store), Path(outputs.lake, "silver")):
        footers = map(pq.read_metadata, table_path.glob("*=*/**/*.parquet"))
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}


def test_first_write_wins_for_duplicate_keys(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    assert put(store, "b1", message("m1", event_id="b#c", client_id="a")) == ["m1"]
    late_duplicate = message("m0", seconds=-5, event_id="b#c", client_id="a")
    same_id_different_key = message("m2", event_id="c", client_id="a#b")
    for _ in range(2):
        assert put(store, "b2", late_duplicate, same_id_different_key) == ["m2"]
    assert collect_sorted(store.read(), "id", "message_id") == [
        ("a#b#c", "m1"),
        ("a#b#c", "m2"),
    ]


def test_batch_key_lookup_does_not_shuffle_store(spark, tmp_path, settings):
    range_df = spark.range(400_000, numPartitions=1)
    export_df = range_df.selectExpr("'c' AS client_id", "string(id) AS event_id")
    store = EventStore.from_export(export_df, str(tmp_path))
    batch_df = make_input_df(
        spark, "stored_events", [make_stored_event("7"), make_stored_event("absent")]
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        for batch_size, max_rows_scanned in [
            (2, 40_000),
            (10**6, 400_000),
            (10**8, 400_000),
        ]:
            matched_df = store.rows_for(batch_df, batch_size).select("event_id")
            assert [row.event_id for row in matched_df.collect()] == ["7"]
            plan_node = matched_df._jdf.queryExecution().executedPlan()
            while plan_node.children().nonEmpty():
                assert "Exchange" not in plan_node.nodeName()
                plan_node = plan_node.children().head()
            assert (
                plan_node.metrics().apply("numOutputRows").value() <= max_rows_scanned
            )


def test_partially_committed_batch_is_skipped_on_read_and_rewritten(spark, tmp_path):
    spark.range(1).write.parquet(batch_folder(str(tmp_path), "b1"))
    assert collect_sorted(read_batches(spark, str(tmp_path), "id bigint"), "id") == []
    assert [write_batch(spark.range(2), str(tmp_path), "b1") for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted(read_batches(spark, str(tmp_path), "id bigint"), "id") == [
        0,
        1,
    ]


def test_compaction_merges_small_files_and_preserves_all_events(spark, tmp_path):
    store = EventStore(spark, str(tmp_path))
    for message_id in ("m1", "m2", "m3"):
        put(store, message_id, message(message_id))
    rows_before = collect_sorted(store.read(), "id", "created_at", "batch_id")
    assert store.compact(small_bytes=1) == 0
    assert store.compact() == 3
    reopened_store = EventStore(spark, str(tmp_path))
    assert (
        collect_sorted(reopened_store.read(), "id", "created_at", "batch_id")
        == rows_before
    )
    assert (len(reopened_store.partitions()), reopened_store.unused_folders()) == (
        1,
        [],
    )


def test_interrupted_archival_resumes_without_data_loss_or_duplicates(spark, tmp_path):
    created_at_by_id = {
        "old": "2024-11-07T23:59:59Z",
        "young": "2024-11-08T00:00:00Z",
        "undated": "soon",
    }
    export_df = make_input_df(
        spark,
        "stored_events",
        (
            make_stored_event(event_id, created_at=created_at_by_id[event_id])
            for event_id in created_at_by_id
        ),
    )

    def run_archival():
        store = EventStore.from_export(export_df, str(tmp_path / "store"))
        archive = open_archive(spark, str(tmp_path / "archive"))
        archive_expired(store, archive, START, timedelta(days=60))
        return collect_sorted(store.read(), "event_id"), collect_sorted(
            archive.read(), "event_id"
        )

    with outage_at("store/_changes/00000002"), pytest.raises(SimulatedFailure):
        run_archival()
    assert run_archival() == (["undated", "young"], ["old"])
    assert collect_sorted(spark.read.parquet(str(tmp_path / "store")), "event_id") == [
        "undated",
        "young",
    ]
    files_before = snapshot_files(tmp_path)
    run_archival()
    assert snapshot_files(tmp_path) == files_before


def test_repeated_redrive_does_not_store_duplicates(spark, tmp_path):
    dlq_df = make_input_df(spark, "dead_letter_messages", QUEUE_MESSAGES[3:6])
    registry = Registry.parse(spark, {"note": "true"})
    store = EventStore(spark, str(tmp_path / "store"))
    lake_path = str(tmp_path / "lake")
    reports = [
        redrive(dlq_df, registry, store, str(tmp_path), run_id, lake_path)
        for run_id in ("r1", "r2")
    ]
    assert [collect_sorted(report_df, "outcome") for report_df in reports] == [
        ["malformed", "stored", "unknown_type"],
        ["duplicate", "malformed", "unknown_type"],
    ]
    assert (
        store.read().count()
        == raw_zone.read_lines(spark, f"{lake_path}/raw").count()
        == 1
    )
    remaining_dlq_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "dead_letters/batch=r1"))
    )
    assert sorted(remaining_dlq_rows, key=QUEUE_MESSAGES.index) == QUEUE_MESSAGES[3:5]
