"""Test streaming checkpoint recovery, duplicate and late data handling, and idempotent replay.

The malformed lines in this file are synthetic test data.
"""

import json
from datetime import timedelta
from functools import partial

import pytest

from sluiceway.contracts import Registry
from sluiceway.jobs.triage import TriageOutputs, read_audit, read_counters
from sluiceway.schemas import MESSAGES, TABLES
from sluiceway.sources import hashed, raw_zone
from sluiceway.sources.batches import read_batches
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.messages import stream_messages
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.tables import stream_files
from sluiceway.streaming import intake, lake, monitoring
from tests.support import (
    START,
    change,
    make_input_df,
    line,
    collect_sorted,
    message,
    corrupt_parquet_files,
    write_file,
)

SECONDS_PER_YEAR = 365 * 86_400

EARLY_MESSAGES = [message("m1"), message("bad", "[]")]
LATE_MESSAGES = [
    *EARLY_MESSAGES,
    message("resent", event_id="m1"),
    message("ancient", seconds=-SECONDS_PER_YEAR),
]


class StreamReplayHarness:
    """Run a streaming query over input files, forcing a replay of the first micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.inbox = str(folder / "inbox")
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def run(self, start_query, query_args, table_name, *batches):
        for batch_index, rows in enumerate(batches):
            write_file(f"{self.inbox}/{batch_index}.parquet", table_name, rows)
            source_df = stream_files(self.spark, self.inbox, TABLES[table_name])
            start_query(source_df, *query_args, self.checkpoint).awaitTermination()
            if batch_index == 0:
                # Clear the commit log to simulate a crash after the batch wrote all its outputs.
                for commit_file in (self.folder / "checkpoint/commits").iterdir():
                    commit_file.unlink()


@pytest.fixture
def stream(spark, tmp_path):
    return StreamReplayHarness(spark, tmp_path)


@pytest.fixture
def registry(spark):
    return Registry.parse(spark, {"note": '{"type": "object"}'})


@pytest.fixture
def faults(spark):
    return make_input_df(spark, "call_faults", [])


def log_entry(entry_id, minutes=0, **members):
    return {
        "entry_id": entry_id,
        "logged_at": START + timedelta(minutes=minutes),
        "line_text": json.dumps({"msg": "message processed", **members}),
    }


def test_triage_processes_each_message_exactly_once(spark, stream, registry, faults):
    outputs = TriageOutputs.under(stream.output)
    stream.run(
        intake.start_triage,
        [registry, faults, outputs],
        "queue_messages",
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    assert collect_sorted(read_audit(spark, outputs.audit), "message_id", "reason") == [
        ("ancient", "stored"),
        ("bad", "invalid"),
        ("m1", "stored"),
        ("resent", "duplicate"),
    ]
    assert collect_sorted(
        read_batches(spark, outputs.dead_letters, MESSAGES), "message_id"
    ) == ["bad"]
    assert collect_sorted(read_counters(spark, outputs.counters), "received") == [2, 2]


def test_conditional_put_stores_each_key_once(spark, stream, registry):
    query_args = [registry, stream.output]
    stream.run(
        intake.start_conditional_put,
        query_args,
        "queue_messages",
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    assert collect_sorted(EventStore(spark, stream.output).read(), "message_id") == [
        "ancient",
        "m1",
    ]


def test_stream_auto_compacts_small_writes(spark, stream, registry, monkeypatch):
    monkeypatch.setattr(hashed, "WRITES_PER_COMPACTION", 2)
    query_args = [registry, stream.output]
    stream.run(
        intake.start_conditional_put,
        query_args,
        "queue_messages",
        EARLY_MESSAGES,
        LATE_MESSAGES,
        LATE_MESSAGES,
    )
    store = EventStore(spark, stream.output)
    assert len(store.partitions()) == 1 and collect_sorted(
        store.read(), "message_id"
    ) == ["ancient", "m1"]


def test_counters_include_late_messages_and_ignore_duplicates(
    spark, stream, registry, faults
):
    query_args = [registry, faults, stream.output]
    stream.run(
        monitoring.start_outcome_counters,
        query_args,
        "queue_messages",
        EARLY_MESSAGES,
        LATE_MESSAGES,
    )
    counters_df = monitoring.read_outcome_counters(spark, stream.output)
    assert collect_sorted(
        counters_df, "year(minute_start)", "received", "processed"
    ) == [
        (2024, 1, 1),
        (2025, 3, 2),
    ]


def test_max_files_limits_micro_batch_size(spark, stream, registry):
    for i in range(3):
        write_file(f"{stream.inbox}/{i}.parquet", "queue_messages", [message(f"m{i}")])
    source_df = stream_messages(spark, stream.inbox, max_files=2)
    intake.start_validator(
        source_df, registry, 1, stream.output, stream.checkpoint
    ).awaitTermination()
    verdicts_df = read_batches(spark, stream.output, intake.VERDICTS_SCHEMA)
    assert collect_sorted(verdicts_df.groupBy("batch").count(), "count") == [1, 2]


def test_resend_filter_evicts_expired_keys(spark, stream):
    stream.run(
        intake.start_resend_filter,
        [stream.output],
        "queue_messages",
        [message("first", event_id="e")],
        [
            message("quick", seconds=3_599, event_id="e"),
            message("later", seconds=20_000),
        ],
        [message("latest", seconds=20_001)],
        [message("forgotten", seconds=20_002, event_id="e")],
    )
    deduped_df = read_batches(spark, stream.output, intake.FIRST_SENDS_SCHEMA)
    assert collect_sorted(deduped_df, "message_id") == [
        "first",
        "forgotten",
        "later",
        "latest",
    ]


def test_resend_filter_emits_new_keys_regardless_of_lateness(spark, stream):
    late_messages = [
        message(message_id, seconds=-SECONDS_PER_YEAR, event_id="e")
        for message_id in ("ancient", "its copy")
    ]
    batches = (
        [message("m1")],
        [message("m2", seconds=1)],
        [*late_messages, message("m1")],
    )
    stream.run(intake.start_resend_filter, [stream.output], "queue_messages", *batches)
    deduped_df = read_batches(spark, stream.output, intake.FIRST_SENDS_SCHEMA)
    assert collect_sorted(deduped_df, "message_id") == ["ancient", "m1", "m2"]


def test_landing_writes_each_delivery_exactly_once(spark, stream):
    batches = [line(1, "{}{}"), line(2, "junk")], [line(3, "{}", day=1)]
    stream.run(lake.start_landing, [stream.output], "change_lines", *batches)
    landed_df = raw_zone.read_lines(spark, stream.output)
    assert collect_sorted(
        landed_df, "regexp_extract(file_path, 'output/(.*)/part', 1)", "line_text"
    ) == [
        ("errors/year=2025/month=01/day=07/not_object", "junk"),
        ("raw/year=2025/month=01/day=07", "{}"),
        ("raw/year=2025/month=01/day=07", "{}"),
        ("raw/year=2025/month=01/day=08", "{}"),
    ]


def test_late_arriving_changes_do_not_overwrite_newer_state(spark, stream):
    newer_changes = [
        line(1, change("a", "REMOVE", 5)),
        line(2, change("b", "MODIFY", 5)),
    ]
    older_changes = [
        line(i, change(event_id, "INSERT", 0)) for i, event_id in enumerate("abc", 3)
    ]
    stream.run(
        lake.start_latest_state,
        [stream.output],
        "change_lines",
        newer_changes,
        older_changes,
    )
    assert collect_sorted(SilverTable(spark, stream.output).rows(), "id", "day") == [
        ("b", 12),
        ("c", 7),
    ]


def test_fanout_routes_each_change_to_its_client_exactly_once(spark, stream):
    client_change = change("a", "INSERT", 0, client_id="x/y")
    other_client_change = change("b", "INSERT", 0)
    first_batch = [line(1, client_change), line(2, other_client_change)]
    second_batch = [
        line(3, client_change, day=400),
        line(4, change("a", "REMOVE", 1, client_id="x/y")),
    ]
    stream.run(
        lake.start_fanout, [stream.output], "change_lines", first_batch, second_batch
    )
    outbox_df = lake.read_outbox(spark, stream.output, "x/y")
    assert collect_sorted(outbox_df, "event_name") == [
        "INSERT",
        "REMOVE",
    ] and client_change in collect_sorted(outbox_df, "piece")


def test_late_failure_triggers_alert_for_past_window(spark, stream):
    failures = [log_entry(entry_id, status="FAILED") for entry_id in range(5)]
    first_batch = [*failures[:4], log_entry(9, minutes=100_000)]
    stream.run(
        monitoring.start_failure_alerts,
        [stream.output],
        "handler_logs",
        first_batch,
        failures,
    )
    windows_df = monitoring.read_failure_alerts(spark, stream.output)
    assert (
        collect_sorted(windows_df, "records", "alert")
        == [(1, False)] * 4 + [(5, True)] * 4
    )


def test_lake_latency_joins_ack_to_record_from_earlier_batch(spark, stream):
    feed_dir = stream.folder / "feed"
    write_file(
        feed_dir / "0.parquet",
        "change_lines",
        [line(1, change("e", "INSERT", 0), day=1)],
    )
    make_ack = partial(
        log_entry, client_id="c", event_id="e", processing_decision="ACK"
    )
    query_args = [
        stream_files(spark, str(feed_dir), TABLES["change_lines"]),
        stream.output,
    ]
    batches = [make_ack(1, minutes=2)], [
        make_ack(2, minutes=-1),
        make_ack(1, minutes=2),
    ]
    stream.run(monitoring.start_lake_latency, query_args, "handler_logs", *batches)
    latencies_df = monitoring.read_lake_latency(spark, stream.output)
    assert collect_sorted(latencies_df, "entry_id", "latency_ms") == [
        (1, None),
        (2, 86_460_000),
    ]

    corrupt_parquet_files(stream.folder / "output/sightings")
    write_file(
        f"{stream.inbox}/later.parquet", "handler_logs", [make_ack(3, minutes=10_000)]
    )
    source_df = stream_files(spark, stream.inbox, TABLES["handler_logs"])
    monitoring.start_lake_latency(
        source_df, *query_args, stream.checkpoint
    ).awaitTermination()
    assert collect_sorted(
        monitoring.read_lake_latency(spark, stream.output), "entry_id"
    ) == [1, 2, 3]
