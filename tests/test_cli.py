"""End-to-end CLI tests, from loading contract files to querying with SQL."""

import json
from itertools import starmap

import pytest

from sluiceway.cli import main
from sluiceway.jobs.store import open_archive
from sluiceway.plans import catalogue
from tests.support import change, line, collect_sorted, message, write_file, write_text


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` in the command to ``tmp_path`` and returns stdout."""

    def run_command(command, *extra_args):
        main(
            [
                *(arg.replace("@", f"{tmp_path}/") for arg in command.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_lists_every_query_with_description(run):
    entries = dict(entry.split(maxsplit=1) for entry in run("list").splitlines())
    assert entries.keys() == catalogue.get_queries().keys()


def test_writes_query_result_to_output_directory(run, spark, realistic, tmp_path):
    run("query --output @result dead_letter_peek", realistic.folder)
    assert collect_sorted(spark.read.parquet(str(tmp_path / "result")), "place") == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_redrives_rejected_event_to_silver_after_contract_is_added(run, tmp_path):
    def register_contract(event_type):
        entry = {"event_type": event_type, "schema": {"type": "object"}}
        write_text(tmp_path / f"files/{event_type}.json", json.dumps([entry]))
        run("seed --files @files --contracts @registry")

    messages = [message("m1"), message("m2", event_type="memo")]
    write_file(tmp_path / "queue/0.parquet", "queue_messages", messages)
    register_contract("note")
    counters = run(
        "flow --messages @queue --contracts @registry --output @out --lake @lake",
        *("--batch-id", "b1", "--table", "events"),
    )
    assert json.loads(counters)["sent_to_dlq"] == 1
    assert "event_type=String:memo" in run("peek --dead-letters @out/dead_letters")

    register_contract("memo")
    run(
        "redrive --dead-letters @out/dead_letters --contracts @registry --store @out/store "
        "--output @redrive --lake @lake --batch-id b1"
    )
    run("refresh-silver --raw @lake/raw --silver @lake/silver --table events")
    sql_output = run(
        "sql --silver @lake/silver --table events", "SELECT id FROM events"
    )
    assert "c#m1" in sql_output and "c#m2" in sql_output

    assert run("compact-store --store @out/store") == "merged 2 folders\n"
    removable = run(
        "removable --raw @lake/raw --store @out/store --silver @lake/silver"
    )
    # The superseded store and silver directories were written by this run, so are already deleted.
    assert removable.splitlines() == [f"{tmp_path}/lake/raw/year=2025/month=01/day=07"]


def test_triages_json_messages_with_format_validation_then_archives(
    run, spark, tmp_path
):
    def to_json_line(message_id, body):
        fields = message(message_id, body)
        return json.dumps(
            {**fields, "attributes": dict(fields["attributes"])}, default=str
        )

    write_text(
        tmp_path / "queue/0.json",
        to_json_line("m1", '"2024-02-29"'),
        to_json_line("m2", '"soon"'),
    )
    contract = {"event_type": "note", "schema_json": '{"format": "date"}'}
    write_file(tmp_path / "contracts.parquet", "event_contracts", [contract])
    counters = run(
        "triage --messages @queue --layout json --contracts @contracts.parquet --assert-formats "
        "--output @out --batch-id b1"
    )
    assert json.loads(counters)["processed"] == json.loads(counters)["sent_to_dlq"] == 1

    run("archive --store @out/store --archive @archive --days 0")
    assert collect_sorted(
        open_archive(spark, str(tmp_path / "archive")).read(), "id"
    ) == ["c#m1"]


def test_lands_and_compacts_change_feed_then_builds_silver(run, tmp_path):
    records = [
        change("a", "INSERT", 0),
        change("b", "INSERT", 0),
        change("b", "REMOVE", 1),
    ] * 2
    write_file(
        tmp_path / "feed/0.parquet", "change_lines", starmap(line, enumerate(records))
    )
    run("land --feed @feed --lake @lake --checkpoint @checkpoint")
    run("compact-raw --raw @lake/raw --output @compacted")
    counts = run(
        "build-silver --raw @compacted/raw --silver @silver --table built --honour-deletes"
    )
    assert json.loads(counts) == {"raw_records": 3, "bad_pieces": 0, "silver_rows": 1}
