"""Command-line interface with one subcommand per job. All locations accept any Hadoop path."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs import raw, silver, store
from sluiceway.jobs.flow import run_pipeline
from sluiceway.jobs.invocations import process_invocations
from sluiceway.jobs.redrive import redrive
from sluiceway.jobs.registry import seed_registry
from sluiceway.jobs.triage import TriageInputs, TriageOutputs, run_triage
from sluiceway.jobs.upkeep import maintain_lake
from sluiceway.operators.triage import RedeliveryPolicy
from sluiceway.plans import catalogue
from sluiceway.reports.dead_letters import peek
from sluiceway.schemas import CHANGE_LINES
from sluiceway.session import build_session
from sluiceway.sources import catalog, raw_zone
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.messages import LAYOUTS, read_messages, stream_messages
from sluiceway.sources.registry_table import (
    RegistryTable,
    load_registry,
    read_contract_files,
)
from sluiceway.sources.silver_table import SilverTable
from sluiceway.sources.tables import read_files, stream_files
from sluiceway.streaming import intake, lake

_OPTIONS: dict[str, dict] = {
    "name": {
        "choices": catalogue.get_queries(),
        "metavar": "NAME",
        "help": "see 'list'",
    },
    "data_dir": {"help": "the folder of input tables"},
    "statement": {"help": "SQL text"},
    "--archive": {"help": "the archive of old events"},
    "--assert-formats": {
        "action": "store_true",
        "help": "refuse bad dates and date-times",
    },
    "--batch-id": {
        "help": "names the batch; give it again to finish a run that stopped"
    },
    "--checkpoint": {"help": "where the stream remembers its progress"},
    "--contracts": {"help": "the contract registry"},
    "--days": {
        "type": int,
        "default": 60,
        "help": "how long data is kept (default: 60)",
    },
    "--dead-letters": {"help": "a folder of dead letters"},
    "--faults": {"help": "a table of store and dead-letter calls that fail"},
    "--feed": {"help": "the folder in which change lines arrive"},
    "--files": {"help": "a folder of contract files"},
    "--honour-deletes": {
        "action": "store_true",
        "help": "let REMOVE records remove rows",
    },
    "--interval": {
        "help": "keep running, e.g. every '5 seconds'; else stop when caught up"
    },
    "--lake": {"help": "the folder that holds raw/, errors/ and silver/"},
    "--layout": {
        "choices": LAYOUTS,
        "default": "parquet",
        "help": "how messages are stored",
    },
    "--max-files": {"type": int, "help": "the most files in one batch"},
    "--max-receives": {
        "type": int,
        "default": RedeliveryPolicy.max_receives,
        "help": "default: 3",
    },
    "--messages": {"help": "the queue messages"},
    "--output": {"help": "the folder to write to"},
    "--raw": {"help": "the raw zone"},
    "--rows": {
        "type": int,
        "default": 20,
        "help": "how many rows to print (default: 20)",
    },
    "--silver": {"help": "the silver table's folder"},
    "--store": {"help": "the event store"},
    "--table": {
        "default": "silver",
        "help": "silver's name in the catalog (default: silver)",
    },
    "--until-settled": {
        "action": "store_true",
        "help": "make all receives, not just the next",
    },
}
_INGEST_OPTIONS = "--faults --layout --assert-formats --max-receives"
_TRIGGER_OPTIONS = "--interval --max-files"

Command = Callable[[SparkSession, Namespace], None]

# Maps each subcommand to its handler, required options and optional options.
_COMMANDS: dict[str, tuple[Command, list[str], list[str]]] = {}


def _register_command(
    name: str, required: str, optional: str = ""
) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, required.split(), optional.split())
        return handler

    return register


@_register_command("query", "name data_dir", "--output --rows")
def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a directory of tables."""
    _write_or_show(catalogue.get_queries()[args.name](spark, args.data_dir), args)


@_register_command("seed", "--files --contracts")
def _seed(spark: SparkSession, args: Namespace) -> None:
    """Load contract files into the registry."""
    seed_registry(
        RegistryTable(spark, args.contracts), read_contract_files(spark, args.files)
    )


@_register_command(
    "triage",
    "--messages --contracts --output --batch-id",
    f"{_INGEST_OPTIONS} --lake --until-settled",
)
def _triage(spark: SparkSession, args: Namespace) -> None:
    """Validate a batch of messages, store the deduplicated valid events and route the rest."""
    inputs, outputs, policy = _build_triage_config(args)
    _print_counts(
        run_triage(spark, inputs, outputs, args.batch_id, args.until_settled, policy)
    )


@_register_command(
    "triage-stream",
    "--messages --contracts --output --checkpoint",
    f"{_INGEST_OPTIONS} --lake {_TRIGGER_OPTIONS}",
)
def _triage_stream(spark: SparkSession, args: Namespace) -> None:
    """Triage message files as they arrive."""
    inputs, outputs, policy = _build_triage_config(args)
    deliveries = stream_messages(spark, args.messages, args.layout, args.max_files)
    registry = inputs.load_contracts(spark)
    faults = inputs.read_faults(spark)
    intake.start_triage(
        deliveries, registry, faults, outputs, args.checkpoint, args.interval, policy
    ).awaitTermination()


@_register_command(
    "flow",
    "--messages --contracts --output --lake --batch-id",
    f"{_INGEST_OPTIONS} --table",
)
def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Process a batch end to end, from the queue to the silver table in the catalog."""
    inputs, outputs, policy = _build_triage_config(args)
    _print_counts(
        run_pipeline(spark, inputs, outputs, args.table, args.batch_id, policy)
    )


@_register_command(
    "answer", "--messages --contracts --output --batch-id", "--faults --lake"
)
def _process_invocations(spark: SparkSession, args: Namespace) -> None:
    """Triage queue invocation payloads and write a response for each."""
    inputs = TriageInputs(args.messages, args.contracts, args.faults)
    outputs = TriageOutputs.under(args.output, args.lake)
    _print_counts(
        process_invocations(
            spark, inputs, outputs, f"{args.output}/responses", args.batch_id
        )
    )


@_register_command("peek", "--dead-letters")
def _peek(spark: SparkSession, args: Namespace) -> None:
    """Show the oldest dead letters and the total count."""
    peek(read_messages(spark, args.dead_letters)).orderBy("place").show(truncate=False)


@_register_command(
    "redrive", "--dead-letters --contracts --store --output --batch-id", "--lake"
)
def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Revalidate dead letters and store those that now pass."""
    dead_letters = read_messages(spark, args.dead_letters)
    registry = load_registry(spark, args.contracts)
    event_store = EventStore(spark, args.store)
    report = redrive(
        dead_letters, registry, event_store, args.output, args.batch_id, args.lake
    )
    report.groupBy("outcome").count().show()


@_register_command("archive", "--store --archive", "--days")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move expired events from the event store to the archive."""
    event_store = EventStore(spark, args.store)
    archive = store.open_archive(spark, args.archive)
    store.archive_expired(
        event_store, archive, datetime.now(UTC), timedelta(days=args.days)
    )


@_register_command("compact-store", "--store")
def _compact_store(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the event store."""
    print(f"merged {EventStore(spark, args.store).compact()} folders")


@_register_command("land", "--feed --lake --checkpoint", _TRIGGER_OPTIONS)
def _ingest_raw(spark: SparkSession, args: Namespace) -> None:
    """Append a change feed to the lake's raw zone."""
    lines = stream_files(spark, args.feed, CHANGE_LINES, args.max_files)
    lake.start_landing(
        lines, args.lake, args.checkpoint, args.interval
    ).awaitTermination()


@_register_command("keep-lake", "--feed --lake --batch-id", "--table --days")
def _maintain_lake(spark: SparkSession, args: Namespace) -> None:
    """Ingest one change feed batch, update the silver table and expire old raw partitions."""
    lines = read_files(spark, args.feed, CHANGE_LINES)
    maintain_lake(lines, args.lake, args.batch_id, args.table, args.days)


@_register_command("compact-raw", "--raw --output")
def _compact_raw(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of a raw zone without duplicate or malformed records."""
    lines = raw_zone.as_change_lines(raw_zone.read_lines(spark, args.raw))
    daily_summary = raw.compact(
        lines, f"{args.output}/raw", f"{args.output}/quarantine"
    )
    daily_summary.orderBy("arrival_date").show()


@_register_command("build-silver", "--raw --silver", "--table --honour-deletes")
def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Build the silver table from the entire raw zone."""
    if args.honour_deletes:
        lines = raw_zone.read_lines(spark, args.raw)
        _print_counts(silver.rebuild_silver(SilverTable(spark, args.silver), lines))
    else:
        _print_counts(silver.build_silver(spark, args.raw, args.silver))
    catalog.register_silver(SilverTable(spark, args.silver), args.table)


@_register_command("refresh-silver", "--raw --silver", "--table --honour-deletes")
def _refresh_silver(spark: SparkSession, args: Namespace) -> None:
    """Merge raw files added since the last run into the silver table."""
    lake.refresh_silver(spark, args.raw, args.silver, args.table, args.honour_deletes)


@_register_command("sql", "statement --silver", "--table --output --rows")
def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the silver table."""
    catalog.discover_partitions(spark, args.table, args.silver)
    _write_or_show(catalog.run_sql(spark, args.statement), args)


@_register_command("removable", "", "--raw --store --silver --days")
def _list_removable(spark: SparkSession, args: Namespace) -> None:
    """List expired and superseded folders that can be deleted. Run this between jobs."""
    folders = []
    if args.raw:
        partitions = raw_zone.list_day_partitions(spark, args.raw)
        today = datetime.now(UTC).date()
        folders += [
            f"{args.raw}/{day}"
            for day in raw_zone.find_expired_partitions(partitions, today, args.days)
        ]
    if args.store:
        folders += EventStore(spark, args.store).unused_folders()
    if args.silver:
        folders += SilverTable(spark, args.silver).unused_folders()
    for folder in folders:
        print(folder)


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalogue.get_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    args.run(build_session(args.master), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sluiceway", description="Event triage and change data."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required + optional:
            required_kwargs = (
                {"required": option in required} if option.startswith("--") else {}
            )
            subparser.add_argument(option, **_OPTIONS[option], **required_kwargs)
    return parser


def _build_triage_config(
    args: Namespace,
) -> tuple[TriageInputs, TriageOutputs, RedeliveryPolicy]:
    return (
        TriageInputs(
            args.messages, args.contracts, args.faults, args.layout, args.assert_formats
        ),
        TriageOutputs.under(args.output, args.lake),
        RedeliveryPolicy(args.max_receives),
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _print_counts(counts: object) -> None:
    print(json.dumps(asdict(counts)))
