"""Input table readers and setup helpers shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sluiceway import schemas
from sluiceway.contracts import Registry
from sluiceway.contracts.files import upsert_contracts
from sluiceway.jobs.triage import TriageInputs, TriageOutputs
from sluiceway.operators.audit import parse_log
from sluiceway.operators.triage import receive_once, settle
from sluiceway.operators.validation import validate_and_deduplicate
from sluiceway.sources.event_store import EventStore
from sluiceway.sources.tables import read_files, read_parquet_balanced
from sluiceway.sources.workspace import Workspace
from sluiceway.streaming.replay import Replay, compute_load_boundaries

# Batch id used when an entire table is processed as a single batch.
WHOLE_TABLE = "all"

# When the store was exported to ``stored_events``.
EXPORTED_AT = datetime(2025, 1, 7, tzinfo=UTC)

_TIME_COLUMNS = {
    "queue_messages": "sent_at",
    "change_lines": "arrived_at",
    "handler_logs": "logged_at",
}


@dataclass(frozen=True)
class DataFolder:
    """A directory containing each table in ``schemas.TABLES`` as ``<name>.parquet``."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return read_files(self.spark, self.location(name), schemas.TABLES[name])

    def for_parsing(self, name: str) -> DataFrame:
        """Like ``table``, but partition the data across all cores even if it is small."""
        return read_parquet_balanced(
            self.spark, self.location(name), schemas.TABLES[name]
        )

    def deliveries(self) -> DataFrame:
        return self.for_parsing("queue_messages")

    def change_lines(self) -> DataFrame:
        return self.for_parsing("change_lines")

    def silver(self) -> DataFrame:
        return self.table("silver_snapshot")

    def log(self) -> DataFrame:
        return parse_log(self.for_parsing("handler_logs"))

    def registry(self) -> Registry:
        return Registry.load(self.table("event_contracts"))

    def revised_registry(self) -> Registry:
        """Return the registry that would result from upserting the pending contract files."""
        revised_df = upsert_contracts(
            self.table("event_contracts"), self.table("contract_files")
        )
        return Registry.load(revised_df)

    def judged(self) -> DataFrame:
        return validate_and_deduplicate(self.deliveries(), self.registry())

    def first_receives(self) -> DataFrame:
        return receive_once(self.judged(), self.table("call_faults"))

    def settled(self) -> DataFrame:
        return settle(self.judged(), self.table("call_faults"))

    def triage_inputs(self) -> TriageInputs:
        return TriageInputs(
            messages=self.location("queue_messages"),
            contracts=self.location("event_contracts"),
            faults=self.location("call_faults"),
        )

    def restore_store(self, workspace: Workspace) -> EventStore:
        """Restore the event store from its export to the path that triage uses in ``workspace``."""
        path = TriageOutputs.under(workspace.root).store
        return EventStore.from_export(self.table("stored_events"), path)

    def replay(
        self, name: str, workspace: Workspace, text_column: str | None = None
    ) -> Replay:
        """Stage a table for replay as similarly sized batches, ordered by its time column."""
        time_column = _TIME_COLUMNS[name]
        boundaries = compute_load_boundaries(self.table(name), time_column)
        return Replay(
            self.for_parsing(name),
            time_column,
            boundaries,
            workspace.path(name),
            text_column,
        )
