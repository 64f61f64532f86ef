"""Queries for dead-letter queue routing, inspection and redrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluiceway.functions import envelope
from sluiceway.jobs.redrive import redrive
from sluiceway.jobs.triage import write_dead_letters
from sluiceway.plans.inputs import WHOLE_TABLE, DataFolder
from sluiceway.reports import dead_letters as reports
from sluiceway.schemas import MESSAGES
from sluiceway.sources.batches import read_batch
from sluiceway.sources.workspace import Workspace


def dead_letter_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected and retry-exhausted messages to a dead-letter sink and return its contents."""
    path = Workspace(spark, "routing").path("dead_letters")
    write_dead_letters(DataFolder(spark, data_dir).settled(), path, WHOLE_TABLE)
    return read_batch(spark, path, WHOLE_TABLE, MESSAGES).selectExpr(
        "message_id", "body", f"{envelope.attribute_text()} AS attribute_text"
    )


def dead_letter_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five oldest dead letters with all their attributes and the total queue depth."""
    return reports.peek(DataFolder(spark, data_dir).table("dead_letter_messages"))


def dead_letter_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose each dead letter using its validation verdict and last logged error."""
    data = DataFolder(spark, data_dir)
    return reports.diagnose(
        data.for_parsing("dead_letter_messages"),
        data.registry(),
        data.for_parsing("handler_logs"),
        data.table("stored_events"),
    )


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess the dead letters using the revised contracts."""
    data = DataFolder(spark, data_dir)
    workspace = Workspace(spark, "redrive")
    dead_letters_df = data.for_parsing("dead_letter_messages")
    registry = data.revised_registry()
    store = data.restore_store(workspace)
    return redrive(
        dead_letters_df, registry, store, workspace.path("redrive"), WHOLE_TABLE
    )
