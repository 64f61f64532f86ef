"""Queries for loading and validating contracts and reporting on message conformance."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sluiceway.contracts import files
from sluiceway.contracts.keywords import Schema
from sluiceway.contracts.policies import STANDARD_POLICIES
from sluiceway.jobs.registry import seed_registry
from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import conformance
from sluiceway.sources.registry_table import RegistryTable
from sluiceway.sources.workspace import Workspace


def seed_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contract files into a registry copy and return the change type per event type."""
    data = DataFolder(spark, data_dir)
    existing_df = data.table("event_contracts")
    table = RegistryTable.from_export(
        existing_df, Workspace(spark, "seed").path("registry")
    )
    seed_registry(table, data.table("contract_files"))
    return files.with_change_type(table.read(), existing_df)


def contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all registered and incoming schemas, since an invalid one blocks triage startup."""
    data = DataFolder(spark, data_dir)
    return files.validate_contracts(
        data.table("event_contracts"), data.table("contract_files")
    )


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's validation verdict: malformed, unknown_type, invalid or valid."""
    return (
        DataFolder(spark, data_dir)
        .judged()
        .select("message_id", "event_type", "verdict")
    )


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each invalid message's rule violations and their locations for the producer to fix."""
    data = DataFolder(spark, data_dir)
    return conformance.violations(data.deliveries(), data.registry())


def violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rule violations per producer, with counts and a sample message."""
    data = DataFolder(spark, data_dir)
    return conformance.summarize_violations(data.deliveries(), data.registry())


def format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates and times in valid messages that would be rejected if formats were enforced."""
    data = DataFolder(spark, data_dir)
    return conformance.find_format_violations(data.deliveries(), data.registry())


def contract_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, rejections and stored events per contract, including unused contracts."""
    data = DataFolder(spark, data_dir)
    return conformance.usage(
        data.deliveries(), data.table("stored_events"), data.registry()
    )


def unknown_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming event types that have no contract, each with its closest registered match."""
    data = DataFolder(spark, data_dir)
    return conformance.find_unknown_types(data.table("queue_messages"), data.registry())


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages and clients whose verdict the pending contract files would change."""
    data = DataFolder(spark, data_dir)
    return conformance.compute_change_impact(
        data.deliveries(), data.registry(), data.revised_registry()
    )


def trial_contract_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each valid draft contract against the well-formed messages of its event type."""
    data = DataFolder(spark, data_dir)
    return conformance.evaluate_draft_contracts(
        data.deliveries(), data.table("contract_files")
    )


def check_payload_policies(
    spark: SparkSession,
    data_dir: str,
    policies: Mapping[str, Schema] = STANDARD_POLICIES,
) -> DataFrame:
    """Dry-run platform-wide payload policies on all messages and flag new rejections."""
    data = DataFolder(spark, data_dir)
    return conformance.evaluate_policies(data.deliveries(), data.registry(), policies)


def revalidate_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events that the revised contracts would reject, with their first violation."""
    data = DataFolder(spark, data_dir)
    return conformance.find_rejected_events(
        data.for_parsing("stored_events"), data.revised_registry()
    )
