"""Queries for schema inference, profiling and flattening of stored payloads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sluiceway.jobs.drafts import profile_members, write_draft_contracts
from sluiceway.jobs.typed_tables import CELL_SCHEMA, build_event_tables
from sluiceway.plans.inputs import DataFolder
from sluiceway.reports import payloads as reports
from sluiceway.sources.tables import create_empty_df
from sluiceway.sources.workspace import Workspace


def typed_event_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a typed table per event type and return one row per non-null cell."""
    data = DataFolder(spark, data_dir)
    output_dir = Workspace(spark, "typed").path("tables")
    tables = build_event_tables(data.silver(), data.registry(), output_dir)
    cell_dfs = (
        layout.cells(table.read()) for layout, table in tables.items() if table.version
    )
    return reduce(DataFrame.unionByName, cell_dfs, create_empty_df(spark, CELL_SCHEMA))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload fields that producers send but the contract does not declare."""
    data = DataFolder(spark, data_dir)
    return reports.detect_schema_drift(data.silver(), data.registry())


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each path and JSON type in stored payloads, at any nesting depth."""
    return reports.profile_fields(
        DataFolder(spark, data_dir).for_parsing("stored_events")
    )


def draft_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a draft contract per event type from stored payloads and return the field profile."""
    profile_df = profile_members(
        DataFolder(spark, data_dir).for_parsing("stored_events")
    )
    write_draft_contracts(profile_df, Workspace(spark, "drafts").path("contracts"))
    return profile_df.where("member_name IS NOT NULL").selectExpr(
        "event_type",
        "member_name",
        "present",
        "is_required",
        "array_join(json_types, ',') AS json_types",
        "array_join(allowed_values, '|') AS allowed_values",
        "least_number",
        "greatest_number",
    )
