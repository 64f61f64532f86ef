"""Build typed tables from the JSON payloads in the silver table."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sluiceway.contracts import Contract, Registry
from sluiceway.functions import jsons
from sluiceway.functions.sql import literal, switch
from sluiceway.operators import banking
from sluiceway.operators.keyed import flag_first
from sluiceway.operators.reuse import evaluate_once
from sluiceway.operators.silver import get_current_payloads
from sluiceway.parallel import run_concurrently
from sluiceway.sources.partitioned import PartitionedTable
from sluiceway.sources.workspace import staged

# Maps each supported JSON type to its SQL type and the function that extracts such a value.
CELL_TYPES = {
    "string": ("string", jsons.string),
    "number": ("double", jsons.finite_number),
    "integer": ("bigint", jsons.whole_number),
    "boolean": ("boolean", jsons.boolean),
}

CELL_SCHEMA = "id string, field_name string, event_type string, " + ", ".join(
    f"{json_type}_value {sql_type}" for json_type, (sql_type, _) in CELL_TYPES.items()
)

TRANSACTION_SCHEMA = (
    "id string, client_id string, transaction_id string, account_id string, "
    "transaction_type string, method string, amount_cents bigint, occurred_at timestamp, "
    "is_first boolean"
)
QUARANTINED_TRANSACTION_SCHEMA = (
    "id string, client_id string, payload string, event_timestamp bigint"
)


@dataclass(frozen=True)
class Field:
    """Mapping from a contract property to a table column."""

    name: str
    json_type: str
    column: str


@dataclass(frozen=True)
class EventTable:
    """Table schema for one event type: ``id`` and one column per scalar property."""

    event_type: str
    fields: tuple[Field, ...]

    @classmethod
    def of(cls, contract: Contract) -> EventTable:
        """Derive columns from sanitized, lowercase property names, with a suffix on collisions."""
        fields, used_columns = [], {"id", "write"}
        for name, property_schema in contract.properties.items():
            declared_type = (
                property_schema.get("type")
                if isinstance(property_schema, dict)
                else None
            )
            json_type = next((t for t in CELL_TYPES if declared_type in (t, [t])), None)
            if json_type is None:
                continue
            column = _sanitize_name(name)
            while column in used_columns:
                column += f"_{len(fields) + 1}"
            used_columns.add(column)
            fields.append(Field(name, json_type, column))
        return cls(contract.event_type, tuple(fields))

    def open(self, spark: SparkSession, base_path: str) -> PartitionedTable:
        columns = (
            f"`{field.column}` {CELL_TYPES[field.json_type][0]}"
            for field in self.fields
        )
        # Event types may differ only in case or punctuation; the digest prevents path collisions.
        digest = hashlib.sha256(self.event_type.encode()).hexdigest()[:12]
        path = f"{base_path}/type-{_sanitize_name(self.event_type)[:100]}-{digest}"
        return PartitionedTable(spark, path, ", ".join(["id string", *columns]))

    def typed(self, payloads: DataFrame) -> DataFrame:
        """Parse ``payloads`` into typed rows, dropping any that are not JSON objects."""
        names, columns = zip(*((field.name, field.column) for field in self.fields))
        column_exprs = (
            f"{CELL_TYPES[field.json_type][1](f'members.`{field.column}`')} AS `{field.column}`"
            for field in self.fields
        )
        members = jsons.fields(jsons.parse("payload"), names, columns)
        parsed_df = evaluate_once(payloads, members=members).where(
            "members IS NOT NULL"
        )
        return parsed_df.selectExpr("id", *column_exprs)

    def cells(self, df: DataFrame) -> DataFrame:
        """Unpivot typed rows to one row per non-null cell, with the columns of ``CELL_SCHEMA``."""

        def build_cell_expr(field: Field) -> str:
            values = {
                json_type: f"{sql_type}(NULL)"
                for json_type, (sql_type, _) in CELL_TYPES.items()
            }
            values[field.json_type] = f"`{field.column}`"
            aliased_values = ", ".join(
                f"{value} AS {json_type}_value" for json_type, value in values.items()
            )
            struct_expr = (
                f"struct({literal(field.name)} AS field_name, {aliased_values})"
            )
            return f"if(`{field.column}` IS NULL, NULL, {struct_expr})"

        return df.selectExpr(
            "id",
            f"{literal(self.event_type)} AS event_type",
            f"inline(array({', '.join(map(build_cell_expr, self.fields))}))",
        ).where("field_name IS NOT NULL")


def build_event_tables(
    silver_df: DataFrame, registry: Registry, base_path: str
) -> dict[EventTable, PartitionedTable]:
    """Write one typed table per event type under ``base_path``, with columns from its contract.

    A value is null if the field is missing or has a different JSON type. Silver is read once and
    staged by event type, so each table parses only its own payloads.
    """
    spark = silver_df.sparkSession
    specs = [spec for spec in map(EventTable.of, registry) if spec.fields]
    tables = {spec: spec.open(spark, base_path) for spec in specs}
    table_numbers = {spec.event_type: str(i) for i, spec in enumerate(specs)}
    numbered_df = get_current_payloads(silver_df, list(table_numbers)).selectExpr(
        "id", "payload", f"{switch('event_type', table_numbers, '-1')} AS table_no"
    )
    with staged(numbered_df, ["table_no"]) as payloads:

        def write_table(table_no: int, spec: EventTable) -> None:
            tables[spec].replace_all(
                spec.typed(payloads.where(f"table_no = {table_no}"))
            )

        run_concurrently(
            spark, *(partial(write_table, i, spec) for i, spec in enumerate(specs))
        )
    return tables


def build_transactions(
    silver_df: DataFrame, path: str, quarantine_path: str
) -> DataFrame:
    """Write and return the typed transaction table, quarantining incomplete rows."""
    spark = silver_df.sparkSession
    table = PartitionedTable(spark, path, TRANSACTION_SCHEMA)
    quarantine = PartitionedTable(
        spark, quarantine_path, QUARANTINED_TRANSACTION_SCHEMA
    )
    payloads = get_current_payloads(silver_df, [banking.TRANSACTION_AUTHORIZED])
    parsed_df = banking.with_typed_fields(
        payloads, banking.TRANSACTION_FIELDS
    ).withColumn("payload", expr(f"if({banking.IS_VALID_TRANSACTION}, NULL, payload)"))
    with staged(parsed_df) as typed_df:
        flagged_df = flag_first(
            banking.filter_valid_transactions(typed_df),
            banking.TRANSACTION_KEY,
            banking.TRANSACTION_EVENT_ORDER,
            "is_first",
        )
        run_concurrently(
            spark,
            lambda: table.replace_all(flagged_df),
            lambda: quarantine.replace_all(
                typed_df.where(f"NOT ({banking.IS_VALID_TRANSACTION})")
            ),
        )
    return table.read()


def _sanitize_name(name: str) -> str:
    return re.sub(r"[^a-z0-9]", "_", name.lower()) or "_"
