"""Parse, validate and upsert contract files: JSON arrays of ``{"event_type", "schema"}``."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, udf

from sluiceway.contracts import keywords, patterns
from sluiceway.functions import jsons
from sluiceway.functions.sql import let
from sluiceway.operators.keyed import last_per_key
from sluiceway.operators.reuse import evaluate_once

# Pickle the schema validation modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(keywords)
cloudpickle.register_pickle_by_value(patterns)

_ENTRIES = "array<struct<event_type: variant, schema: variant>>"


def _with_entries(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``entries`` and the number of entries before the first invalid one."""
    entry_check = f"coalesce({jsons.string('entry.event_type')}, '') != '' AND entry.schema IS NOT NULL"
    valid_flags = f"array_append(transform(entries, entry -> {entry_check}), false)"
    first_invalid_pos = f"array_position({valid_flags}, false)"
    parsed = evaluate_once(
        files, entries=jsons.cast(jsons.parse("file_text"), _ENTRIES)
    )
    return parsed.withColumn(
        "entries_loaded", expr(f"coalesce(int({first_invalid_pos}) - 1, 0)")
    )


def loadable_entries(files: DataFrame) -> DataFrame:
    """Return the entries before each file's first invalid entry, numbered from 1."""
    # Preserve numeric literals in schemas; as doubles they could be rounded or overflow to infinity.
    raw_entries = jsons.cast(jsons.parse_numbers_as_strings("file_text"), _ENTRIES)
    return (
        _with_entries(files)
        .selectExpr(
            "file_name",
            "loaded_at",
            f"posexplode(slice({raw_entries}, 1, entries_loaded))",
        )
        .selectExpr(
            "file_name",
            "loaded_at",
            "pos + 1 AS entry_no",
            f"{jsons.string('col.event_type')} AS event_type",
            f"{jsons.to_json_preserving_numbers('col.schema')} AS schema_json",
        )
    )


def incomplete_files(files: DataFrame) -> DataFrame:
    """Return the files that cannot be fully loaded, with the loaded entry count and the reason."""
    return (
        _with_entries(files)
        .where("entries IS NULL OR entries_loaded < size(entries)")
        .selectExpr(
            "file_name",
            "entries_loaded",
            """if(entries IS NULL, 'not a JSON array', 'entry without event_type or schema')
               AS problem""",
        )
    )


def upsert_contracts(contracts: DataFrame, files: DataFrame) -> DataFrame:
    """Return the registry with ``files`` upserted, keeping the latest entry per event type."""
    if "source_file" not in contracts.columns:
        contracts = contracts.withColumn("source_file", lit(None).cast("string"))
    entries = loadable_entries(files).withColumnRenamed("file_name", "source_file")
    candidates = contracts.unionByName(entries, allowMissingColumns=True)
    latest = last_per_key(
        candidates, ["event_type"], ["loaded_at", "source_file", "entry_no"]
    )
    return latest.select("event_type", "schema_json", "source_file")


def with_change_type(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add the change type as ``effect``: ``untouched``, ``added``, ``same`` or ``replaced``."""
    previous = before.selectExpr("event_type", "schema_json AS earlier_json")

    def normalize_json(text: str) -> str:
        return f"to_json({let(jsons.normalize_numbers(text), jsons.parse)})"

    return after.join(previous, "event_type", "left").selectExpr(
        *after.columns,
        f"""CASE WHEN source_file IS NULL THEN 'untouched'
                 WHEN earlier_json IS NULL THEN 'added'
                 WHEN {normalize_json("earlier_json")} = {normalize_json("schema_json")} THEN 'same'
                 ELSE 'replaced' END AS effect""",
    )


def is_valid(schema_json: str) -> bool:
    return keywords.review(schema_json)[0]


def validate_contracts(contracts: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``is_valid`` and ``extra_keywords`` for each registered contract and loadable entry."""
    registered = contracts.selectExpr(
        "'registry' AS origin", "0 AS entry_no", "event_type", "schema_json"
    )
    incoming = loadable_entries(files).withColumnRenamed("file_name", "origin")
    validate_udf = udf(
        keywords.review, "is_valid boolean, extra_keywords string", useArrow=False
    )
    return (
        registered.unionByName(incoming.select(registered.columns))
        .withColumn("review", validate_udf("schema_json"))
        .select("origin", "entry_no", "event_type", "review.*")
    )
