"""Infer draft contracts from stored payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sluiceway.functions import jsons
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import evaluate_once, materialize

# A string member is inferred to be an enum if it has low cardinality across enough events.
ENUM_MAX_VALUES = 8
ENUM_MIN_EVENTS = 20

_MEMBER_KEY = ["event_type", "member_name"]


def profile_members(events: DataFrame) -> DataFrame:
    """Profile the top-level members of JSON object payloads for each event type.

    Each type also gets one row with a null ``member_name`` that holds its total payload count.
    """
    payloads = evaluate_once(events, members=jsons.parse_object("payload"))
    entries = payloads.where("members IS NOT NULL").selectExpr(
        "event_type",
        "inline(concat(map_entries(members), array(NULL))) AS (member_name, value)",
    )
    value_stats = materialize(
        entries.groupBy(
            *_MEMBER_KEY,
            expr(
                f"if({jsons.is_whole('value')}, 'integer', {jsons.kind('value')}) AS json_type"
            ),
            expr(f"{jsons.string('value')} AS text"),
        ).agg(
            expr("count(*) AS present"),
            expr(f"min({jsons.finite_number('value')}) AS least_number"),
            expr(f"max({jsons.finite_number('value')}) AS greatest_number"),
        )
    )
    member_stats = materialize(
        value_stats.groupBy(*_MEMBER_KEY).agg(
            expr("sum(present) AS present"),
            expr("sort_array(collect_set(json_type)) AS types"),
            expr("count(text) AS texts"),
            expr("min(least_number) AS least_number"),
            expr("max(greatest_number) AS greatest_number"),
        )
    )
    # Collect distinct values only for members known to have low cardinality.
    enum_members = member_stats.where(
        f"types = array('string') AND present >= {ENUM_MIN_EVENTS} AND texts <= {ENUM_MAX_VALUES}"
    )
    enum_values = (
        lookup(value_stats, enum_members.select(*_MEMBER_KEY), _MEMBER_KEY, "left_semi")
        .groupBy(*_MEMBER_KEY)
        .agg(expr("sort_array(collect_list(text)) AS allowed_values"))
    )
    totals = member_stats.where("member_name IS NULL").selectExpr(
        "event_type", "present AS payloads"
    )
    widened_types = (
        "if(array_contains(types, 'number'), array_remove(types, 'integer'), types)"
    )
    return materialize(
        lookup(
            lookup(member_stats, enum_values, _MEMBER_KEY), totals, ["event_type"]
        ).selectExpr(
            *_MEMBER_KEY,
            "present",
            "present / payloads AS share",
            "present = payloads AS is_required",
            f"{widened_types} AS json_types",
            "allowed_values",
            "least_number",
            "greatest_number",
        )
    )


def write_draft_contracts(profile: DataFrame, path: str) -> None:
    """Write one contract file per event type to the new directory ``path``, ready for seeding.

    Every observed member is declared, regardless of its frequency.
    """
    constraints = """named_struct('type', json_types, 'enum', allowed_values,
                            'minimum', least_number, 'maximum', greatest_number)"""
    declaration = f"if(member_name IS NULL, NULL, struct(member_name, {constraints}))"
    by_type = profile.groupBy("event_type").agg(
        expr(
            "sort_array(collect_list(if(is_required, member_name, NULL))) AS required"
        ),
        expr(
            f"map_from_entries(sort_array(collect_list({declaration}))) AS properties"
        ),
    )
    schema = "struct('object' AS type, required, properties)"
    entries = f"array(struct(event_type, {schema} AS schema))"
    contracts = by_type.selectExpr(
        f"to_json({entries}, map('ignoreNullFields', 'true'))"
    )
    contracts.write.option("maxRecordsPerFile", 1).text(path)
