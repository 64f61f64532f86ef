"""Multi-level aggregation with grouping sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def with_grand_total(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by each of ``grouping_sets`` (most granular first) and add a grand total.

    Spark's grouping sets return no total for an empty input, so a placeholder row of nulls is
    added. The aggregates must ignore it: count a column, not ``*``.
    """
    keys = grouping_sets[0]
    placeholder = df.sparkSession.sql("SELECT true AS _is_blank")
    include_group = (
        f"bool_or(_is_blank IS NULL) OR grouping_id() = {2 ** len(keys) - 1}"
    )
    return (
        df.unionByName(placeholder, allowMissingColumns=True)
        .groupingSets([*grouping_sets, []], *keys)
        .agg(*aggregates, expr(include_group).alias("_is_shown"))
        .where("_is_shown")
        .drop("_is_shown")
    )
