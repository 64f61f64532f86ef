"""Exact percentiles without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when

from sluiceway.operators.ordered import key_total, running_sum, scan_in_order


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Count rows by ``keys``, ``value_col`` and ``keep``, and rank the values within each key.

    Adds ``weight`` (the count), ``reached`` (the cumulative count in ascending order) and
    ``total``. Null values are counted in ``weight`` but excluded from ``reached`` and ``total``.
    """
    histogram = df.groupBy(*keys, value_col, *keep).agg(count("*").alias("weight"))
    non_null_weight = when(col(value_col).isNotNull(), col("weight")).otherwise(0)
    return scan_in_order(
        histogram,
        keys,
        [value_col, *keep],
        reached=running_sum(non_null_weight),
        total=key_total(non_null_weight),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a ranked histogram to its nearest-rank percentile, without interpolation."""
    return expr(f"min({value_col}) FILTER (WHERE reached * 100 >= total * {percent})")
