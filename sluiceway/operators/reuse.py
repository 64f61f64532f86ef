"""Helpers that avoid recomputing expressions and DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sluiceway.session import get_shared_folder


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive SQL expressions as columns that are evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it, which would
    repeat work such as JSON parsing. A generator acts as an optimisation barrier.
    """
    fields = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()
