"""Shared DataFrame helpers for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    sequence,
    split,
    when,
)

from sluiceway.operators.keyed import lookup
from sluiceway.sources.workspace import Workspace

CELL_KEY = ("group", "probe_part", "held_part")


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_words(text: str | Column, whitespace: str = "\t\n\v\f\r") -> Column:
    """Split text into non-empty words on spaces and ``whitespace``; null yields an empty array."""
    return array_remove(split_on_whitespace(text, whitespace), "")


def split_on_whitespace(text: str | Column, whitespace: str) -> Column:
    """Split text on spaces and on each character in ``whitespace``, keeping empty strings."""
    normalized = original = coalesce(text, lit(""))
    # A few literal replacements and a single-character split are faster than a regular expression.
    for char in whitespace:
        # ``contains`` scans faster than ``replace``, which exits early on an empty search string.
        search = when(original.contains(char), char).otherwise("")
        normalized = replace(normalized, search, lit(" "))
    return split(normalized, " ")


def stash_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add ``working_cols`` and rename the input columns to avoid name collisions."""
    return rows.select("*", *working_cols.values()).toDF(
        *(f"_given_{i}" for i in range(len(rows.columns))), *working_cols
    )


def restore_columns(
    stashed: DataFrame, rows: DataFrame, results: Mapping[str, Column]
) -> DataFrame:
    """Undo ``stash_columns(rows)`` and add ``results``, replacing columns of the same name."""
    pending = {name.lower(): result.alias(name) for name, result in results.items()}
    restored_cols = [
        pending.pop(name.lower(), col(f"_given_{i}").alias(name))
        for i, name in enumerate(rows.columns)
    ]
    return stashed.select(*restored_cols, *pending.values())


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared workspace and read it back.

    The data is kept until the application ends. Unlike a checkpoint, it is compressed and has a
    known size, so Spark broadcasts it if and only if it is small.
    """
    path = Workspace(rows.sparkSession, "corpus").path("rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration for actions run inside the block."""
    previous = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def sample_by_hash(rows: DataFrame, row_count: int, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows, selected and ordered by the hash column ``draw``.

    Rows are prefiltered by hash so that only about twice ``limit`` rows are sorted.
    """
    prefiltered = rows.where(pmod("draw", lit(max(row_count, 1))) < 2 * limit)
    return prefiltered.orderBy("draw").limit(limit)


def partition_into_cells(
    rows: DataFrame, row_hash: Column, max_probes: int, max_candidates: int
) -> DataFrame:
    """Add the ``CELL_KEY`` columns so each probe-candidate pair in a group shares exactly one cell.

    ``rows`` must have ``group`` and ``is_probe`` columns. Oversized groups are split into a grid by
    ``row_hash``, and each record is replicated along its grid row or column. This limits a cell to
    about ``max_probes`` probes and ``max_candidates`` candidates, regardless of group size.
    """
    grid_sizes = rows.groupBy("group").agg(
        ceil(count_if("is_probe") / max_probes).alias("probe_parts"),
        ceil(count_if(~col("is_probe")) / max_candidates).alias("held_parts"),
    )
    oversized_groups = materialize(
        grid_sizes.where("greatest(probe_parts, held_parts) > 1")
    )
    probe_parts, candidate_parts = (
        greatest(name, lit(1)) for name in grid_sizes.columns[1:]
    )
    is_probe = col("is_probe")
    salt = pmod(row_hash, when(is_probe, probe_parts).otherwise(candidate_parts))
    replica_ids = sequence(
        lit(0), when(is_probe, candidate_parts).otherwise(probe_parts) - 1
    )
    return (
        lookup(rows, oversized_groups, ["group"])
        .withColumn("across", explode(replica_ids))
        .select(
            *rows.columns,
            when(is_probe, salt).otherwise(col("across")).alias("probe_part"),
            when(is_probe, col("across")).otherwise(salt).alias("held_part"),
        )
    )
