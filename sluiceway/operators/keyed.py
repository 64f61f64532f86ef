"""Per-key operators that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

Order = Sequence[str | Column]

# Salt buckets per shuffle partition, enough to distribute a hot key evenly.
SALTS_PER_PARTITION = 32


def first_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each key's first row by ``order_by`` (nulls first). Tasks shuffle one row per key."""
    return _select_per_key(rows, keys, order_by, min_by)


def last_per_key(rows: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return each key's last row by ``order_by`` (nulls first). Tasks shuffle one row per key."""
    return _select_per_key(rows, keys, order_by, max_by)


def _select_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Order, agg_fn: Callable
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    selected = rows.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return selected.selectExpr(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def flag_first(
    rows: DataFrame, keys: Sequence[str], order_by: Order, flag_col: str
) -> DataFrame:
    """Keep all rows and add ``flag_col``, which is true for each key's first row by ``order_by``.

    ``order_by`` must be unique within a key. Rows are first ranked within salt buckets. Only the
    first row of each bucket is then ranked across the key; the rest stay distributed by salt.
    """
    salt_count = SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(*order_by)
    is_first_in_bucket = row_number().over(salted_window) == 1
    candidate_bucket = lit(-1)
    return (
        rows.withColumn("_heat", pmod(xxhash64(*order_by), lit(salt_count)))
        .withColumn(
            "_heat", when(is_first_in_bucket, candidate_bucket).otherwise(col("_heat"))
        )
        .withColumn(flag_col, is_first_in_bucket & (col("_heat") == candidate_bucket))
        .drop("_heat")
    )


def deduplicate_within_batches(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only the first row of each key within every Arrow batch, without a shuffle.

    Spark's ``dropDuplicates`` does this map-side deduplication in batch queries but not in
    streaming ones, where every duplicate would be shuffled to the task that holds its key's state.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_no", [np.arange(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("_no", "min")]
            )
            yield (
                batch
                if len(first_indices) == len(batch)
                else batch.take(first_indices["_no_min"].to_numpy())
            )

    return rows.mapInArrow(deduplicate_batches, rows.schema)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` with null-safe equality, tolerating skewed keys in ``rows``.

    Adaptive query execution (AQE) broadcasts a side that is small at runtime and otherwise splits
    skewed partitions. Its skew join optimisation requires a shuffle directly below both sides of
    the join, which is missing if one side was just aggregated by the same keys. Null-safe equality
    forces both sides to shuffle for the join itself.
    """
    key_aliases = {key: f"_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
