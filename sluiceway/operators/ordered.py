"""Window functions for skewed keys that have too many rows for one task.

A regular window sends all rows of a key to one task. Here the rows are range-partitioned by key
*and* sort order into evenly sized partitions, so a hot key spans several of them. Each partition
is windowed independently, and partial aggregates of the keys that cross a partition boundary
carry values between partitions.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from sluiceway.operators.reuse import materialize

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Scan:
    """A distributed window function, evaluated in three steps.

    ``summarise(sort_key)`` computes a key's partial aggregate within one partition.
    ``carry(partial, carry_window)`` computes the value carried over from the key's other
    partitions. ``finish(local_window, carry)`` combines the partition-local window result with
    that carry value, which may be null.
    """

    summarise: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[WindowSpec, Column], Column]


def _add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _cumulative_scan(agg_fn: Callable, merge_fn: Callable, value: str | Column) -> Scan:
    return Scan(
        lambda sort_key: agg_fn(value),
        lambda partial, carry_window: agg_fn(partial).over(
            carry_window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda local_window, carry: merge_fn(
            agg_fn(value).over(local_window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )


def _offset_scan(boundary_fn: Callable, offset_fn: Callable, value: str) -> Scan:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    wrapped = struct(col(value).alias("value"))
    return Scan(
        lambda sort_key: boundary_fn(wrapped, sort_key),
        lambda partial, carry_window: offset_fn(partial).over(carry_window),
        lambda local_window, carry: coalesce(
            offset_fn(wrapped).over(local_window), carry
        )["value"],
    )


def running_sum(value: str | Column) -> Scan:
    """Compute the sum up to and including each row, or 0 if there are no non-null values."""
    return _cumulative_scan(F.sum, _add, value)


def running_max(value: str | Column) -> Scan:
    """Compute the maximum non-null value up to and including each row."""
    return _cumulative_scan(F.max, greatest, value)


def running_min(value: str | Column) -> Scan:
    """Compute the minimum non-null value up to and including each row."""
    return _cumulative_scan(F.min, least, value)


def row_number() -> Scan:
    """Compute the 1-based row number within each key, as a bigint."""
    return running_sum(lit(1))


def lag(value: str) -> Scan:
    """Get the previous row's value, or null for a key's first row."""
    return _offset_scan(max_by, F.lag, value)


def lead(value: str) -> Scan:
    """Get the next row's value, or null for a key's last row."""
    return _offset_scan(min_by, F.lead, value)


def key_total(value: str | Column) -> Scan:
    """Compute the sum over all rows of the key."""

    def sum_over_window(column: str | Column, window: WindowSpec) -> Column:
        return F.sum(column).over(window.rowsBetween(*_UNBOUNDED_FRAME))

    return Scan(
        lambda sort_key: F.sum(value),
        sum_over_window,
        lambda local_window, carry: coalesce(
            carry, sum_over_window(value, local_window)
        ),
    )


def scan_in_order(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **scans: Scan
) -> DataFrame:
    """Add one column per scan, computed over each key's rows sorted by ``order_by`` ascending.

    With no keys, the window covers the whole table. Rows that tie on ``order_by`` share a
    partition, so ``order_by`` should end with a tiebreaker.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    carry_cols = {name: lit(None) for name in scans}
    if (
        cross_partition_rows := _find_cross_partition_rows(partitioned, keys)
    ) is not None:
        partitioned = _with_carry_values(
            partitioned, cross_partition_rows, keys, order_by, scans
        )
        carry_cols = {name: col(f"_carried_{name}") for name in scans}

    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    results = [
        scan.finish(local_window, carry_cols[name]).alias(name)
        for name, scan in scans.items()
    ]
    return partitioned.select(*rows.columns, *results)


def _find_cross_partition_rows(
    partitioned: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the rows of keys that span multiple partitions, or None if there are no such keys.

    Only the first and last key of a partition can cross a boundary, so this collects just two
    hashes per partition to the driver.
    """
    key_struct = f"struct({', '.join(keys) or '0'})"
    boundaries = partitioned.groupBy("_slice").agg(
        expr(f"array(xxhash64(min({key_struct})), xxhash64(max({key_struct}))) AS ends")
    )
    partition_counts = Counter(
        key_hash for row in boundaries.collect() for key_hash in set(row.ends)
    )
    shared_hashes = ", ".join(
        f"{key_hash}L" for key_hash, count in partition_counts.items() if count > 1
    )
    return (
        partitioned.where(f"xxhash64({key_struct}) IN ({shared_hashes})")
        if shared_hashes
        else None
    )


def _with_carry_values(
    partitioned: DataFrame,
    cross_partition_rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: dict[str, Scan],
) -> DataFrame:
    sort_key = struct(*order_by)
    partials = cross_partition_rows.groupBy("_slice", *keys).agg(
        *(scan.summarise(sort_key).alias(name) for name, scan in scans.items())
    )
    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    join_key = struct("_slice", *keys)
    carry_values = partials.select(
        join_key.alias("_part"),
        *(
            scan.carry(col(name), carry_window).alias(f"_carried_{name}")
            for name, scan in scans.items()
        ),
    )
    # Safe to broadcast: at most two keys per partition, regardless of table size.
    return partitioned.join(broadcast(carry_values), join_key == col("_part"), "left")
