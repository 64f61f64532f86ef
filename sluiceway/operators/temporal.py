"""As-of and time-range joins that never materialise the matching pairs.

Both sides are unioned into one sequence per key and scanned with a running aggregate, so the work
is linear in the input size even if both sides are heavily skewed towards one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, xxhash64

from sluiceway.operators.ordered import Scan, running_max, running_min, scan_in_order


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    fact_time: Column,
    value_col: str,
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` of its key's facts at or before its time.

    To get the latest fact, make ``value_col`` a struct that starts with the facts' sort columns.
    """
    return _scan_facts_at_probes(
        probes.withColumn("_time", probe_time),
        facts.select(*keys, fact_time.alias("_time"), col(value_col).alias("_value")),
        keys,
        running_max("_value"),
    ).select(*probes.columns, col("_found").alias(value_col))


def min_within_radius(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    probe_time: Column,
    fact_time: Column,
    value_col: str,
    radius: int,
) -> DataFrame:
    """Add to each distinct probe row the minimum ``value_col`` of its key's facts within ``radius``.

    Times are integers and both bounds are inclusive. Time is bucketed into blocks as wide as a
    probe's range, so each range is a suffix of one block plus a prefix of the next. These are
    covered by a backward and a forward running minimum.
    """
    block_width = 2 * radius + 1

    def explode_directions(forward_time: Column, backward_time: Column) -> Column:
        scan_positions = [
            struct(
                lit(direction).alias("_direction"),
                (time - pmod(time, lit(block_width))).alias("_block"),
                (time * direction).alias("_time"),
            )
            for direction, time in ((1, forward_time), (-1, backward_time))
        ]
        return inline(array(*scan_positions))

    partial_mins = _scan_facts_at_probes(
        probes.select(
            "*", explode_directions(probe_time + radius, probe_time - radius)
        ),
        facts.select(
            *keys,
            col(value_col).alias("_value"),
            explode_directions(fact_time, fact_time),
        ),
        [*keys, "_block", "_direction"],
        running_min("_value"),
    )
    return partial_mins.groupBy(*probes.columns).agg(F.min("_found").alias(value_col))


def _scan_facts_at_probes(
    probes: DataFrame, facts: DataFrame, keys: Sequence[str], scan: Scan
) -> DataFrame:
    """Run ``scan`` over each key's facts by ``_time`` and return its value at every probe row."""

    def tag_rows(df: DataFrame, is_probe: bool) -> DataFrame:
        # The hash is a tiebreaker that lets rows with the same key and time span partitions.
        return df.withColumns(
            {"_is_probe": lit(is_probe), "_tie": xxhash64(*df.columns)}
        )

    combined = tag_rows(probes, True).unionByName(
        tag_rows(facts.dropna(subset=[*keys, "_time"]), False), allowMissingColumns=True
    )
    scanned = scan_in_order(combined, keys, ["_time", "_is_probe", "_tie"], _found=scan)
    return scanned.where("_is_probe")
