"""Test the generic operators for correctness and partition balance under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    nvl,
    row_number,
    spark_partition_id,
    struct,
)

from sluiceway.operators import ordered
from sluiceway.operators.bloom import build_filter, probe_filter
from sluiceway.operators.components import connected_components
from sluiceway.operators.keyed import flag_first, lookup, deduplicate_within_batches
from sluiceway.operators.temporal import as_of_join, min_within_radius
from tests.models.values import group_by
from tests.support import collect_sorted, collect_rows

NUM_ROWS = 12_000

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows have the key 'hot' and some keys and values are null."""
    return spark.range(NUM_ROWS, numPartitions=6).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 != 0 THEN string(id % 101) END AS key",
        "pmod(hash(id), 500) AS time",
        "if(id % 7 = 0, NULL, pmod(hash(id, 1), 1000)) AS value",
    )


def get_largest_partition_fraction(df):
    sizes = collect_sorted(
        df.groupBy(spark_partition_id()).agg(count(struct("*")).alias("n")), "n"
    )
    return sizes[-1] / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_native_window_functions(skewed, settings, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    cases = {
        "position": (ordered.row_number(), row_number().over(window)),
        "running": (
            ordered.running_sum("value"),
            nvl(F.sum("value").over(window), lit(0)),
        ),
        "highest": (ordered.running_max("value"), F.max("value").over(window)),
        "lowest": (ordered.running_min("value"), F.min("value").over(window)),
        "before": (ordered.lag("value"), lag("value").over(window)),
        "after": (ordered.lead("value"), lead("value").over(window)),
        "total": (
            ordered.key_total("value"),
            F.sum("value").over(Window.partitionBy(*keys)),
        ),
    }
    expected_df = skewed.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    scans = {name: scan for name, (scan, _) in cases.items()}
    with settings({**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "24"}):
        actual_df = ordered.scan_in_order(skewed, keys, ["time", "id"], **scans)
        assert collect_sorted(actual_df, "id", *cases) == collect_sorted(
            expected_df, "id", *cases
        )
        assert get_largest_partition_fraction(actual_df.checkpoint()) < 0.25


def test_flags_first_row_per_key_without_partition_skew(skewed, settings):
    expected_df = skewed.groupBy("key").agg(expr("min_by(id, struct(time, id)) AS id"))
    with settings(NO_COALESCE_CONF):
        flagged_df = flag_first(
            skewed, ["key"], ["time", "id"], "is_first"
        ).checkpoint()
    assert flagged_df.count() == NUM_ROWS
    assert collect_sorted(flagged_df.where("is_first"), "id") == collect_sorted(
        expected_df, "id"
    )
    assert get_largest_partition_fraction(flagged_df) < 0.2


def test_lookup_splits_hot_key_across_partitions(skewed, settings):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(NO_COALESCE_CONF | skew_join_conf):
        joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"]).checkpoint()
    assert joined_df.where("count IS NOT NULL").count() == joined_df.count() == NUM_ROWS
    assert get_largest_partition_fraction(joined_df) < 0.25


def test_deduplicate_within_batches_keeps_one_row_per_key_per_task(skewed):
    deduped_by_key = group_by(
        collect_rows(deduplicate_within_batches(skewed, ["key"])), "key"
    )
    assert deduped_by_key.keys() == {row["key"] for row in collect_rows(skewed)}
    assert [row["id"] for row in deduped_by_key["hot"]] == list(
        range(0, NUM_ROWS, NUM_ROWS // 6)
    )


def test_temporal_joins_match_brute_force(skewed, settings):
    probes_df = skewed.where("id < 600").drop("value")
    facts_df = skewed.where("id BETWEEN 600 AND 900")
    facts_by_key = group_by(collect_rows(facts_df.dropna()), "key")

    def compute_expected(probe, agg_fn, start_time, end_time):
        matches = [
            fact
            for fact in facts_by_key[probe["key"]]
            if start_time <= fact["time"] <= end_time
        ]
        return probe["id"], agg_fn((fact["value"] for fact in matches), default=None)

    join_args = (probes_df, facts_df, ["key"], col("time"), col("time"), "value")
    probe_rows = sorted(collect_rows(probes_df), key=lambda probe: probe["id"])
    with settings(NO_COALESCE_CONF):
        assert collect_sorted(as_of_join(*join_args), "id", "value") == [
            compute_expected(probe, max, 0, probe["time"]) for probe in probe_rows
        ]
        assert collect_sorted(
            min_within_radius(*join_args, radius=4), "id", "value"
        ) == [
            compute_expected(probe, min, probe["time"] - 4, probe["time"] + 4)
            for probe in probe_rows
        ]


def test_connected_components_finds_chains_stars_and_pairs(spark):
    nodes = [f"n{i}" for i in range(1300)]
    random.Random(3).shuffle(nodes)
    chain = nodes[:800]
    star = nodes[800:1200]
    pair_nodes = nodes[1200:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    edges_df = spark.createDataFrame(
        [*edges, ("alone", "alone")], "source string, target string"
    )
    components = group_by(collect_rows(connected_components(edges_df)), "component")
    actual = sorted(sorted(row["node"] for row in rows) for rows in components.values())
    assert actual == sorted(map(sorted, [chain, star, *pairs]))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).selectExpr(
        "id", "string(id DIV 100) AS a", "string(id % 100) AS b"
    )
    bloom_filter = build_filter(keys_df.where("id % 2 = 0"), ["a", "b"])
    matched_df = probe_filter(keys_df, ["a", "b"], bloom_filter, "passes").where(
        "passes"
    )
    true_positives, false_positives = matched_df.selectExpr(
        "count_if(id % 2 = 0)", "count_if(id % 2 = 1)"
    ).first()
    assert true_positives == 30_000 and false_positives < 150
