"""Tests for source mixing: targets, quotas and sampled word counts."""

import random
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pyarrow as pa
import pytest

from sluiceway.llm import queries
from sluiceway.llm.mixing import apportion, apply_mix_plan, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    generate_text,
    read_rows,
    table,
    add_conflicting_columns,
)
from tests.support import collect_sorted, collect_rows


def make_weights_df(spark, rows):
    return table(
        spark, pa.schema({"source": pa.string(), "weight": pa.float64()}), rows
    )


def compute_redistributed_targets(sizes, weights, budget, max_repeats):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * uncapped[source] / sum(uncapped.values())
            for source in uncapped
        }
        caps = {source: max_repeats * sizes[source] for source in uncapped}
        if all(targets[source] <= caps[source] for source in uncapped):
            return capped | targets
        capped |= {
            source: caps[source]
            for source in uncapped
            if targets[source] > caps[source]
        }


def assert_standard_mix(plan_rows, texts):
    sizes, sampled_words = Counter(), Counter()
    for row, text in zip(plan_rows, texts, strict=True):
        assert row["size"] == len(WORD_PATTERN.findall(text or ""))
        assert 0 <= row["taken"] <= 2 * row["size"]
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )
    for row in plan_rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
    assert dict(sampled_words) == pytest.approx(targets, rel=0.003, abs=1.5)


def test_quotas_match_sequential_sainte_lague_allocation(spark):
    rng, rows, expected = random.Random(0), [], []
    for group in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 10, rng.randrange(5_000)])
            for _ in range(1 + group % 9)
        ]
        seats, quotas = rng.choice([0, 1, 2, 7, 50, 400]), [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            quotients = [
                Fraction(vote, 2 * quota + 1) for vote, quota in zip(votes, quotas)
            ]
            quotas[quotients.index(max(quotients))] += 1
        rows += [(group, party, vote, seats) for party, vote in enumerate(votes)]
        expected += [(group, party, quota) for party, quota in enumerate(quotas)]
    parties_df = spark.createDataFrame(
        rows, "g long, party long, votes long, seats long"
    )
    assert (
        collect_sorted(
            apportion(parties_df, ["g"], "party", "votes"), "g", "party", "quota"
        )
        == expected
    )


def test_mix_meets_targets_on_edge_case_rows(spark):
    sources = cycle(["b", None, "", "Z", "é", "\uffff", "\U0001f600"])
    rows = [
        (i, text, next(sources))
        for i, text in enumerate([*EDGE_CASE_TEXTS * 3, generate_text(60_000)])
    ]
    rows += [(None, "no id", "b"), (None, "no id", "b"), (1, None, "wordless")]
    actual = collect_rows(
        queries.build_standard_mix_plan(
            add_conflicting_columns(make_documents(spark, rows))
        )
    )
    assert len(actual) == len(rows)
    assert_standard_mix(actual, [row["text"] for row in actual])
    assert_columns_preserved(actual, "size", "target", "taken")


def test_sampling_depends_on_seed_but_not_order_or_partitioning(spark):
    rows = [
        (i, generate_text(5 + i % 20, i), "hot" if i % 4 else f"s{i % 12}")
        for i in range(3_000)
    ]
    weights_df = make_weights_df(
        spark, [("hot", 3), ("s0", 1), ("s4", 0), ("absent", 9)]
    )
    plan_df = plan_mix(make_documents(spark, rows), weights_df, budget=0.25)
    baseline = collect_sorted(plan_df, "doc_id", "source", "size", "taken")
    shuffled_df = make_documents(spark, rows[::-1]).repartition(7)
    assert (
        collect_sorted(
            plan_mix(shuffled_df, weights_df, 0.25), "doc_id", "source", "size", "taken"
        )
        == baseline
    )
    reseeded_df = plan_mix(shuffled_df, weights_df, 0.25, seed=1)
    assert collect_sorted(reseeded_df, "doc_id", "source", "size", "taken") != baseline

    assert {source for _, source, _, n_sampled in baseline if n_sampled} == {
        "hot",
        "s0",
    }
    n_shards = 9 + 1
    assert sum(0 < n_sampled < size for *_, size, n_sampled in baseline) <= 2 * n_shards
    expected_ids = [
        doc_id for doc_id, _, size, n_sampled in baseline if 2 * n_sampled >= size
    ]
    assert collect_sorted(apply_mix_plan(plan_df), "doc_id") == expected_ids
    assert "Python" not in get_executed_plan(plan_df)


def test_empty_input_returns_empty_mix(spark):
    assert not collect_rows(
        apply_mix_plan(queries.build_standard_mix_plan(make_documents(spark, [])))
    )


def test_query_meets_every_target_within_tolerance(spark, realistic):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_rows(realistic, "documents")
    }
    actual = collect_rows(queries.source_mix(spark, realistic.folder))
    assert_standard_mix(actual, [texts_by_id.pop(row["doc_id"]) for row in actual])
    assert not texts_by_id
