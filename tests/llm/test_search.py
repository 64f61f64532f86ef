"""Tests for vector search against a brute-force reference implementation."""

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import queries, statements
from sluiceway.llm.approximate_search import (
    adaptive_scan,
    build_index,
    nearest_neighbours,
)
from sluiceway.llm.exact_search import ColumnarVectors, exact_top_k
from tests.llm.support import (
    embeddings,
    get_executed_plan,
    read_rows,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted, collect_rows

ROWS_WITH_NULLS = [(900, None), (901, [1, None]), (None, [1, 1])]
NON_FINITE_ROWS = [(902, [math.nan, 1]), (903, [math.inf, 1]), (904, [1, -math.inf])]


def inner_product(one, other):
    return sum(x * y for x, y in zip(one, other))


def cosine(one, other):
    return inner_product(one, other) / (math.hypot(*one) * math.hypot(*other))


def brute_force_top_k(query_rows, rows, score_fn, k=5):
    for query_id, query in query_rows:
        scored = sorted(
            (-score_fn(query, vector), row_id)
            for row_id, vector in rows
            if row_id != query_id
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def assert_good_recall(actual, query_rows, rows):
    vectors = dict(rows)
    exact = list(brute_force_top_k(query_rows, rows, cosine))
    assert len(actual) == len(exact)
    for row in actual:
        true_score = cosine(vectors[row["query_id"]], vectors[row["vec_id"]])
        assert row["score"] == pytest.approx(true_score, abs=1e-14)
    by_score = sorted(
        actual, key=lambda row: (row["query_id"], -row["score"], row["vec_id"])
    )
    assert [row["rank"] for row in by_score] == [1, 2, 3, 4, 5] * len(query_rows)
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in result}
        for result in (actual, exact)
    ]
    assert len(set.intersection(*pairs)) >= 0.9 * len(exact)


@pytest.mark.parametrize("cell_size", [37, 10_000])
def test_exact_search_handles_ties_duplicates_and_edge_cases(spark, cell_size):
    vectors = np.random.default_rng(0).integers(-2, 3, (300, 20)).tolist()
    rows = list(
        enumerate([*vectors, *[vectors[0]] * 150, [0] * 20, [], [5, 5], [1] * 25])
    )
    query_rows = [*rows[::9], *rows[-3:]]
    rows.append(rows[5])
    result_df = exact_top_k(
        add_conflicting_columns(
            embeddings(
                spark, [*query_rows, *query_rows[:3], *ROWS_WITH_NULLS], pa.int64()
            )
        ),
        add_conflicting_columns(
            embeddings(spark, [*rows, *ROWS_WITH_NULLS], pa.int64())
        ),
        k=5,
        block_dimensions=4,
        queries_per_cell=cell_size // 2,
        candidates_per_cell=cell_size,
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(query_rows, rows, inner_product)
    )


def test_exact_float_search_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [0.5, 2.0]), (2, [-1.0, 0.25]), (3, [4.0, 4.0])]
    df = embeddings(spark, [*rows, *NON_FINITE_ROWS])
    assert_same_rows(
        collect_rows(exact_top_k(df, df, 5)),
        brute_force_top_k(rows, rows, inner_product),
    )


def test_large_integer_scores_are_exact_and_saturate_at_bigint_max(spark):
    rows = [(1, [2**31, 0]), (2, [2**31, 1]), (3, [2**31, -1]), (4, [2**40, 0])]
    query_df = embeddings(spark, [(0, [2**31, 1])], pa.int64())
    actual = collect_sorted(
        exact_top_k(query_df, embeddings(spark, rows, pa.int64()), 3), "rank", "score"
    )
    assert actual == [(1, 2**63 - 1), (2, 2**62 + 1), (3, 2**62)]


def test_score_bounds_prune_candidates_to_top_k():
    vectors = np.random.default_rng(1).normal(size=(5_000, 64))
    candidates = ColumnarVectors(vectors).survivors(
        vectors[0], np.arange(1, 5_000), k=5, block=16
    )
    assert set(candidates) == set(np.argsort(-vectors @ vectors[0])[1:6])


def test_adaptive_scan_prunes_distant_candidate_after_first_block():
    query = np.zeros((1, 32), np.float32)
    blocks = [
        np.array([[0.01] * 16, [0.5] * 16], np.float32),
        np.zeros((1, 16), np.float32),
    ]
    _, candidates = adaptive_scan(
        query, blocks, np.ones((1, 2), bool), np.array([1.0]), k=5
    )
    assert candidates.tolist() == [0]


def test_clustered_vectors_need_few_probes_despite_skew(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 40))[[*range(30)] * 50 + [0] * 700]
    scales = rng.uniform(0.1, 10, (len(centres), 1))
    rows = list(enumerate((scales * rng.normal(centres, 0.3)).tolist()))
    index = build_index(embeddings(spark, rows, pa.float64()))
    assert index.entries.count() == len(rows)
    assert index.quantizer.probes < len(index.quantizer.centroids) / 2
    result_df = nearest_neighbours(
        embeddings(spark, rows[::47], pa.float64()), index, 5, cell_size=30
    )
    assert_good_recall(collect_rows(result_df), rows[::47], rows)


def test_approximate_search_handles_ties_duplicates_and_edge_cases(spark):
    rows = [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [4, 0]),
        (4, [-1]),
        (5, [3, 4, 12]),
        (6, [2.0**-100, 0]),
    ]
    invalid_rows = [(7, [0, 0]), (8, []), *ROWS_WITH_NULLS, *NON_FINITE_ROWS]
    df = add_conflicting_columns(embeddings(spark, [*rows, rows[0], *invalid_rows]))
    actual = collect_rows(nearest_neighbours(df, build_index(df), 9))
    assert_same_rows(actual, brute_force_top_k(rows, [*rows, rows[0]], cosine, 9))


def test_empty_input_or_self_match_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1, 2])])
    for query_df, candidate_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert not collect_rows(exact_top_k(query_df, candidate_df, 5))
        assert not collect_rows(
            nearest_neighbours(query_df, build_index(candidate_df), 5)
        )


def test_exact_query_matches_reference_sql(spark, realistic):
    result_df = queries.top_inner_products(spark, realistic.folder)
    assert not re.search("NestedLoop|Cartesian", get_executed_plan(result_df))
    expected = run_duckdb_query(realistic, "embeddings", statements.TOP_INNER_PRODUCTS)
    assert_same_rows(collect_rows(result_df), expected)


def test_approximate_query_reaches_90_percent_recall(spark, realistic):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(realistic, "embeddings")
    ]
    actual = collect_rows(queries.cosine_neighbours(spark, realistic.folder))
    assert_good_recall(actual, [row for row in rows if row[0] % 50 == 0], rows)
