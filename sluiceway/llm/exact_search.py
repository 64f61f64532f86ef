"""Exact top-k inner product search using branch and bound over columnar vectors.

Candidates are stored column-wise. Each query accumulates scores one block of dimensions at a time,
largest magnitude first. The remaining dimensions can add at most the product of the two residual
norms, so after each block the candidates that cannot reach the top k are pruned and the rest are
compacted (de Vries et al., "Efficient k-NN search on vertically decomposed data", 2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from sluiceway.llm.frames import CELL_KEY, partition_into_cells
from sluiceway.llm.vectors import (
    as_matrix,
    format_results,
    select_top_k_hits,
    hit_schema,
    rank_hits,
    select_valid_vectors,
)
from sluiceway.session import configure

# Relative tolerance on the bounds, so that rounding error never prunes a candidate.
_TOLERANCE = 1e-9

_MAX_BIGINT = 2**63 - 1


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_dimensions: int = 16,
    queries_per_cell: int = 4_096,
    candidates_per_cell: int = 8_192,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs are partitioned into cells, so neither has to fit in memory. Candidates with the
    query's own id are excluded; if fewer than ``k`` remain, all are returned. Ties go to the
    smaller id. Integer vectors produce exact bigint scores, clamped to +/-(2^63 - 1); other types
    produce doubles.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Short vectors
    are zero-padded. Queries are deduplicated, but candidates are not. Other columns are not read.
    """
    element_types = (
        df.schema[vector_col].dataType.elementType for df in (queries, candidates)
    )
    score_type = (
        "bigint"
        if all(isinstance(t, IntegralType) for t in element_types)
        else "double"
    )
    configure(candidates.sparkSession)
    query_vectors = select_valid_vectors(
        queries, id_col, vector_col, score_type
    ).distinct()
    candidate_vectors = select_valid_vectors(candidates, id_col, vector_col, score_type)
    combined = query_vectors.selectExpr("*", "0 AS group", "true AS is_probe").union(
        candidate_vectors.selectExpr("*", "0 AS group", "false AS is_probe")
    )
    hits = (
        partition_into_cells(
            combined, col("draw"), queries_per_cell, candidates_per_cell
        )
        .groupBy(*CELL_KEY)
        .applyInArrow(
            lambda cell: _search_cell(cell, k, block_dimensions), hit_schema(score_type)
        )
    )
    return format_results(rank_hits(hits, k))


class ColumnarVectors:
    """Candidate vectors in columnar layout, with one array per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._columns = np.ascontiguousarray(vectors.T, np.float64)
        self._masses = np.einsum("dc,dc->c", self._columns, self._columns) * (
            1 + _TOLERANCE
        )
        self._longest = np.sqrt(self._masses.max(initial=0))

    def survivors(
        self, query: np.ndarray, candidates: np.ndarray, k: int, block: int
    ) -> np.ndarray:
        """Prune ``candidates`` that cannot reach the top ``k`` and return the remaining indices."""
        dim_order = np.argsort(-np.abs(query))
        slack = _TOLERANCE * np.linalg.norm(query) * self._longest
        partial_scores = np.zeros(len(candidates))
        residual_sq_norms = self._masses[candidates]
        threshold = -np.inf
        for start in range(0, len(query), block):
            if len(candidates) <= k:
                break
            block_dims, remaining_dims = np.split(dim_order[start:], [block])
            values = np.stack(
                [self._columns[dim].take(candidates) for dim in block_dims]
            )
            partial_scores += query[block_dims] @ values
            residual_sq_norms -= np.einsum("dc,dc->c", values, values)

            # Any k full scores give a lower bound on the k-th best; the current top k tighten it.
            top_k = candidates[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(threshold, (query @ self._columns[:, top_k]).min() - slack)
            upper_bounds = partial_scores + np.linalg.norm(
                query[remaining_dims]
            ) * np.sqrt(residual_sq_norms)
            keep_idx = np.flatnonzero(~(upper_bounds < threshold))
            candidates, partial_scores, residual_sq_norms = (
                candidates[keep_idx],
                partial_scores[keep_idx],
                residual_sq_norms[keep_idx],
            )
        return candidates


def _search_cell(cell: pa.Table, k: int, block_dimensions: int) -> pa.Table:
    vectors = as_matrix(cell["vector"])
    ids = cell["id"].to_numpy()
    is_query = cell["is_probe"].to_numpy()
    candidates = np.flatnonzero(~is_query)
    columnar = ColumnarVectors(vectors[candidates])
    candidate_ids = ids[candidates]

    hits = [(candidates[:0], candidates[:0], np.zeros(0, vectors.dtype))]
    for query_idx in np.flatnonzero(is_query):
        eligible = np.flatnonzero(candidate_ids != ids[query_idx])
        unpruned = columnar.survivors(
            vectors[query_idx].astype(np.float64), eligible, k, block_dimensions
        )
        match_idx = candidates[unpruned]
        scores = _inner_products(vectors[match_idx], vectors[query_idx])
        top_k = np.lexsort((ids[match_idx], -scores))[:k]
        hits.append((np.full(len(top_k), query_idx), match_idx[top_k], scores[top_k]))
    return select_top_k_hits(cell, *map(np.concatenate, zip(*hits)), k)


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        vectors.dtype.kind == "i"
        and (np.abs(vectors * 1.0) @ np.abs(query * 1.0) > 2**62).any()
    ):
        exact_products = vectors.astype(object) @ query.astype(object)
        return exact_products.clip(-_MAX_BIGINT, _MAX_BIGINT).astype(np.int64)
    return (vectors * query).sum(axis=1)
