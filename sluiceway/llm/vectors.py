"""Shared helpers for exact and approximate vector search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, forall, lit, row_number, xxhash64

from sluiceway.llm.ragged import get_lengths


def is_finite(vector: str | Column) -> Column:
    """Return whether a vector is non-null and all its components are finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(all_finite, lit(False))


def select_valid_vectors(
    df: DataFrame, id_col: str, vector_col: str, element_type: str
) -> DataFrame:
    """Return ``id``, ``vector`` and their hash ``draw`` for rows with an id and a finite vector."""
    return (
        df.where(col(id_col).isNotNull() & is_finite(vector_col))
        .select(
            col(id_col).cast("long").alias("id"),
            col(vector_col).cast(f"array<{element_type}>").alias("vector"),
        )
        .withColumn("draw", xxhash64("id", "vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded to the longest and to at least ``min_width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = get_lengths(vectors)
    matrix = np.zeros((len(vectors), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def hit_schema(score_type: str) -> str:
    return f"query_id bigint, draw bigint, id bigint, score {score_type}"


def select_top_k_hits(
    cell: pa.Table,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.Table:
    """Return the top ``k`` hits per query, given scored pairs of row indices into ``cell``."""
    ids = cell["id"].to_numpy()
    order = np.lexsort((ids[candidate_indices], -scores, query_indices))
    sorted_queries = query_indices[order]
    top_k = order[
        np.arange(len(order)) - sorted_queries.searchsorted(sorted_queries) < k
    ]
    return pa.table(
        {
            "query_id": ids[query_indices[top_k]],
            "draw": cell["draw"].to_numpy()[query_indices[top_k]],
            "id": ids[candidate_indices[top_k]],
            "score": scores[top_k],
        }
    )


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits by score with their ``rank``; ties go to the smaller id."""
    # Rows with the same id but different vectors are separate queries, so partition by hash too.
    window = Window.partitionBy("query_id", "draw").orderBy(desc("score"), "id")
    return hits.withColumn("rank", row_number().over(window)).where(col("rank") <= k)


def format_results(ranked_hits: DataFrame) -> DataFrame:
    return ranked_hits.select("query_id", "rank", col("id").alias("vec_id"), "score")
