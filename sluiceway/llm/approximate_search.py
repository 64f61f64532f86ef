"""Approximate nearest-neighbour search by cosine similarity: an IVF index with adaptive pruning.

Vectors are L2-normalized, randomly rotated and assigned to the inverted list of their nearest
centroid. After rotation the leading dimensions are a random sample, so a partial distance estimates
the full distance. Each probed list is scanned one column block at a time, and a hypothesis test
prunes a candidate as soon as it is outside the search radius with high probability (Gao and Long,
"High-dimensional approximate nearest neighbor search: with reliable and efficient distance
comparison operations", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, size, when

from sluiceway.llm.frames import (
    CELL_KEY,
    partition_into_cells,
    sample_by_hash,
    materialize,
)
from sluiceway.llm.ragged import to_list_array, chunked_udf
from sluiceway.llm.vectors import (
    as_matrix,
    format_results,
    select_top_k_hits,
    hit_schema,
    rank_hits,
    select_valid_vectors,
)
from sluiceway.operators.keyed import lookup
from sluiceway.session import configure

BLOCK_DIMENSIONS = 16

# Pruning margin: after d dimensions, an estimate may exceed the radius by a fraction 2.1 / sqrt(d).
MARGIN = 2.1

_KMEANS_ROUNDS = 10
_SAMPLES_PER_LIST = 16
_CALIBRATION_QUERIES = 500
_CALIBRATION_NEIGHBOURS = 5
_PAIRS_PER_BATCH = 1 << 16

# Allows for float32 rounding error in squared distances.
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: the rotation matrix, centroids and default number of lists to probe."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    def locate(self, vectors: pa.Array, num_lists: int) -> pa.StructArray:
        """Return each ``rotated`` vector and its ``num_lists`` nearest ``lists``, nearest first."""
        dim = len(self.rotation)
        rotated = (
            _l2_normalize(as_matrix(vectors, dim))[:, :dim] @ self.rotation
        ).astype(np.float32)
        matrices = (
            rotated,
            _top_k_indices(rotated, self.centroids, num_lists).astype(np.int32),
        )
        columns = [
            to_list_array(mat.ravel(), np.full(len(mat), mat.shape[1]))
            for mat in matrices
        ]
        return pa.StructArray.from_arrays(columns, ["rotated", "lists"])


@dataclass(frozen=True)
class VectorIndex:
    """IVF index: a quantizer and all vectors, with their rotated form and list id (``group``)."""

    quantizer: Quantizer
    entries: DataFrame


def build_index(
    df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    target_recall: float = 0.97,
    max_sample: int = 32_768,
    seed: int = 0,
) -> VectorIndex:
    """Index all valid rows, training the quantizer on at most ``max_sample`` vectors.

    Half of the sample trains the centroids. The other half is searched by brute force to calibrate
    the number of probes needed to reach ``target_recall``; clustered data needs few.

    Rows with a null id, a null or zero vector, or a null or non-finite component are skipped. Short
    vectors are zero-padded, duplicate rows are all indexed, and other columns are not read.
    """
    configure(df.sparkSession)
    vectors = _nonzero_vectors(df, id_col, vector_col)
    row_count, dim = vectors.agg(count("*"), F.max(size("vector"))).first()
    sample = sample_by_hash(vectors, row_count, max_sample).toArrow()["vector"]
    quantizer = _fit_quantizer(
        _l2_normalize(as_matrix(sample, dim or 1)), row_count, target_recall, seed
    )
    entries = _assign_to_centroids(vectors, quantizer, 1).withColumn(
        "group", col("lists")[0]
    )
    return VectorIndex(quantizer, materialize(entries.drop("lists")))


def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    probes: int | None = None,
    cell_size: int = 4_096,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision cosine similarity of the original vectors; ties go to the
    smaller id. Each query scans its nearest list first to set the pruning radius for the others. It
    scans ``probes`` lists (default: the index's calibrated value), or all lists if the nearest has
    fewer than ``k`` candidates. Oversized lists are split into cells of about ``cell_size`` rows.

    Matches with the query's own id are excluded, and queries are deduplicated. Queries that would
    be skipped during indexing return no rows.
    """
    probes = probes or index.quantizer.probes
    num_lists = len(index.quantizer.centroids)
    query_vectors = _nonzero_vectors(queries, id_col, vector_col).distinct()
    query_vectors = materialize(
        _assign_to_centroids(query_vectors, index.quantizer, num_lists)
    )
    candidates = index.entries.withColumn("is_probe", lit(False))

    def scan_lists(assignments: DataFrame) -> DataFrame:
        probe_rows = assignments.drop("lists").withColumn("is_probe", lit(True))
        combined = probe_rows.unionByName(candidates, allowMissingColumns=True)
        cells = partition_into_cells(
            combined, col("draw"), cell_size, cell_size
        ).groupBy(*CELL_KEY)
        return cells.applyInArrow(
            lambda cell: _scan_cell(cell, k), hit_schema("double")
        )

    first_probe_cols = {"group": col("lists")[0], "to_beat": lit(None).cast("double")}
    first_hits = materialize(
        rank_hits(scan_lists(query_vectors.withColumns(first_probe_cols)), k)
    )
    thresholds = first_hits.where(col("rank") == k).selectExpr(
        "query_id id", "draw", "score to_beat"
    )
    other_lists = F.slice(
        "lists", 2, when(isnull("to_beat"), num_lists).otherwise(probes) - 1
    )
    other_hits = scan_lists(
        lookup(query_vectors, thresholds, ["id", "draw"]).withColumn(
            "group", explode(other_lists)
        )
    )
    return format_results(rank_hits(first_hits.drop("rank").unionByName(other_hits), k))


def adaptive_scan(
    queries: np.ndarray,
    blocks: list[np.ndarray],
    allowed: np.ndarray,
    radii: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the ``allowed`` pairs that are not pruned.

    ``blocks`` are the candidates' column blocks, and ``radii`` are the queries' squared radii.
    """
    query_blocks = _column_blocks(queries)
    first_dists = (
        -2 * query_blocks[0] @ blocks[0].T
        + _squared_norms(blocks[0])
        + _squared_norms(query_blocks[0])[:, None]
    )
    first_dists[~allowed] = np.inf
    if first_dists.shape[1] > k:
        # Compute full distances for the first block's top k, which may tighten the radius.
        top_k = np.argpartition(first_dists, k - 1, axis=1)[:, :k]
        remaining_dists = (
            _squared_norms(b[top_k] - q[:, None])
            for q, b in zip(query_blocks[1:], blocks[1:])
        )
        radii = np.minimum(
            radii,
            sum(remaining_dists, np.take_along_axis(first_dists, top_k, 1)).max(axis=1),
        )

    def get_thresholds(blocks_read: int) -> np.ndarray:
        dims_read = blocks_read * BLOCK_DIMENSIONS
        dim = queries.shape[1]
        return (
            radii * min(1, dims_read / dim * (1 + MARGIN / math.sqrt(dims_read)) ** 2)
            + _TOLERANCE
        )

    rows, columns = np.nonzero(allowed & (first_dists <= get_thresholds(1)[:, None]))
    partial_dists = first_dists[rows, columns]
    for i in range(1, len(blocks)):
        partial_dists += _squared_norms(
            query_blocks[i].take(rows, axis=0) - blocks[i].take(columns, axis=0)
        )
        keep_idx = np.flatnonzero(partial_dists <= get_thresholds(i + 1)[rows])
        rows = rows[keep_idx]
        columns = columns[keep_idx]
        partial_dists = partial_dists[keep_idx]
    return rows, columns


def _scan_cell(cell: pa.Table, k: int) -> pa.Table:
    ids = cell["id"].to_numpy()
    is_query = cell["is_probe"].to_numpy()
    rotated = as_matrix(cell["rotated"])
    vectors = _rescale(as_matrix(cell["vector"]))
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    radii = 2 - 2 * cell["to_beat"].fill_null(-np.inf).to_numpy()
    queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)
    blocks = _column_blocks(rotated[candidates])

    hits = []
    for batch in _iter_batches(queries, len(candidates)):
        allowed = ids[batch, None] != ids[candidates]
        rows, columns = adaptive_scan(rotated[batch], blocks, allowed, radii[batch], k)
        query_idx = batch[rows]
        match_idx = candidates[columns]
        cosines = (vectors[query_idx] * vectors[match_idx]).sum(axis=1) / (
            norms[query_idx] * norms[match_idx]
        )
        hits.append(select_top_k_hits(cell, query_idx, match_idx, cosines, k))
    return pa.concat_tables(hits)


def _nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = select_valid_vectors(df, id_col, vector_col, "double")
    return vectors.where("array_max(vector) > 0 OR array_min(vector) < 0")


def _assign_to_centroids(
    vectors: DataFrame, quantizer: Quantizer, num_lists: int
) -> DataFrame:
    locate_udf = chunked_udf(
        lambda batch: quantizer.locate(batch, num_lists),
        "rotated array<float>, lists array<int>",
    )
    return vectors.withColumn("place", locate_udf("vector")).select(
        *vectors.columns, "place.*"
    )


def _fit_quantizer(
    sample: np.ndarray, row_count: int, target_recall: float, seed: int
) -> Quantizer:
    dim = sample.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))
    train, holdout = np.array_split((sample @ rotation).astype(np.float32), 2)
    num_lists = min(math.isqrt(row_count), len(train) // _SAMPLES_PER_LIST)
    if num_lists <= 1:
        return Quantizer(rotation, np.zeros((1, dim), np.float32), 1)

    centroids = train[:num_lists]
    for _ in range(_KMEANS_ROUNDS):
        # Include the previous centroid in the sum so that an empty cluster keeps its centroid.
        sums = centroids.copy()
        np.add.at(sums, _top_k_indices(train, centroids, 1)[:, 0], train)
        centroids = _l2_normalize(sums)

    queries = holdout[:_CALIBRATION_QUERIES]
    neighbours = _top_k_indices(queries, holdout, _CALIBRATION_NEIGHBOURS + 1)[:, 1:]
    list_ranks = np.argsort(_top_k_indices(queries, centroids, num_lists), axis=1) + 1
    probes_needed = np.take_along_axis(
        list_ranks, _top_k_indices(holdout, centroids, 1)[neighbours, 0], axis=1
    )
    return Quantizer(
        rotation, centroids, math.ceil(np.quantile(probes_needed, target_recall))
    )


def _top_k_indices(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` targets with the highest inner product for each point."""
    nearest = []
    for batch in _iter_batches(points, len(targets)):
        products = batch @ targets.T
        order = (
            products.argmax(1, keepdims=True)
            if k == 1
            else np.argsort(-products, axis=1)
        )
        nearest.append(order[:, :k].copy())
    return np.concatenate(nearest)


def _iter_batches(rows: np.ndarray, pairs_per_row: int) -> Iterator[np.ndarray]:
    batch_size = _PAIRS_PER_BATCH // max(pairs_per_row, 1) + 1
    return (
        rows[start : start + batch_size]
        for start in range(0, max(len(rows), 1), batch_size)
    )


def _column_blocks(matrix: np.ndarray) -> list[np.ndarray]:
    split_points = range(BLOCK_DIMENSIONS, matrix.shape[1], BLOCK_DIMENSIONS)
    return [
        np.ascontiguousarray(block) for block in np.hsplit(matrix, list(split_points))
    ]


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squares in range without changing cosines."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale(vectors)
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
