"""Near-duplicate detection: join SimHash fingerprints on Golay keys, verify by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    expr,
    isnull,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from sluiceway.llm.frames import (
    CELL_KEY,
    partition_into_cells,
    restore_columns,
    stash_columns,
    materialize,
)
from sluiceway.llm.golay import fuzzy_keys
from sluiceway.llm.ragged import (
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    chunked_udf,
)
from sluiceway.operators.components import connected_components
from sluiceway.operators.keyed import first_per_key, lookup
from sluiceway.session import configure
from sluiceway.sources.workspace import staged

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 65_536
_COMPARISON_BATCH_SIZE = 1 << 20


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a bigint.

    The text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, including duplicates. A text with too few words forms a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text or b"", shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return chunked_udf(compute_fingerprints, "bigint")(
        coalesce(text, lit("")).cast("binary")
    )


def group_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved. Null ids are included, but become the
    ``component_id`` only if the group has no other id. Other columns are not read.
    """
    groups = _assign_groups(documents, id_col, text_col, shingle_words, max_distance)
    return groups.select(
        F.col("id").alias(id_col),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``group_near_duplicates``.

    The row with the smallest id is kept. Ties are broken by a hash of the row's content.
    """
    groups = _assign_groups(documents, id_col, text_col, shingle_words, max_distance)
    representatives = groups.where("id <=> first.id AND text_hash = first.text_hash")
    keys_to_keep = representatives.select(
        concat_ws(" ", "text_hash", "id").alias("identity")
    )
    keyed_df = stash_columns(
        documents, identity=concat_ws(" ", xxhash64(text_col), id_col)
    )
    # The join and the deduplication use the same key, so they share one shuffle.
    matched_df = keyed_df.join(keys_to_keep, "identity", "left_semi")
    non_text_cols = [
        col
        for col, name in zip(keyed_df.columns, documents.columns)
        if name != text_col
    ]
    content_hash = xxhash64(struct(*non_text_cols).cast("string"))
    return restore_columns(
        first_per_key(matched_df, ["identity"], [content_hash]), documents, {}
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = 2_048
) -> DataFrame:
    """Build ``(source, target)`` edges spanning each group of distinct, near-matching fingerprints.

    Fingerprints sharing a key are compared in cells of about ``cell_size`` per side, regardless of
    key skew. Each task verifies its candidates and emits a spanning forest instead of every match.
    """

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = fuzzy_keys(batch["fingerprint"].to_numpy(), max_distance)
            yield pa.record_batch(
                list(entries), names=["fingerprint", "group", "is_home"]
            )

    # Every entry goes on the probe side of its key; is_home entries also go on the build side.
    members = fingerprints.mapInArrow(
        generate_keys, "fingerprint long, group long, is_home boolean"
    ).selectExpr(
        "fingerprint",
        "group",
        "explode(if(is_home, array(true, false), array(true))) AS is_probe",
    )
    cells = (
        partition_into_cells(members, xxhash64("fingerprint"), cell_size, cell_size)
        .repartition(*CELL_KEY)
        .groupBy(*CELL_KEY)
        .agg(
            expr("collect_list(fingerprint) FILTER (WHERE is_probe) AS probes"),
            expr("collect_list(fingerprint) FILTER (WHERE NOT is_probe) AS held"),
        )
        .where(
            "size(probes) > 0 AND size(held) > 0 AND (size(probes) > 1 OR probes != held)"
        )
    )
    return cells.select("probes", "held").mapInArrow(
        lambda batches: (
            _build_spanning_forest(batch, max_distance) for batch in batches
        ),
        "source long, target long",
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _assign_groups(
    documents: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's ``id``, ``text_hash``, ``fingerprint`` and its group's ``first`` row."""
    configure(documents.sparkSession)
    hashed_df = materialize(
        documents.select(
            F.col(id_col).alias("id"),
            xxhash64(text_col).alias("text_hash"),
            fingerprint(text_col, shingle_words).alias("fingerprint"),
        )
    )
    sort_key = struct(isnull("id").alias("is_nameless"), "id", "text_hash")
    # Deduplicate identical fingerprints before any join.
    fingerprints = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    with staged(
        build_fingerprint_edges(fingerprints.select("fingerprint"), max_distance)
    ) as edges:
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
    assignments = lookup(fingerprints, components, ["fingerprint"]).withColumn(
        "component", coalesce("component", "fingerprint")
    )
    representatives = assignments.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup(
        hashed_df,
        lookup(assignments.drop("first"), representatives, ["component"]),
        ["fingerprint"],
    )


def _build_spanning_forest(cells: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare each cell's probe and build sides, linking matches to their component's minimum."""
    probe_side = cells["probes"].flatten().to_numpy()
    build_side = cells["held"].flatten().to_numpy()
    nodes = np.union1d(probe_side, build_side)
    roots = np.arange(len(nodes))

    build_counts = get_lengths(cells["held"])
    cell_indices = lengths_to_row_indices(get_lengths(cells["probes"]))
    counts = build_counts[cell_indices]
    starts = lengths_to_offsets(build_counts)[cell_indices]
    boundaries = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(counts)[:-1] // _COMPARISON_BATCH_SIZE)
        )
        + 1
    )
    for batch in np.split(np.arange(len(probe_side)), boundaries):
        left = probe_side[batch].repeat(counts[batch])
        shifts = (starts[batch] - lengths_to_offsets(counts[batch])[:-1]).repeat(
            counts[batch]
        )
        right = build_side[shifts + np.arange(len(left))]
        is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        roots = _union_components(
            roots,
            nodes.searchsorted(left[is_match]),
            nodes.searchsorted(right[is_match]),
        )

    non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"source": nodes[non_root], "target": nodes[roots[non_root]]}
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges from ``left`` to ``right`` and return the minimum of each node's component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
