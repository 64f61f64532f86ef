"""Vectorized feature hashing of character n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sluiceway.llm.ragged import lengths_to_offsets

# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hashed_ngrams(
    strings: pa.Array, sizes: range, bucket_bits: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, flattened in input order, and the n-gram count per string.

    Each string is wrapped in ``<`` and ``>``, so its prefixes and suffixes get distinct n-grams.
    """
    lengths = pc.utf8_length(strings).to_numpy().astype(np.int64) + 2
    joined = "".join(f"<{string}>" for string in strings.to_pylist())
    code_points = np.frombuffer(
        (joined + " " * sizes[-1]).encode("utf-32-le"), np.uint32
    )
    remaining_chars = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(joined)
    )

    buckets = np.empty((len(joined), len(sizes)), np.int32)
    hashes = np.full(len(joined), seed << 32, np.uint64)
    for size in range(1, sizes[-1] + 1):
        hashes ^= code_points[size - 1 : size - 1 + len(joined)]
        hashes *= _MULTIPLIER
        if size in sizes:
            buckets[:, sizes.index(size)] = hashes >> np.uint64(64 - bucket_bits)
    counts = sum(np.maximum(lengths - size + 1, 0) for size in sizes)
    return buckets[remaining_chars[:, None] >= np.array(sizes)], counts
