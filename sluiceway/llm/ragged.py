"""Arrow and NumPy helpers for ragged arrays, stored as flat values plus row lengths."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Number of text bytes or list elements that a task expands into intermediate arrays at a time.
CHUNK_SIZE = 4 * 1024 * 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def get_lengths(array: pa.Array) -> np.ndarray:
    """Return the element count of each list or the byte length of each string; 0 for nulls."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy()


def flatten_bytes(strings: pa.Array) -> np.ndarray:
    """Concatenate all strings into a single byte array."""
    return np.frombuffer(b"".join(strings.cast(pa.binary()).to_pylist()), np.uint8)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def sum_rows(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each row's values, which may be vectors. Empty rows sum to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty]
    )
    return sums


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the distinct words, word indices and words per text.

    Empty words can occur at the start or end of a text.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), get_lengths(word_lists)


def iter_chunks(array: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of whole rows, each at most ``chunk_size`` elements excluding its last row."""
    chunk_ids = lengths_to_offsets(get_lengths(array))[:-1] // chunk_size
    boundaries = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(array)]
    return (array[start:end] for start, end in pairwise(boundaries))


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = CHUNK_SIZE
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each batch one chunk at a time."""

    def apply_in_chunks(array: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_chunks(array, chunk_size)]
        )

    return arrow_udf(apply_in_chunks, return_type)
