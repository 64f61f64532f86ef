"""Text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. A chunk's byte embeddings are convolved with learned
filters and max-pooled, and a dense layer maps the result to chunk features. The mean and maximum of
these features across chunks produce one probability per text. Chunks are short, so repetitive
passages can be detected by how few filters they activate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from sluiceway.llm.frames import sanitize_text
from sluiceway.llm.ragged import (
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    lengths_to_row_indices,
    chunked_udf,
)
from sluiceway.llm.training import (
    Examples,
    LabelledDataset,
    sample_balanced_batch,
    optimize_adam,
    sample_examples,
    sigmoid,
)

EMBEDDING_SIZE = 8
FILTER_WIDTH = 4
FILTERS = 32
TRAITS = 16

# Stride between chunks. Chunks overlap so that every convolution window fits within one of them.
WINDOWS = 128
CHUNK_BYTES = WINDOWS + FILTER_WIDTH - 1

# Token id used to pad texts shorter than one chunk.
_PADDING_ID = 256

_CHUNKS_PER_BATCH = 32
_TEXTS_PER_LABEL = 8
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """Network weights, ordered from the input layer to the output layer."""

    embedding: np.ndarray
    filters: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> QualityModel:
        def init_weights(*shape: int, std: float) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        return cls(
            embedding=init_weights(_PADDING_ID + 1, EMBEDDING_SIZE, std=0.5),
            filters=init_weights(FILTER_WIDTH, EMBEDDING_SIZE, FILTERS, std=0.1),
            dense=init_weights(FILTERS + 1, TRAITS, std=0.1),
            dense_bias=init_weights(TRAITS, std=0),
            output=init_weights(2 * TRAITS, std=0),
            output_bias=init_weights(1, std=0),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        chunks, counts = _chunk_texts(texts)
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _split_batches(chunks)]
        )
        *_, logits = self._combine(pooled, chunks, counts)
        return pa.array(sigmoid(logits.astype(np.float64)))

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the class-balanced log loss, in field order."""
        chunks, counts = _chunk_texts(texts)
        pooled, max_indices = [], []
        for activations in map(self._convolve, _split_batches(chunks)):
            pooled.append(activations.max(axis=0))
            max_indices.append((activations == pooled[-1]).argmax(axis=0))
        inputs, hidden, text_features, logits = self._combine(
            np.concatenate(pooled), chunks, counts
        )

        grad_logits = (sigmoid(logits) - labels) * 0.5 / np.bincount(labels)[labels]
        text_ids = lengths_to_row_indices(counts)
        is_max = hidden == text_features[text_ids, TRAITS:]
        max_share = (
            is_max / np.add.reduceat(is_max, lengths_to_offsets(counts)[:-1])[text_ids]
        )
        hidden_weights = (
            self.output[:TRAITS] / counts[text_ids, None]
            + self.output[TRAITS:] * max_share
        )
        grad_dense = grad_logits[text_ids, None] * hidden_weights * (1 - hidden**2)
        grad_pooled = (grad_dense @ self.dense[:FILTERS].T).ravel()

        # Max pooling backpropagates only to the bytes in each filter's argmax window.
        max_indices = np.concatenate(max_indices)
        grad_tokens = np.empty((FILTER_WIDTH, _PADDING_ID + 1, FILTERS))
        for offset, grad in enumerate(grad_tokens):
            token_ids = np.take_along_axis(chunks, max_indices + offset, axis=1).astype(
                np.int64
            )
            flat_indices = (token_ids * FILTERS + np.arange(FILTERS)).ravel()
            grad[:] = np.bincount(flat_indices, grad_pooled, grad.size).reshape(
                grad.shape
            )
        return [
            (grad_tokens @ self.filters.transpose(0, 2, 1)).sum(axis=0),
            self.embedding.T @ grad_tokens,
            inputs.T @ grad_dense,
            grad_dense.sum(axis=0),
            grad_logits @ text_features,
            grad_logits.sum(keepdims=True),
        ]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter activations with shape (windows, chunks, filters)."""
        window_size = FILTER_WIDTH * EMBEDDING_SIZE
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, window_size, axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        windows = np.ascontiguousarray(windows.transpose(1, 0, 2)).reshape(
            -1, window_size
        )
        return (windows @ self.filters.reshape(-1, FILTERS)).reshape(
            WINDOWS, -1, FILTERS
        )

    def _combine(
        self, pooled: np.ndarray, chunks: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return dense layer inputs and activations per chunk, and features and logits per text."""
        # Short texts also activate few filters, so include the chunk length as a feature.
        length_feature = np.log(
            (CHUNK_BYTES + 1) / ((chunks != _PADDING_ID).sum(axis=1) + 1)
        )
        inputs = np.column_stack([pooled, length_feature.astype(pooled.dtype)])
        hidden = np.tanh(inputs @ self.dense + self.dense_bias)
        starts = lengths_to_offsets(counts)[:-1]
        means = np.add.reduceat(hidden, starts) / counts[:, None].astype(hidden.dtype)
        text_features = np.hstack([means, np.maximum.reduceat(hidden, starts)])
        return (
            inputs,
            hidden,
            text_features,
            (text_features * self.output).sum(axis=1) + self.output_bias,
        )


def train_quality_model(
    labelled: LabelledDataset,
    max_per_label: int = 2_000,
    max_bytes: int = 16 * 1024 * 1024,
) -> QualityModel:
    """Train the model on a sample of whole texts limited by ``max_per_label`` and ``max_bytes``."""
    return fit(sample_examples(labelled, max_per_label, max_bytes))


def fit(examples: Examples, steps: int = 400, seed: int = 0) -> QualityModel:
    """Train on class-balanced batches. With no examples, the model scores every text 0.5."""
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)

    def compute_gradients() -> list[np.ndarray]:
        batch = np.unique(sample_balanced_batch(examples.labels, _TEXTS_PER_LABEL, rng))
        return model.gradients(examples.texts.take(batch), examples.labels[batch])

    if len(examples.labels):
        optimize_adam(
            list(vars(model).values()), compute_gradients, steps, _LEARNING_RATE
        )
    return model


def score_quality(
    rows: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each full text is high quality, without a shuffle.

    The score depends only on the text, so duplicate rows get the same score. A null or empty text
    is scored as a single chunk of padding. An existing ``score`` column is replaced.
    """
    return rows.withColumn(
        "score", chunked_udf(model.score, "double")(sanitize_text(text_col))
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of token ids per chunk, and the chunk count per text.

    The last chunk is aligned to the end of its text. Texts shorter than one chunk are padded.
    """
    lengths = get_lengths(texts)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    counts = -(-last_start // WINDOWS) + 1
    text_ids = lengths_to_row_indices(counts)
    chunk_indices = np.arange(len(text_ids)) - lengths_to_offsets(counts)[text_ids]
    starts = lengths_to_offsets(lengths)[text_ids] + np.minimum(
        chunk_indices * WINDOWS, last_start[text_ids]
    )
    byte_windows = sliding_window_view(
        np.pad(flatten_bytes(texts), (0, CHUNK_BYTES)), CHUNK_BYTES
    )
    chunks = byte_windows[starts].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= lengths[text_ids, None]] = _PADDING_ID
    return chunks, counts


def _split_batches(chunks: np.ndarray) -> list[np.ndarray]:
    """Split chunks into batches small enough for their activations to fit in the CPU cache."""
    return [
        chunks[i : i + _CHUNKS_PER_BATCH]
        for i in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
