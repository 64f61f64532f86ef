"""Bounded sampling of labelled texts, and an Adam optimiser for training small models."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from sluiceway.llm.frames import sample_by_hash, sanitize_text
from sluiceway.operators.keyed import lookup
from sluiceway.sources.workspace import staged


@dataclass(frozen=True)
class Examples:
    """Full texts with their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray


@dataclass(frozen=True)
class LabelledDataset:
    """A text dataset with labels stored either in ``rows`` or in a separate ``labels`` table."""

    rows: DataFrame
    label_col: str
    labels: DataFrame | None = None
    text_col: str = "text"
    id_col: str = "doc_id"


def sample_examples(
    dataset: LabelledDataset, max_per_label: int, max_bytes: int
) -> Examples:
    """Collect at most ``max_per_label`` texts per label and ``max_bytes`` of text in total.

    Sampling is by text hash, so it is independent of ids and partitioning, and only sampled texts
    are shuffled. Duplicate texts count once and take the majority label (1 on a tie). Null texts
    are treated as empty. Rows whose label is not 0 or 1 are skipped, as are texts larger than
    1/64 of ``max_bytes``.
    """
    text = sanitize_text(dataset.text_col)
    text_hash = xxhash64(text).alias("draw")
    size = octet_length(text).alias("size")
    label = col(dataset.label_col).cast("int").alias("y")
    if dataset.labels is None:
        metadata_df = dataset.rows.select(text_hash, size, label)
    else:
        join_key = col(dataset.id_col).alias("id")
        labels_df = dataset.labels.select(join_key, label).dropna().distinct()
        metadata_df = lookup(
            dataset.rows.select(join_key, text_hash, size), labels_df, ["id"], "inner"
        )
    candidates_df = (
        metadata_df.where(f"y IN (0, 1) AND size <= {max_bytes // 64}")
        .groupBy("draw", "size")
        .agg(F.round(avg("y")).cast("int").alias("y"))
    )
    with staged(candidates_df) as staged_df:
        samples_by_label = [
            sample_by_hash(
                staged_df.where(col("y") == label), count, max_per_label
            ).collect()
            for label, count in sorted(staged_df.groupBy("y").count().collect())
        ]

    label_by_hash, remaining_bytes = {}, max_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*samples_by_label))):
        if row.size <= remaining_bytes:
            label_by_hash[row.draw] = row.y
            remaining_bytes -= row.size

    spark = dataset.rows.sparkSession
    hashes_df = spark.createDataFrame(
        pa.table({"draw": pa.array(label_by_hash, pa.int64())})
    )
    texts_df = dataset.rows.select(text_hash, text.alias("text"))
    sample = (
        texts_df.join(broadcast(hashes_df), "draw").distinct().toArrow().sort_by("draw")
    )
    labels = np.array(
        [label_by_hash[key] for key in sample["draw"].to_pylist()], np.int64
    )
    return Examples(sample["text"].combine_chunks(), labels)


def sample_balanced_batch(
    labels: np.ndarray, per_label: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``per_label`` example indices for each label present, with label 0 first."""
    return np.concatenate(
        [
            rng.choice(np.flatnonzero(labels == label), per_label)
            for label in np.unique(labels)
        ]
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def optimize_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying the rate to 0."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        step_size = (
            learning_rate * bias_correction * min(1, 2 * (1 - (step - 1) / steps))
        )
        for param, grad, m, v in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
