"""Allow or block URLs by rule, falling back to logistic regression when no rule matches."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    translate,
    when,
)

from sluiceway.llm.frames import sanitize_text
from sluiceway.llm.ngrams import hashed_ngrams
from sluiceway.llm.ragged import lengths_to_row_indices, chunked_udf
from sluiceway.llm.training import (
    Examples,
    LabelledDataset,
    optimize_adam,
    sample_examples,
    sigmoid,
)

NGRAM_SIZES = range(3, 6)
BUCKET_BITS = 18

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_L2_PENALTY = 1e-5
_CHUNK_BYTES = 512 * 1024

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule matching a lowercase host or its subdomains, and a ``path`` prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket."""

    weights: np.ndarray
    bias: float

    def score(self, urls: pa.Array) -> pa.Array:
        """Return the block probability of each URL, given as its host followed by its path."""
        row_indices, buckets, values = _extract_features(urls)
        logits = np.bincount(row_indices, values * self.weights[buckets], len(urls))
        return pa.array(sigmoid(logits + self.bias))


def extract_host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Return the host (A-Z lowercased) and path; both are empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there
    to the next ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def train_url_model(
    labelled_df: DataFrame,
    url_col: str = "url",
    label_col: str = "blocked",
    max_per_label: int = 2_000,
    max_bytes: int = 1024 * 1024,
) -> UrlModel:
    """Fit the model on a sample of ``labelled_df`` limited by ``max_per_label`` and ``max_bytes``.

    Both classes have equal total weight. With no examples, every URL scores 0.5.
    """
    urls_df = labelled_df.select(
        concat(*extract_host_and_path(url_col)), label_col
    ).toDF("text", "label")
    return _fit(
        sample_examples(LabelledDataset(urls_df, "label"), max_per_label, max_bytes)
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score``, without a shuffle.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches,
    ``rule`` is null and the URL is blocked when its score exceeds ``threshold``. Results depend
    only on the full URL, so duplicate rows get the same result. A null or empty URL has an empty
    host and path. Existing columns with the same names are overwritten.
    """
    host, path = extract_host_and_path(url_col)
    df = df.withColumns({"host": host, "path": path})
    host, path = col("host"), col("path")

    score = chunked_udf(model.score, "double", _CHUNK_BYTES)(concat(host, path))
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
    )
    rule_names = [when(rule.fits(host, path), rule.name) for rule in sorted_rules]
    verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    return df.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(score > threshold, "block"), lit("allow")
            ),
            "score": score,
        }
    )


def _extract_features(urls: pa.Array) -> tuple[np.ndarray, ...]:
    """Return sparse n-gram features in COO format, normalising host and path separately."""
    parts = pc.extract_regex(urls, "(?s)(?P<host>[^/]*)(?P<path>.*)").flatten()
    entries = []
    for seed, part in enumerate(parts):
        buckets, counts = hashed_ngrams(part, NGRAM_SIZES, BUCKET_BITS, seed)
        row_indices = lengths_to_row_indices(counts)
        entries.append((row_indices, buckets, counts[row_indices] ** -0.5))
    return tuple(map(np.concatenate, zip(*entries)))


def _fit(examples: Examples) -> UrlModel:
    labels = examples.labels
    row_indices, buckets, values = _extract_features(examples.texts)
    seen_buckets, col_indices = np.unique(buckets, return_inverse=True)
    sample_weights = 0.5 / np.bincount(labels)[labels]
    coefficients = np.zeros(len(seen_buckets))
    bias = np.zeros(1)

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        logits = (
            np.bincount(row_indices, values * coefficients[col_indices], len(labels))
            + bias
        )
        errors = (sigmoid(logits) - labels) * sample_weights
        loss_gradient = np.bincount(
            col_indices, values * errors[row_indices], len(seen_buckets)
        )
        return loss_gradient + _L2_PENALTY * coefficients, errors.sum(keepdims=True)

    optimize_adam(
        [coefficients, bias], compute_gradients, _TRAINING_STEPS, _LEARNING_RATE
    )
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    weights[seen_buckets] = coefficients
    return UrlModel(weights, float(bias[0]))
