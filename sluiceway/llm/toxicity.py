"""A toxicity classifier: mean-pooled subword embeddings followed by a linear softmax layer.

Each word is represented as a bag of character n-grams (Joulin et al., "Bag of tricks for efficient
text classification", 2017), so a misspelling unseen in training shares most of its vectors with
the original word. The embeddings and the softmax layer are trained jointly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sluiceway.llm.frames import sanitize_text
from sluiceway.llm.ngrams import hashed_ngrams
from sluiceway.llm.ragged import (
    to_list_array,
    dictionary_encode_words,
    lengths_to_offsets,
    chunked_udf,
    iter_chunks,
    sum_rows,
)
from sluiceway.llm.training import (
    Examples,
    LabelledDataset,
    sample_balanced_batch,
    optimize_adam,
    sample_examples,
)

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 21
EMBEDDING_SIZE = 8

# Punctuation to strip from the start and end of each word.
_TRIM_PUNCTUATION = ".,;:!?\"'()[]{}<>«»“”‘’„¿¡…"

_TRAINING_CHUNK_BYTES = 512 * 1024
_TEXTS_PER_LABEL = 128
_NUM_DILUTED_EXAMPLES = 24
_MIN_STRENGTH = 0.3
_LEARNING_RATE = 0.03
_L2_PENALTY = 1e-3

# A predictive subword accounts for roughly one in this many of a text's subwords.
_DILUTION = 1_000

# G-statistic threshold that is rarely reached by chance, even across a million subwords.
_SIGNIFICANCE_THRESHOLD = 30


@dataclass(frozen=True)
class ToxicityModel:
    """Softmax parameters and ``embeddings`` for the selected ``buckets`` (all others are zero)."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return the mean subword embedding of each text, or zeros if it has no subwords."""
        words, word_indices, words_per_text = dictionary_encode_words(texts)
        buckets, counts = _hash_subwords(words)
        indices = _build_bucket_index(self.buckets)[buckets]
        in_vocab = indices >= 0
        word_vectors = sum_rows(
            self.embeddings[indices[in_vocab]],
            sum_rows(in_vocab.astype(np.int32), counts),
        )
        subwords_per_text = sum_rows(counts[word_indices], words_per_text)
        sums = sum_rows(word_vectors.take(word_indices, axis=0), words_per_text)
        return sums / np.maximum(subwords_per_text, 1)[:, None]

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 (toxic) for each text."""
        logits = np.einsum("te,el->tl", self.embed(texts), self.output) + self.bias
        return pa.array(_softmax(logits)[:, 1])


def train_toxicity_model(
    labelled: LabelledDataset,
    max_per_label: int = 2_000,
    max_bytes: int = 16 * 1024 * 1024,
) -> ToxicityModel:
    """Fit the model on a sample of full texts limited by ``max_per_label`` and ``max_bytes``."""
    return fit(sample_examples(labelled, max_per_label, max_bytes))


def fit(
    examples: Examples, max_subwords: int = 2_048, steps: int = 400, seed: int = 0
) -> ToxicityModel:
    """Train on class-balanced batches. With no examples, the model scores every text as 0.

    Toxicity depends on only a few words, and the thousands of other subwords in a text would let
    the model overfit. Only the ``max_subwords`` most predictive subwords therefore get an
    embedding, and those with weaker evidence are regularised more strongly towards zero.
    """
    rng = np.random.default_rng(seed)
    labels = examples.labels
    log_ratios = _compute_log_likelihood_ratios(examples)
    buckets = np.sort(np.argsort(-log_ratios, kind="stable")[:max_subwords])
    scales = (_DILUTION * log_ratios[buckets]).astype(np.float32)

    bucket_index = _build_bucket_index(buckets)
    features = np.zeros((len(labels), len(buckets)), np.float32)
    for row, text_buckets in zip(features, _iter_subword_buckets(examples.texts)):
        indices = bucket_index[text_buckets]
        row[:] = (
            np.bincount(indices[indices >= 0], minlength=len(buckets))
            * scales
            / max(len(text_buckets), 1)
        )

    unscaled_embeddings = np.zeros((len(buckets), EMBEDDING_SIZE), np.float32)
    output_weights = rng.normal(0, 0.3, (EMBEDDING_SIZE, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)

    def compute_gradients() -> list[np.ndarray]:
        batch = sample_balanced_batch(labels, _TEXTS_PER_LABEL, rng)
        batch_features = features[batch]
        # Augment some toxic examples by mixing in clean text, which does not change their label.
        mix_ratio = rng.uniform(_MIN_STRENGTH, 1, (_NUM_DILUTED_EXAMPLES, 1))
        clean = batch_features[:_NUM_DILUTED_EXAMPLES]
        toxic = batch_features[-_NUM_DILUTED_EXAMPLES:]
        toxic[:] = mix_ratio * toxic + (1 - mix_ratio) * clean
        text_embeddings = batch_features @ unscaled_embeddings
        errors = _softmax(text_embeddings @ output_weights + bias)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        errors /= len(batch)
        return [
            batch_features.T @ (errors @ output_weights.T)
            + _L2_PENALTY * unscaled_embeddings,
            text_embeddings.T @ errors + _L2_PENALTY * output_weights,
            errors.sum(axis=0),
        ]

    if len(labels):
        optimize_adam(
            [unscaled_embeddings, output_weights, bias],
            compute_gradients,
            steps,
            _LEARNING_RATE,
        )
    else:
        bias[1] = -np.inf
    return ToxicityModel(
        buckets, unscaled_embeddings * scales[:, None], output_weights, bias
    )


def score_toxicity(
    rows: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that each full text is toxic, without a shuffle.

    The score depends only on the text, so duplicate rows score the same. Null and empty texts
    embed to zero and are scored by the softmax bias. An existing ``score`` column is overwritten.
    """
    return rows.withColumn(
        "score", chunked_udf(model.score, "double")(sanitize_text(text_col))
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hashed_ngrams(
        pc.utf8_trim(pc.utf8_lower(words), _TRIM_PUNCTUATION), NGRAM_SIZES, BUCKET_BITS
    )


def _iter_subword_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the subword hash buckets of each text."""
    for chunk in iter_chunks(texts, _TRAINING_CHUNK_BYTES):
        words, word_indices, words_per_text = dictionary_encode_words(chunk)
        subwords = to_list_array(*_hash_subwords(words))
        for start, count in zip(lengths_to_offsets(words_per_text), words_per_text):
            yield subwords.take(
                word_indices[start : start + count]
            ).flatten().to_numpy()


def _build_bucket_index(buckets: np.ndarray) -> np.ndarray:
    bucket_index = np.full(1 << BUCKET_BITS, -1, np.int32)
    bucket_index[buckets] = np.arange(len(buckets))
    return bucket_index


def _compute_log_likelihood_ratios(examples: Examples) -> np.ndarray:
    """Return each bucket's toxic-to-clean log ratio, floored at 0 and shrunk if not significant."""
    doc_freqs = np.zeros((2, 1 << BUCKET_BITS), np.int32)
    for label, text_buckets in zip(
        examples.labels, _iter_subword_buckets(examples.texts)
    ):
        doc_freqs[label][text_buckets] += 1
    seen_buckets = np.flatnonzero(doc_freqs.any(axis=0))
    observed = doc_freqs[:, seen_buckets]
    class_counts = np.bincount(examples.labels, minlength=2)[:, None] + 1
    prior = class_counts / class_counts.sum()
    expected = observed.sum(axis=0) * prior
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    clean_rate, toxic_rate = (observed + prior) / class_counts
    log_ratios = np.zeros(doc_freqs.shape[1], np.float32)
    log_ratios[seen_buckets] = np.log(toxic_rate / clean_rate).clip(0)
    log_ratios[seen_buckets] *= (
        np.minimum(g_statistic / _SIGNIFICANCE_THRESHOLD, 1) ** 2
    )
    return log_ratios


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
