"""Tests for the text classifiers, including evaluation on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sluiceway.llm import quality, queries, toxicity
from sluiceway.llm.ngrams import hashed_ngrams
from sluiceway.llm.training import Examples, sample_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    make_labelled_data,
    get_executed_plan,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support import collect_rows

# Synthetic insults used only for testing.
INSULTS = ("grumblewart", "snotfiddler", "blockwhistle")

CLASSIFIERS = {
    "quality": (quality.train_quality_model, quality.score_quality),
    "toxicity": (toxicity.train_toxicity_model, toxicity.score_toxicity),
}


def _is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def _make_toxic_text(seed, insults=INSULTS):
    first, second = random.Random(seed).sample(insults, 2)
    return f"{generate_text(30, seed)} {first}, {generate_text(30, -seed)} {second}."


@pytest.mark.parametrize(
    "query, label, threshold, least_rate",
    [
        (queries.quality_scores, "quality", 0.7, 0.9),
        (queries.toxicity_scores, "toxic", 0.3, 0.75),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, realistic, query, label, threshold, least_rate
):
    rows_by_id = {
        row["doc_id"]: row for row in collect_rows(query(spark, realistic.folder))
    }
    assert len(rows_by_id) == len(read_rows(realistic, "documents"))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == _is_held_out(doc_id)
        assert row["predicted"] == (row["score"] >= threshold)
    held_out = [
        row for row in read_rows(realistic, "labels") if _is_held_out(row["doc_id"])
    ]
    for value in (0, 1):
        predictions = [
            rows_by_id[row["doc_id"]]["predicted"]
            for row in held_out
            if row[label] == value
        ]
        assert predictions.count(value) >= least_rate * len(predictions)


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = make_documents(
        spark, [*((i, str(i)) for i in range(40)), (None, "no id")]
    )
    train_set = queries.training_rows(
        docs_df, docs_df.selectExpr("doc_id", "1 AS toxic"), "toxic"
    )
    sampled_texts = sample_examples(train_set, 100, 10_000).texts.to_pylist()
    assert sorted(map(int, sampled_texts)) == [
        i for i in range(40) if not _is_held_out(i)
    ]


def test_sample_is_bounded_and_independent_of_order_and_partitioning(spark):
    rows = [(f"text {i:03d}", int(i % 10 == 0)) for i in range(300)]
    rows += [("copied", 0)] * 200 + [
        ("x" * 5_000, 1),
        ("unlabelled", None),
        ("other", 2),
    ]
    sample = sample_examples(make_labelled_data(spark, rows), 40, 1_000)
    assert np.bincount(sample.labels).tolist() == [40, 30]
    assert set(zip(sample.texts.to_pylist(), sample.labels)) < set(rows[:-3])
    resampled = sample_examples(
        make_labelled_data(spark, rows[::-1], partitions=5), 40, 1_000
    )
    assert resampled.texts == sample.texts


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "examples",
    [
        [],
        [("only one label", 1)],
        [(text, i % 2) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ],
)
def test_scores_edge_case_rows_with_degenerate_training_data(spark, name, examples):
    train, score = CLASSIFIERS[name]
    model = train(make_labelled_data(spark, examples))
    texts = [*EDGE_CASE_TEXTS, generate_text(50_000), "x" * 200_000]
    scored_df = score(
        add_conflicting_columns(
            make_documents(spark, [(None, text) for text in texts * 2])
        ),
        model,
    )
    actual = collect_rows(scored_df)
    scores = [row["score"] for row in actual]
    assert all(0 <= value <= 1 for value in scores)
    assert scores[: len(texts)] == pytest.approx(scores[len(texts) :], abs=1e-6)
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert_columns_preserved(actual, "score")
    assert "Exchange" not in get_executed_plan(scored_df)
    assert not collect_rows(score(make_documents(spark, []), model))


def test_ngram_hashes_match_iff_ngrams_are_equal():
    strings = ["abab", "", "é", "babé"]
    buckets, counts = hashed_ngrams(pa.array(strings), range(2, 4), 30)
    padded_strings = [f"<{string}>" for string in strings]
    ngrams = [
        [
            text[i : i + n]
            for i in range(len(text))
            for n in (2, 3)
            if i + n <= len(text)
        ]
        for text in padded_strings
    ]
    assert counts.tolist() == list(map(len, ngrams))
    all_ngrams = sum(ngrams, [])
    assert (
        len(set(zip(all_ngrams, buckets))) == len(set(all_ngrams)) == len(set(buckets))
    )


def test_toxicity_model_generalizes_to_unseen_misspellings():
    texts = [
        *(generate_text(60, seed) for seed in range(200)),
        *map(_make_toxic_text, range(200, 260)),
    ]
    model = toxicity.fit(Examples(pa.array(texts), np.repeat([0, 1], [200, 60])))
    misspellings = ("grumbelwart", "SN0TFIDDLER", "blockwhistlez")
    unseen_texts = pa.array(
        _make_toxic_text(seed, misspellings) for seed in range(300, 320)
    )
    assert min(model.score(unseen_texts).tolist()) > 0.3
    assert (
        max(
            model.score(
                pa.array(generate_text(60, n) for n in range(400, 420))
            ).tolist()
        )
        < 0.3
    )


def test_every_byte_of_long_text_affects_quality_score():
    model = quality.QualityModel.untrained(np.random.default_rng(1))
    model.output[:] = 0.3
    text = "a" * 700
    mutated_texts = [text[:i] + "#" + text[i + 1 :] for i in range(len(text))]
    baseline_score, *mutated_scores = model.score(
        pa.array([text, *mutated_texts])
    ).tolist()
    assert all(abs(score - baseline_score) > 1e-4 for score in mutated_scores)


def test_quality_model_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    shapes = [
        array.shape for array in vars(quality.QualityModel.untrained(rng)).values()
    ]
    model = quality.QualityModel(*(rng.normal(0, 0.2, shape) for shape in shapes))
    texts = pa.array([generate_text(90), "", "short", generate_text(40, 1)])
    labels = np.array([1, 0, 1, 0])

    def compute_loss():
        scores = model.score(texts).to_numpy()
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for weights, gradient in zip(vars(model).values(), model.gradients(texts, labels)):
        step = rng.normal(0, 1e-7, weights.shape)
        baseline_loss = compute_loss()
        weights += step
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        weights -= step
