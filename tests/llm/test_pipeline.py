"""End-to-end tests of each pipeline stage's effect, from synthetic documents to token IDs."""

from collections import Counter

import pytest

import corpus_pipeline
from sluiceway.llm import queries
from sluiceway.llm.byte_bpe import Vocabulary, decode_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_rows

# A synthetic insult and page footer used only for testing.
INSULT = "grumblewart"
FOOTER = "all rights on this page are reserved by its makers until further notice"

CLEAN, TOXIC = range(100), range(100, 140)
EXACT_COPY, REWRAPPED_COPY = 200, 201


def write_corpus(spark, folder, rows):
    docs_df = add_conflicting_columns(
        make_documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    labels_df = docs_df.where("doc_id < 130").selectExpr(
        "doc_id", "int(doc_id >= 100) AS toxic"
    )
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return each stage's input rows by stage name, plus the decoded output under ``result``."""
    texts = {
        i: generate_text(80, i) + (f"\n{FOOTER} {i}" if i % 2 else "") for i in CLEAN
    }
    texts |= {
        i: f"{generate_text(40, i)} {INSULT} {generate_text(40, -i)} {INSULT}"
        for i in TOXIC
    }
    texts[EXACT_COPY] = texts[0]
    texts[REWRAPPED_COPY] = texts[2][:200] + texts[2][200:].replace(" ", "\n", 1)
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 300))
    rows = [
        (doc_id, text, ["a", "b", None][doc_id % 3]) for doc_id, text in texts.items()
    ]
    rows += [rows[4], (None, "no id", "b")]
    folder = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_inputs = {}

    def wrap_stage(name, stage):
        def record_and_run(spark, docs_df, sf_dir):
            stage_inputs[name] = collect_rows(docs_df)
            return stage(spark, docs_df, sf_dir)

        return name, record_and_run

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [wrap_stage(*entry) for entry in corpus_pipeline.STAGES],
        )
        encoded_df = corpus_pipeline.run(spark, folder)
    vocabulary = Vocabulary.from_file(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    return stage_inputs | {"result": collect_rows(decode_ids(encoded_df, vocabulary))}


def get_texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


def test_toxicity_filter_removes_only_toxic_documents(outputs):
    before = get_texts_by_id(outputs["toxicity"])
    after = get_texts_by_id(outputs["line_dedup"])
    assert before.keys() - after.keys() == set(TOXIC)


def test_line_dedup_removes_duplicate_lines_and_emptied_documents(outputs):
    rows = outputs["simhash_near_dedup"]
    texts = get_texts_by_id(rows)
    assert texts.pop(1).endswith(f"{FOOTER} 1")
    assert all(
        texts[doc_id] == generate_text(80, doc_id) for doc_id in CLEAN if doc_id != 1
    )
    assert EXACT_COPY not in texts and REWRAPPED_COPY in texts
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )


def test_near_dedup_keeps_one_document_per_cluster(outputs):
    id_counts = Counter(row["doc_id"] for row in outputs["mix_sources"])
    assert REWRAPPED_COPY not in id_counts
    assert all(id_counts[doc_id] == 1 for doc_id in CLEAN)


def test_mix_upsamples_and_downsamples_sources_by_weight(outputs):
    before = Counter(row["source"] for row in outputs["mix_sources"])
    after = Counter(row["source"] for row in outputs["byte_bpe"])
    assert after["a"] > 1.8 * before["a"] and after[None] < before[None]
    assert max(Counter(row["doc_id"] for row in outputs["byte_bpe"]).values()) == 2


def test_token_ids_round_trip_and_input_columns_are_preserved(outputs):
    mixed_rows = outputs["byte_bpe"]
    decoded_counts = Counter(
        (row["doc_id"], row["decoded"].decode()) for row in outputs["result"]
    )
    assert decoded_counts == Counter((row["doc_id"], row["text"]) for row in mixed_rows)
    assert list(mixed_rows[0]) == list(outputs["toxicity"][0])
    assert_columns_preserved(mixed_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert not collect_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    )
