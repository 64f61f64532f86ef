"""Tests for encoding and token counting against tiktoken and Hugging Face tokenizers."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sluiceway.llm import queries
from sluiceway.llm.byte_bpe import (
    SPLIT_PATTERN,
    PreTokenizer,
    Vocabulary,
    decode_ids,
    encode_texts,
)
from sluiceway.llm.ragged import lengths_to_offsets
from sluiceway.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

LONG_TEXTS = [
    generate_text(30_000),
    "a" * 40_001,
    " " * 9_000 + "x",
    "ab" * 3_000 + "'ll " + "-" * 5_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(queries.tokenizer_file(queries.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    lines = queries.tokenizer_file(queries.BYTE_BPE_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return _make_encoding(ranks, SPLIT_PATTERN).encode_ordinary


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(queries.tokenizer_file(queries.WORD_BPE_FILE))


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(queries.tokenizer_file(queries.WORD_BPE_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def _make_encoding(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=30), max_size=6),
)
def test_batched_merges_match_sequential_merges_for_any_ranks(tokens, pieces):
    ranked_tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
    ids = Vocabulary(ranks).encode(
        pa.array([[piece] for piece in pieces], pa.list_(pa.string()))
    )
    assert ids.to_pylist() == list(
        map(_make_encoding(ranks, ".+").encode_ordinary, pieces)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("al'rse1! \n", min_size=1, max_size=60),
    st.integers(1, 9),
    st.integers(0, 6),
)
def test_chunked_pretokenization_matches_full_text(text, chunk_size, overlap):
    def get_offsets(chunk):
        return lengths_to_offsets(
            np.array([len(piece) for piece in regex.findall(SPLIT_PATTERN, chunk)])
        )

    chunk_offsets = [
        i + get_offsets(text[i : i + chunk_size + overlap])
        for i in range(0, len(text), chunk_size)
    ]
    assert (
        PreTokenizer(SPLIT_PATTERN).stitch(text, chunk_offsets).tolist()
        == get_offsets(text).tolist()
    )


@pytest.mark.parametrize("chunk_chars, overlap_chars", [(32_768, 256), (23, 4)])
def test_edge_case_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, library_ids, chunk_chars, overlap_chars
):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    df = add_conflicting_columns(
        make_documents(spark, [(None, text) for text in texts * 2])
    )
    encoded_df = encode_texts(
        df, vocabulary, chunk_chars=chunk_chars, overlap_chars=overlap_chars
    )
    actual = collect_rows(decode_ids(encoded_df, vocabulary))
    assert len(actual) == 2 * len(texts)
    assert_columns_preserved(actual, "ids")
    for row in actual:
        assert row["ids"] == library_ids(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_decode_returns_raw_bytes_and_null_for_invalid_ids(
    spark, vocabulary, library_ids
):
    partial_char_ids = library_ids("\U0010ffff")[:1]
    id_lists = [partial_char_ids, [], None, [None], [-1], [1, 10**6]]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = [row["decoded"] for row in collect_rows(decode_ids(df, vocabulary))]
    assert decoded == [b"\xf4", b"", None, None, None, None]


@settings(deadline=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_token_counts_match_huggingface_for_any_text(counter, library_count, texts):
    assert counter.count(pa.array(texts, pa.string())).tolist() == list(
        map(library_count, texts)
    )


def test_token_counts_match_huggingface_for_edge_cases(spark, counter, library_count):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS] * 2
    counts_df = count_tokens(
        add_conflicting_columns(make_documents(spark, texts)), counter
    )
    actual = collect_rows(counts_df)
    assert [row["n_tokens"] for row in actual] == list(map(library_count, texts))
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]
    assert_columns_preserved(actual, "n_tokens")
    assert "Exchange" not in get_executed_plan(counts_df)


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        TokenCounter(queries.tokenizer_file("byte_bpe_50k.json"))


def test_empty_input_returns_no_rows(spark, vocabulary, counter):
    empty_df = make_documents(spark, [])
    assert not collect_rows(decode_ids(encode_texts(empty_df, vocabulary), vocabulary))
    assert not collect_rows(count_tokens(empty_df, counter))


def test_round_trip_query_digests_match_tiktoken(spark, realistic, library_ids):
    def build_expected_row(row):
        ids = library_ids(row["text"])
        return {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(row["text"].encode()).hexdigest(),
        }

    actual = collect_rows(queries.bpe_round_trip(spark, realistic.folder))
    assert_same_rows(actual, map(build_expected_row, read_rows(realistic, "documents")))


def test_token_count_query_matches_huggingface(spark, realistic, library_count):
    rows = read_rows(realistic, "documents")
    counts = {row["doc_id"]: library_count(row["text"]) for row in rows}
    assert_same_rows(
        collect_rows(queries.document_token_counts(spark, realistic.folder)),
        (
            {"doc_id": doc_id, "n_tokens": n, "over_limit": n > 2048}
            for doc_id, n in counts.items()
        ),
    )
