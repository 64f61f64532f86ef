"""Token counting for word-level BPE vocabularies, using vectorised merges in rank order."""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from sluiceway.llm.frames import sanitize_text
from sluiceway.llm.merging import MergeTable
from sluiceway.llm.ragged import (
    dictionary_encode_words,
    lengths_to_offsets,
    chunked_udf,
    iter_chunks,
    sum_rows,
)

# Larger chunks deduplicate more words; the distinct words are then merged in smaller batches.
_CHUNK_BYTES = 16 * 1024 * 1024
_BATCH_BYTES = 256 * 1024

_ADDED_TOKEN_OPTIONS = ("single_word", "normalized")


class TokenCounter:
    """Counts tokens using a ``tokenizers`` JSON file whose BPE model drops whitespace.

    The configured normaliser and pre-tokeniser are applied to each distinct word. BPE merges then
    run on the pre-tokens of a whole batch of words at once, and the remaining symbols are counted.
    """

    def __init__(self, path: str | Path):
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        tokenizer = Tokenizer.from_str(config_json)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        model = config["model"]
        added_tokens = config["added_tokens"]
        if (
            model["type"] != "BPE"
            or not model["end_of_word_suffix"]
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or any(
                token[option]
                for token in added_tokens
                for option in _ADDED_TOKEN_OPTIONS
            )
            or self._pre_tokens(" a\tb\n") != ["a", "b"]
        ):
            raise ValueError(f"{path} is not a plain BPE tokenizer with word ends")

        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        vocab = model["vocab"]
        self._inner_ids = _build_char_id_lookup(vocab, "")
        self._final_ids = _build_char_id_lookup(vocab, model["end_of_word_suffix"])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )

    def count(self, texts: pa.Array) -> pa.Array:
        words, word_indices, words_per_text = dictionary_encode_words(texts)
        tokens_per_word = np.concatenate(
            [self._count_words(batch) for batch in iter_chunks(words, _BATCH_BYTES)]
        )
        return pa.array(sum_rows(tokens_per_word[word_indices], words_per_text))

    def _count_words(self, words: pa.Array) -> np.ndarray:
        pre_tokens, offsets, special_counts = [], [0], []
        for word in words.to_pylist():
            segments = self._special.split(word)
            for segment in segments:
                pre_tokens += self._pre_tokens(segment)
            offsets.append(len(pre_tokens))
            special_counts.append(len(segments) - 1)

        lengths = pc.utf8_length(pa.array(pre_tokens, pa.string())).to_numpy()
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), np.uint32)
        symbols = self._inner_ids[code_points]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        _, merged_lengths = self._merges.merge(symbols, lengths)
        return sum_rows(merged_lengths, np.diff(offsets)) + np.array(
            special_counts, np.int64
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [
            pre_token
            for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
        ]


def count_tokens(
    df: DataFrame, counter: TokenCounter, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` for each full text, without a shuffle.

    No BOS/EOS tokens are added and nothing is truncated. A special token appearing in the text
    counts as one token. Null and empty texts count as 0, duplicate rows are preserved, and
    existing columns with the same names are overwritten.
    """
    text = sanitize_text(text_col)
    count_udf = chunked_udf(counter.count, "bigint", _CHUNK_BYTES)
    return df.withColumns(
        {"n_bytes": octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )


def _build_char_id_lookup(vocab: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the token id of that character followed by ``suffix``."""
    char_ids = {
        ord(token[0]): token_id
        for token, token_id in vocab.items()
        if token[1:] == suffix
    }
    table = np.zeros(max(char_ids) + 1, np.int32)
    table[list(char_ids)] = list(char_ids.values())
    return table
