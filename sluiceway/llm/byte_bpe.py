"""Byte-level BPE encoding and decoding using a rank file.

Long texts are split into overlapping chunks and pre-tokenized in parallel. A chunk that starts
inside a pre-token has incorrect leading boundaries, but matches the previous chunk from their
first shared boundary onward because the split pattern has no lookbehind. Chunks are stitched at
that boundary, and the pre-tokens (called pieces here) are repartitioned for encoding.
"""

from __future__ import annotations

import base64
import functools
import re
import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
)

from sluiceway.llm.frames import restore_columns, stash_columns, sanitize_text
from sluiceway.llm.merging import MergeTable
from sluiceway.llm.ragged import (
    to_list_array,
    flatten_bytes,
    get_lengths,
    lengths_to_offsets,
    chunked_udf,
    sum_rows,
)
from sluiceway.operators.keyed import lookup

# Split pattern for the common 50k rank files: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Number of trailing pieces in a chunk that subsequent text can change, e.g. "'l" becoming "'ll".
_UNSTABLE_PIECES = 2

# This byte never occurs in UTF-8, so it is a safe delimiter between the pieces of a span.
_SEPARATOR = b"\xff"

_PIECES_PER_SPAN = 8192
_BATCH_BYTES = 1024 * 1024
_NON_LATIN = re.compile("[^\x00-\u024f]")


class PreTokenizer:
    """Splits text into pieces using a pattern that has no groups and whose matches leave no gaps.

    Characters in ``excluded_chars`` are removed from the pattern's Unicode classes.
    """

    def __init__(self, pattern: str, excluded_chars: frozenset[str] = frozenset()):
        self._too_new = excluded_chars
        self._usual = self._careful = regex.compile(pattern)
        if self._too_new:
            ranges = _to_char_ranges(self._too_new)
            restricted = re.sub(
                r"\\p\{\w+\}", lambda match: f"[{match[0]}--[{ranges}]]", pattern
            )
            self._careful = regex.compile(restricted, regex.VERSION1)

    def pattern_for(self, text: str) -> regex.Pattern:
        use_default = text.isascii() or self._too_new.isdisjoint(
            _NON_LATIN.findall(text)
        )
        return self._usual if use_default else self._careful

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        matches = [
            self.pattern_for(text).findall(text, concurrent=False)
            for text in texts.to_pylist()
        ]
        return pa.array(matches, pa.list_(pa.string()))

    def piece_lengths(self, texts: pa.Array) -> pa.ListArray:
        pieces = self.pieces(texts)
        return to_list_array(pc.utf8_length(pieces.flatten()), get_lengths(pieces))

    def stitch(self, text: str, chunk_bounds: Sequence[np.ndarray]) -> np.ndarray:
        """Merge per-chunk piece boundaries into boundaries for the full text.

        If a piece is longer than the overlap, adjacent chunks share no boundary. The text is then
        rescanned from the last confirmed boundary until it reaches a boundary of a later chunk.
        """
        pattern = self.pattern_for(text)
        confirmed, offset = [[0]], 0
        for bounds in chunk_bounds:
            stable_bounds = (
                bounds if bounds[-1] == len(text) else bounds[:-_UNSTABLE_PIECES]
            )
            while len(stable_bounds) and offset < stable_bounds[-1]:
                if offset in stable_bounds:
                    confirmed.append(stable_bounds[stable_bounds > offset])
                else:
                    confirmed.append([pattern.match(text, offset).end()])
                offset = int(confirmed[-1][-1])
        return np.concatenate(confirmed)


class Vocabulary:
    """BPE vocabulary in which a token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = MergeTable(
            {
                (ranks[token[:split]], ranks[token[split:]]): (rank, rank)
                for token, rank in ranks.items()
                for split in range(1, len(token))
                if token[:split] in ranks and token[split:] in ranks
            }
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.ListArray) -> pa.ListArray:
        """Encode each list of pieces as token ids, running BPE once per distinct piece."""
        dict_encoded = pieces.flatten().cast(pa.binary()).dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        symbols = self._byte_ids[flatten_bytes(distinct_pieces)]
        lengths = get_lengths(distinct_pieces)
        # A piece in the vocabulary maps directly to its id, even if merging would not produce it.
        token_ids = pc.index_in(distinct_pieces, self._tokens).fill_null(-1).to_numpy()
        is_token = token_ids >= 0
        merged = self._merges.merge(
            symbols[~is_token.repeat(lengths)], lengths * ~is_token
        )
        ids = pc.if_else(
            is_token,
            to_list_array(token_ids[is_token], is_token),
            to_list_array(*merged),
        )
        ids = ids.take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), sum_rows(get_lengths(ids), get_lengths(pieces))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if it is null or has a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = to_list_array(
            self._tokens.take(pc.if_else(in_range, flat_ids, None)), get_lengths(ids)
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)


def encode_texts(
    df: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, matching tiktoken without special tokens.

    Null or empty text yields no ids. The result depends only on the text, not on the chunk size or
    other columns, and duplicate rows are preserved. Texts that fit in one chunk are encoded without
    a shuffle; longer texts are shuffled and encoded once per distinct text. An existing ``ids``
    column is replaced.
    """
    pre_tokenizer = PreTokenizer(pattern, _letters_unknown_to_tiktoken())
    texts = stash_columns(df, text=sanitize_text(text_col))
    is_long = octet_length("text") > chunk_chars

    encode_udf = chunked_udf(
        lambda batch: vocabulary.encode(pre_tokenizer.pieces(batch)),
        "array<int>",
        _BATCH_BYTES,
    )
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for each downstream use.
    ids = encode_udf.asNondeterministic()("text")
    short_texts = texts.where(~is_long).withColumn("ids", ids).drop("text")

    long_texts = texts.where(is_long).withColumn("key", sha2("text", 256))
    spans = _split_into_spans(long_texts, pre_tokenizer, chunk_chars, overlap_chars)
    long_texts = lookup(
        long_texts.drop("text"), _encode_spans(spans, vocabulary), ["key"]
    ).drop("key")
    return restore_columns(short_texts.unionByName(long_texts), df, {"ids": col("ids")})


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the concatenated token bytes, which may not be valid UTF-8.

    The value is empty for an empty list, and null if the list is null or contains a null or unknown
    id. An existing ``decoded`` column is replaced.
    """
    decode_udf = chunked_udf(vocabulary.decode, "binary", _BATCH_BYTES)
    return df.withColumn("decoded", decode_udf(ids_col))


def _split_into_spans(
    texts: DataFrame, pre_tokenizer: PreTokenizer, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each distinct text into numbered spans of packed pieces."""

    def split_into_chunks(batch: pa.Array) -> pa.Array:
        chunks = [
            [
                text[start : start + chunk_chars + overlap_chars]
                for start in range(0, len(text), chunk_chars)
            ]
            for text in batch.to_pylist()
        ]
        return pa.array(chunks, pa.list_(pa.string()))

    def build_spans(chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("chunk_no")
        text = "".join(chunk[:chunk_chars] for chunk in chunks["chunk"].to_pylist())
        chunk_bounds = [
            i * chunk_chars + lengths_to_offsets(lengths.values.to_numpy())
            for i, lengths in enumerate(chunks["lengths"])
        ]
        bounds = pre_tokenizer.stitch(text, chunk_bounds)
        span_starts = range(0, len(bounds) - 1, _PIECES_PER_SPAN)
        spans = [
            _pack_pieces(text, bounds[start : start + _PIECES_PER_SPAN + 1])
            for start in span_starts
        ]
        keys = pa.repeat(chunks["key"][0], len(spans))
        return pa.table({"key": keys, "span_no": np.arange(len(spans)), "span": spans})

    # An explicit partition count stops Spark from coalescing a few expensive rows into one task.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = posexplode(chunked_udf(split_into_chunks, "array<string>")("text")).alias(
        "chunk_no", "chunk"
    )
    piece_lengths_udf = chunked_udf(
        pre_tokenizer.piece_lengths, "array<int>", _BATCH_BYTES
    )
    return (
        texts.select("key", chunks)
        .distinct()
        .withColumn("lengths", piece_lengths_udf("chunk"))
        .groupBy("key")
        .applyInArrow(build_spans, "key string, span_no bigint, span binary")
        .repartition(num_partitions, "key", "span_no")
    )


def _pack_pieces(text: str, bounds: np.ndarray) -> bytes:
    return _SEPARATOR.join(
        text[start:end].encode() for start, end in pairwise(bounds.tolist())
    )


def _encode_spans(spans: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    encode_udf = chunked_udf(
        lambda packed: vocabulary.encode(pc.split_pattern(packed, _SEPARATOR)),
        "array<int>",
        _BATCH_BYTES,
    )
    sorted_spans = sort_array(collect_list(struct("span_no", "ids")))
    return (
        spans.select("key", "span_no", encode_udf("span").alias("ids"))
        .groupBy("key")
        .agg(flatten(sorted_spans["ids"]).alias("ids"))
    )


@functools.cache
def _letters_unknown_to_tiktoken() -> frozenset[str]:
    """Return letters and digits tiktoken treats as symbols because its Unicode version is older."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", errors="ignore")
    letters = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "letters",
        pat_str=r"[\p{L}\p{N}]",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return frozenset(letters).difference(
        encoding.decode(encoding.encode_ordinary(letters))
    )


def _to_char_ranges(characters: frozenset[str]) -> str:
    code_points = np.array(sorted(map(ord, characters)))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
