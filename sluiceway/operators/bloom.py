"""A split-block Bloom filter stored as a DataFrame, so it scales with the number of keys.

A key sets one bit in each of the eight words of one block (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). Building is an aggregation and probing
is a join on the block number, so neither needs to collect the filter on a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit

# 16 bits per key, which gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32

_WORDS = range(8)

FILTER_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("block", "block_count", *(f"word{i}" for i in _WORDS))
)


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the ``keys`` of ``df``, using just over two bytes per row."""
    block_count = df.count() // KEYS_PER_BLOCK + 1
    word_aggs = (expr(f"bit_or({_bit_mask(i)}) AS word{i}") for i in _WORDS)
    blocks = _with_hash_columns(df, keys, block_count).groupBy("block").agg(*word_aggs)
    return blocks.withColumn("block_count", lit(block_count).cast("bigint"))


def probe_filter(
    df: DataFrame, keys: Sequence[str], bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true for every key in the filter and for rare false positives."""
    first_block = bloom_filter.select("block_count").first()
    hashed = _with_hash_columns(df, keys, first_block.block_count if first_block else 1)
    all_bits_set = " AND ".join(f"(word{i} & {_bit_mask(i)}) != 0" for i in _WORDS)
    probed = hashed.join(bloom_filter, "block", "left")
    return probed.selectExpr(
        *df.columns, f"coalesce({all_bits_set}, false) AS {flag_col}"
    )


def prefilter_by_hash(
    df: DataFrame,
    build_df: DataFrame,
    hash_col: str,
    word_count: int,
    how: str = "left_semi",
) -> DataFrame:
    """Keep rows whose 64-bit ``hash_col`` may occur in ``build_df``, without shuffling ``df``.

    A hash sets three bits in one of ``word_count`` words, which bounds the broadcast size.
    Overfilling the filter increases false positives but never causes false negatives. With
    ``how="left_anti"``, return the complement.
    """
    word_index = expr(f"pmod(shiftright({hash_col}, 18), {word_count})").alias(
        "_word_no"
    )
    bits = (
        f"shiftleft(1L, int(shiftright({hash_col}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    mask = expr(" | ".join(bits))
    bloom_filter = build_df.groupBy(word_index).agg(bit_or(mask).alias("_bits"))
    join_condition = (col("_own_word_no") == col("_word_no")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    indexed = df.withColumn("_own_word_no", word_index)
    return indexed.join(broadcast(bloom_filter), join_condition, how).drop(
        "_own_word_no"
    )


def _with_hash_columns(
    df: DataFrame, keys: Sequence[str], block_count: int
) -> DataFrame:
    keys_sql = ", ".join(keys)
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({keys_sql}), {block_count}L) AS block",
        f"xxhash64(1, {keys_sql}) AS bit_hash",
    )


def _bit_mask(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_hash, {6 * word_index}) & 63))"
