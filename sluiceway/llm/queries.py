"""Predefined corpus queries, each running one operator on a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    row_number,
    transform,
)

from sluiceway.llm.approximate_search import build_index, nearest_neighbours
from sluiceway.llm.byte_bpe import Vocabulary, decode_ids, encode_texts
from sluiceway.llm.exact_search import exact_top_k
from sluiceway.llm.line_dedup import drop_repeated_lines
from sluiceway.llm.mixing import plan_mix
from sluiceway.llm.quality import score_quality, train_quality_model
from sluiceway.llm.simhash import group_near_duplicates
from sluiceway.llm.token_counts import TokenCounter, count_tokens
from sluiceway.llm.toxicity import score_toxicity, train_toxicity_model
from sluiceway.llm.training import LabelledDataset
from sluiceway.llm.vectors import is_finite
from sluiceway.session import configure

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2_048

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
LINE_SIMILARITY = 0.8
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

NEIGHBOURS = 5
QUERY_ID_STEP = 50
QUANTIZATION_STEPS = 256


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def is_holdout() -> Column:
    """Return a predicate selecting the 25% of documents held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_rows(
    documents: DataFrame, labels: DataFrame, label_col: str
) -> LabelledDataset:
    """Build the training dataset, excluding holdout labels."""
    return LabelledDataset(documents, label_col, labels.where(~is_holdout()))


def build_standard_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a mix with ``SOURCE_WEIGHTS`` assigned round-robin to the sorted sources, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = documents.select("source").distinct().withColumn("weight", weight)
    return plan_mix(documents, weights, MIX_BUDGET, MAX_REPEATS)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_file(BYTE_BPE_FILE))
    encoded = encode_texts(read_table(spark, folder, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a quality model on the training split and score every document."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = train_quality_model(training_rows(documents, labels, "quality"))
    return _select_predictions(score_quality(documents, model), QUALITY_THRESHOLD)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, folder, "documents"),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact top-k inner products for every 50th embedding, after integer quantisation."""
    int_embedding = transform(
        "embedding", lambda x: floor(x.cast("double") * QUANTIZATION_STEPS)
    )
    embeddings = read_table(spark, folder, "embeddings").where(is_finite("embedding"))
    quantised = embeddings.select("vec_id", int_embedding.alias("embedding"))
    return exact_top_k(_select_query_embeddings(quantised), quantised, NEIGHBOURS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a toxicity model on the training split and score every document."""
    documents, labels = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = train_toxicity_model(training_rows(documents, labels, "toxic"))
    return _select_predictions(score_toxicity(documents, model), TOXICITY_THRESHOLD)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document."""
    plan = build_standard_mix_plan(read_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counter = TokenCounter(tokenizer_file(WORD_BPE_FILE))
    return count_tokens(read_table(spark, folder, "documents"), counter).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text without near-duplicate lines, plus its total and removed line counts."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents"), LINE_SIMILARITY
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def cosine_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate nearest neighbours of every 50th embedding."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(
        _select_query_embeddings(embeddings), build_index(embeddings), NEIGHBOURS
    )


def _select_query_embeddings(embeddings: DataFrame) -> DataFrame:
    return embeddings.where(col("vec_id") % QUERY_ID_STEP == 0)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_holdout().alias("held_out"), "score", predicted)
