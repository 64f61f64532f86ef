"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sluiceway.llm import queries
from sluiceway.llm.byte_bpe import Vocabulary, encode_texts
from sluiceway.llm.frames import restore_columns, stash_columns
from sluiceway.llm.line_dedup import drop_repeated_lines
from sluiceway.llm.mixing import apply_mix_plan
from sluiceway.llm.simhash import drop_near_duplicates
from sluiceway.llm.toxicity import score_toxicity, train_toxicity_model
from sluiceway.sources.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the ``labels`` table and drop documents scored as toxic."""
    labels = queries.read_table(spark, sf_dir, "labels")
    model = train_toxicity_model(queries.training_rows(docs, labels, "toxic"))
    scored = score_toxicity(_with_working_columns(docs, "text"), model)
    return restore_columns(
        scored.where(col("score") < queries.TOXICITY_THRESHOLD), docs, {}
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicates of earlier lines and drop documents that become blank as a result."""
    deduped = drop_repeated_lines(
        _with_working_columns(docs, "doc_id", "text"), queries.LINE_SIMILARITY
    )
    filtered = deduped.where((col("n_removed") == 0) | col("text").rlike(r"\S"))
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return restore_columns(
        filtered, docs, {name: updates[name] for name in updates.keys() & docs.columns}
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to reach each source's target share of words."""
    plan = queries.build_standard_mix_plan(
        _with_working_columns(docs, "doc_id", "text", "source")
    )
    return restore_columns(apply_mix_plan(plan), docs, {})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``source``, ``n_tokens`` and token ``ids``."""
    vocabulary = Vocabulary.from_file(queries.tokenizer_file(queries.BYTE_BPE_FILE))
    encoded = encode_texts(docs, vocabulary)
    return encoded.selectExpr(
        "doc_id", "source", "bigint(size(ids)) AS n_tokens", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet.

    Outputs are written to the session's shared directory. Each is deleted once the next one is
    written, and the last is deleted when the application ends.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, "pipeline")
    previous_stage = None
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(workspace.path(name))
        docs = spark.read.schema(result.schema).parquet(workspace.path(name))
        if previous_stage:
            workspace.remove(previous_stage)
        previous_stage = name
    return docs


def _with_working_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and stash all originals so operators cannot overwrite them."""
    return stash_columns(docs, **{name: col(name) for name in names})
