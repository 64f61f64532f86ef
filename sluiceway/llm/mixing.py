"""Mix sources to target weights, using Sainte-Lague apportionment of fixed-size word blocks.

A seeded hash assigns each source's documents to shards and orders them within each shard. A shard
is treated as a circular sequence of words, split into blocks. Blocks are apportioned to sources by
target, then to each source's shards by size. Each shard selects its quota of consecutive blocks
from a seeded offset, wrapping around when it needs to repeat data. Only the two documents at the
ends of that range are partially selected.

Everything runs in Spark SQL. The source and shard tables have one row per source or shard, rather
than one per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from sluiceway.llm.frames import (
    restore_columns,
    stash_columns,
    materialize,
    split_words,
)
from sluiceway.operators.keyed import lookup
from sluiceway.session import configure

# A source with n documents has about sqrt(n) documents per shard, with this as the minimum.
MIN_SHARD_DOCUMENTS = 256

# Blocks are sized so the smallest target spans at least this many, which bounds the rounding error.
MIN_BLOCKS_PER_SOURCE = 1_000

_SHARD_KEY = ["source", "shard"]


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
    max_block_words: int = 1_024,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Build a sampling plan by adding ``size``, ``source_size``, ``target`` and ``taken``.

    ``size`` and ``source_size`` are the word counts of the row and its source. ``weights`` has the
    columns ``source`` and ``weight``. A total of ``budget`` times the corpus word count is
    allocated to sources by weight. Each source's ``target`` is capped at ``max_repeats`` times its
    size, and the excess is redistributed to the others by weight. ``taken`` is the number of words
    sampled from the row, including repeats, and is at most ``max_repeats`` times its size.

    Null is a valid source, and a source without a positive weight has target 0. Null and empty
    texts have size 0. Duplicate rows count as separate documents, and ids may be null. Ties between
    quotients go to the source or shard that sorts first. The result is deterministic for the given
    rows and ``seed``. Existing columns with the same names are replaced.
    """
    configure(documents.sparkSession)
    rows = stash_columns(
        documents,
        source=col(source_col),
        size=F.size(split_words(text_col)).cast("long"),
        draw=xxhash64(lit(seed), id_col, text_col),
    )
    rows = _with_shards(rows)
    shards = materialize(
        rows.groupBy(_SHARD_KEY).agg(F.sum("size").alias("shard_size"))
    )
    source_sizes = shards.groupBy("source").agg(
        F.sum("shard_size").alias("source_size")
    )
    sources = _with_targets(source_sizes, weights, budget, max_repeats)
    sources = materialize(
        apportion(_with_blocks(sources, max_block_words), [], "source", "target")
    )
    shards = lookup(shards, sources.withColumnRenamed("quota", "seats"), ["source"])
    quotas = materialize(apportion(shards, ["source"], "shard", "shard_size"))

    running_window = Window.partitionBy(_SHARD_KEY).orderBy("draw", "size")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = lookup(
        rows.withColumn("end", F.sum("size").over(running_window)), quotas, _SHARD_KEY
    )
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return restore_columns(
        with_offsets,
        documents,
        {**output_cols, "taken": _selected_word_count(max_repeats, seed)},
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each row of the plan ``taken / size`` times, rounded half up."""
    copies = coalesce(F.round(try_divide("taken", "size")).cast("int"), lit(0))
    repeated = stash_columns(plan, copy=explode(array_repeat(lit(0), copies)))
    return restore_columns(repeated, plan, {})


def apportion(
    df: DataFrame, group_cols: Sequence[str], key_col: str, weight_col: str
) -> DataFrame:
    """Replace each group's total, ``seats``, with each row's Sainte-Lague ``quota`` of it.

    Seats go to the highest quotients weight / 1, weight / 3, weight / 5 and so on. With n rows in a
    group, a quota is the row's rounded share of a total within n / 2 of ``seats``. Only the few
    quotients between these bounds are generated and ranked, regardless of the number of seats.
    """
    group_window = Window.partitionBy(*group_cols)
    share = coalesce(
        try_divide(weight_col, F.sum(weight_col).over(group_window)), lit(0)
    )
    margin = count("*").over(group_window) / 2
    bounds = {
        "sure": greatest(floor(share * (col("seats") - margin)) - 1, lit(0)),
        "most": ceil(share * (col("seats") + margin)) + 1,
    }
    candidate_seats = sequence(col("sure") + 1, "most")
    candidates = df.withColumns(bounds).withColumn("seat", explode(candidate_seats))

    quotient = col(weight_col) / (2 * col("seat") - 1)
    rank = row_number().over(
        group_window.orderBy(quotient.desc(), asc_nulls_last(key_col), "seat")
    )
    preallocated = F.sum(expr("if(seat = sure + 1, sure, 0)")).over(group_window)
    return (
        candidates.withColumn(
            "won", (rank <= col("seats") - preallocated) & (quotient > 0)
        )
        .groupBy(*df.drop("seats").columns)
        .agg((F.max("sure") + count_if("won")).alias("quota"))
    )


def _with_shards(rows: DataFrame) -> DataFrame:
    docs_per_shard = greatest(sqrt(count("*")), lit(MIN_SHARD_DOCUMENTS))
    shard_counts = materialize(
        rows.groupBy("source").agg(ceil(count("*") / docs_per_shard).alias("shards"))
    )
    return lookup(rows, shard_counts, ["source"]).withColumn(
        "shard", pmod("draw", "shards")
    )


def _with_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by water-filling: each source gets weight times a common level, up to its cap.

    Sources are ordered by cap / weight. Each yields a candidate level by assuming that all earlier
    sources are capped and spreading the remaining budget over the rest. The true level is the
    maximum of these candidates.
    """
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    weight = greatest("weight", lit(0.0))
    cap = when(weight > 0, col("source_size") * float(max_repeats)).otherwise(0.0)
    global_window = Window.partitionBy()
    cap_window = global_window.orderBy(try_divide(cap, weight), "source")
    capped_words = (
        F.sum(cap).over(
            cap_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - cap
    )
    uncapped_weight = F.sum(weight).over(
        global_window.orderBy(try_divide(cap, weight).desc(), desc("source"))
    )
    remaining_budget = (
        F.sum("source_size").over(global_window) * float(budget) - capped_words
    )
    return (
        lookup(source_sizes, weights, ["source"])
        .withColumn("level", try_divide(remaining_budget, uncapped_weight))
        .withColumn("target", least(cap, weight * F.max("level").over(global_window)))
        .select(*source_sizes.columns, "target")
    )


def _with_blocks(sources: DataFrame, max_block_words: int) -> DataFrame:
    """Add the block size (``block_words``) and total block count (``seats``) of the mix."""
    global_window = Window.partitionBy()
    min_target = F.min(nullif("target", lit(0.0))).over(global_window)
    block_size = least(floor(min_target / MIN_BLOCKS_PER_SOURCE), lit(max_block_words))
    sources = sources.withColumn("block_words", greatest(block_size, lit(1)))
    n_blocks = F.round(F.sum("target").over(global_window) / col("block_words"))
    return sources.withColumn("seats", n_blocks.cast("long"))


def _selected_word_count(max_repeats: int, seed: int) -> Column:
    """Count a row's words within its shard's selected range, given the row's ``end`` offset."""
    shard_size, block_size, size, end = map(
        col, ("shard_size", "block_words", "size", "end")
    )
    sample_size = least(col("quota") * block_size, shard_size * max_repeats)
    start = (
        pmod(xxhash64(lit(seed), *_SHARD_KEY), ceil(shard_size / block_size))
        * block_size
    )

    def count_before(position: Column) -> Column:
        """Count the row's words before ``position``, which may wrap around the shard repeatedly."""
        last_pass_words = least(
            greatest(position % shard_size - (end - size), lit(0)), size
        )
        return call_function("div", position, shard_size) * size + last_pass_words

    return when(
        size > 0, count_before(start + sample_size) - count_before(start)
    ).otherwise(0)
