"""Test that the filtered similarity join removes the same lines as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from sluiceway.llm import line_dedup, queries, statements
from sluiceway.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_columns_preserved,
    make_documents,
    generate_text,
    run_duckdb_query,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted, collect_rows


def brute_force_line_dedup(texts, threshold):
    seen = set()
    min_similarity = Fraction(str(threshold))
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            words = frozenset(WORD_PATTERN.findall(line))
            similarities = (
                Fraction(len(words & other), len(words | other)) for other in seen
            )
            if not words or all(
                similarity < min_similarity for similarity in similarities
            ):
                retained_lines.append(line)
            seen.add(words)
        yield {
            "doc_id": doc_id,
            "text": None if text is None else "\n".join(retained_lines),
            "n_lines": len(lines),
            "n_removed": len(lines) - len(retained_lines),
        }


def generate_mutated_texts(seed):
    """Generate texts by mutating small-vocabulary lines, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    lines = [
        rng.sample(vocabulary, size) for size in (1, 2, 4, 5, 9, 10, 20, 45, 160, 250)
    ]
    while len(lines) < 400:
        line = list(rng.choice(lines))
        for _ in range(rng.randint(0, 2 + len(line) // 4)):
            (
                line.append(rng.choice(vocabulary))
                if rng.random() < 0.5 or not line
                else line.pop()
            )
        lines.append(rng.sample(line, len(line)))
    line_texts = [
        rng.choice([" ", "\t", "  "]).join(line)
        for line in rng.sample(lines, len(lines))
    ]
    return [
        "\n".join(line_texts[start : start + 5])
        for start in range(0, len(line_texts), 5)
    ]


@pytest.mark.parametrize("threshold", [0.8, 0.55, 1.0])
def test_matches_brute_force_deduplication(spark, threshold):
    long_line = " ".join(f"u{i}" for i in range(5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_mutated_texts(1),
        long_line,
        long_line + " x",
        "again\n\n" * 3_000,
    ]
    docs_df = add_conflicting_columns(make_documents(spark, texts))
    actual = collect_rows(drop_repeated_lines(docs_df, threshold, frequency_bits=8))
    assert_same_rows(actual, brute_force_line_dedup(texts, threshold))
    assert_columns_preserved(actual, "n_removed")


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c d\nfirst"),
        (1, "a b c d\nfirst"),
        (None, "first"),
        (2, "a b c d e"),
    ]
    rows += [(3, "shared\nx"), (3, "shared\ny")]
    deduped_df = drop_repeated_lines(make_documents(spark, rows), frequency_bits=4)
    actual = collect_sorted(deduped_df, "coalesce(doc_id, -1)", "n_removed", "text")
    assert actual[:4] == [
        (-1, 0, "first"),
        (1, 1, "a b c d"),
        (1, 1, "a b c d"),
        (2, 1, ""),
    ]
    assert [row[:2] for row in actual[4:]] == [(3, 0), (3, 1)]


def test_large_near_duplicate_cluster_generates_few_candidate_pairs(spark, monkeypatch):
    words = [f"w{i}" for i in range(40)]
    n_copies = 3_000
    texts = [
        " ".join([*words[: i % 40], f"n{i}", *words[i % 40 + 1 :]])
        for i in range(n_copies)
    ]
    original_verify = line_dedup._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    deduped_df = drop_repeated_lines(
        make_documents(spark, [*texts, generate_text(40)]), frequency_bits=14
    )
    assert collect_sorted(deduped_df.where("n_removed = 0"), "doc_id") == [0, n_copies]
    assert sum(pair_counts) < 3 * n_copies


def test_sets_match_across_sketch_size_boundary(spark):
    def make_line(pair_id, size):
        return " ".join(f"f{pair_id}w{i}" for i in range(size))

    size_pairs = [
        (64, 65),
        (64, 80),
        (64, 81),
        (65, 52),
        (65, 51),
        (80, 64),
        (65, 81),
        (65, 82),
    ]
    texts = [
        make_line(pair_id, size)
        for pair_id, pair in enumerate(size_pairs)
        for size in pair
    ]
    # Synthetic case: control characters count as words even though they sort before the space.
    texts += ["\x01\n \t\n\u00a0\n\tlate"] * 2
    actual = collect_rows(
        drop_repeated_lines(make_documents(spark, texts), frequency_bits=8)
    )
    assert_same_rows(actual, brute_force_line_dedup(texts, 0.8))


def test_keys_are_sorted_once_outside_interpreted_generator(spark):
    lines_df = spark.range(3).selectExpr("id AS place", "concat('line ', id) AS line")
    sets_df = line_dedup._distinct_sets(
        lines_df, lambda word: xxhash64(word), Fraction(4, 5)
    )
    plan = sets_df._jdf.queryExecution().optimizedPlan().toString()
    (node,) = (node for node in plan.splitlines() if "sort_array" in node)
    assert node.lstrip(" +-").startswith("Project") and node.count("sort_array") == 1


def test_words_are_deduplicated_before_sort_key_lookup(spark):
    lines_df = spark.range(3).selectExpr("id AS place", "concat('line ', id) AS line")
    sets_df = line_dedup._distinct_sets(
        lines_df, lambda word: F.hash(word).cast("long"), Fraction(4, 5)
    )
    nodes = sets_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    (lookup_idx,) = (i for i, node in enumerate(nodes) if "(hash(" in node)
    (distinct_idx,) = (i for i, node in enumerate(nodes) if "array_distinct" in node)
    assert lookup_idx < distinct_idx and nodes[distinct_idx].lstrip(" +-").startswith(
        "Project"
    )


def test_parity_bitmap_flips_one_bit_per_key_at_any_set_size(spark):
    sets_df = spark.range(1, 200).selectExpr(
        "int(id) AS size", "transform(sequence(1, id), no -> xxhash64(id, no)) AS keys"
    )
    for keys, parity in sets_df.selectExpr(
        "keys", line_dedup._parity_bitmap(lambda key: "1L")
    ).collect():
        expected = 0
        for key in keys:
            expected ^= 1 << key % 64
        assert parity % 2**64 == expected


def test_word_counts_and_sets_share_single_input_scan(spark, settings):
    read_count = spark.sparkContext.accumulator(0)

    def read_line(i):
        read_count.add(1)
        return i, ("a b c", "c\tb  a a", "a b d")[i % 3]

    lines_rdd = spark.sparkContext.parallelize(range(30), 2).map(read_line)
    lines_df = spark.createDataFrame(lines_rdd, "place long, line string")
    with settings(line_dedup._SPARK_CONF):
        sets_df = line_dedup._distinct_sets(
            lines_df, line_dedup._build_frequency_sort_key(lines_df, 8), Fraction(4, 5)
        )
        assert sorted((row.place, row.copies) for row in sets_df.collect()) == [
            (0, 20),
            (2, 10),
        ]
    assert read_count.value == 30


def test_deduplicates_small_and_large_clusters_in_long_documents(spark):
    lines = [
        " ".join(
            [
                *(f"g{size}w{i}" for i in range(20)),
                *(f"o{copy}x{i}" for i in range(n_extra)),
            ]
        )
        for size in (1, 2, 7, 8, 9, 30, 150)
        for copy in range(size)
        for n_extra in (1 + copy % 3, 6)
    ]
    random.Random(2).shuffle(lines)
    texts = [
        "\n".join(lines[start:end]) for start, end in pairwise((0, 63, 127, 192, None))
    ]
    actual = collect_rows(
        drop_repeated_lines(make_documents(spark, texts), frequency_bits=12)
    )
    assert_same_rows(actual, brute_force_line_dedup(texts, 0.8))


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        drop_repeated_lines(make_documents(spark, []), frequency_bits=4)
    )


def test_query_matches_reference_sql(spark, realistic):
    assert_same_rows(
        collect_rows(queries.deduplicated_lines(spark, realistic.folder)),
        run_duckdb_query(realistic, "documents", statements.DEDUPLICATED_LINES),
    )
