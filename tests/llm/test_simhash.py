"""Tests for SimHash near-duplicate grouping against an all-pairs fingerprint comparison."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sluiceway.llm import golay, queries
from sluiceway.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_columns_preserved,
    make_documents,
    get_executed_plan,
    generate_text,
    read_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted, collect_rows

BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def compute_reference_simhash(text):
    words = WORD_PATTERN.findall(
        "".join(c.lower() if c.isascii() else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    majority_bits = (
        str(int(2 * column.count("1") > len(hash_bits))) for column in zip(*hash_bits)
    )
    return int("0" + "".join(majority_bits), 2)


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 3
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def compute_expected_groups(rows):
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    ids = defaultdict(set)
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids[groups[fp]] |= {doc_id} - {None}
    return [
        (row[0], fp, min(ids[groups[fp]], default=None))
        for row, fp in zip(rows, fingerprints)
    ]


def make_edge_case_rows():
    words = generate_text(400).split()
    rng = random.Random(0)
    mutated_texts = []
    for _ in range(60):
        words[rng.randrange(len(words))] = "changed"
        mutated_texts.append(" ".join(words))
    texts = [
        *EDGE_CASE_TEXTS,
        *mutated_texts,
        mutated_texts[0].upper(),
        generate_text(70_000),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (3, texts[3]),
        (3, "same id"),
        (None, "one"),
        (None, "nameless"),
    ]


def test_golay_decodes_to_codeword_within_three_bits():
    codewords = np.zeros(1, np.int64)
    for shift in range(12):
        codewords = np.concatenate([codewords, codewords ^ golay.GENERATOR << shift])
    words = np.random.default_rng(0).integers(0, 1 << 23, 50_000)
    assert np.bitwise_count(words ^ np.sort(codewords)[golay.decode(words)]).max() == 3
    assert {len(set(row)) for row in golay.nearby_indices(words[:500])} == {1, 6}


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5, 8])
def test_fingerprints_within_hamming_distance_collide_in_a_home_bucket(distance):
    rng = np.random.default_rng(distance)
    originals = rng.integers(-(2**63), 2**63, 5_000)
    flip_masks = rng.permuted(np.tile(BIT_MASKS, (len(originals), 1)), axis=1)[
        :, :distance
    ].sum(axis=1)
    perturbed = originals ^ flip_masks.view(np.int64)
    keys = defaultdict(set)
    home_keys = defaultdict(set)
    entries = golay.fuzzy_keys(np.concatenate([originals, perturbed]), distance)
    for fingerprint, key, is_home in zip(*(column.tolist() for column in entries)):
        keys[fingerprint].add(key)
        if is_home:
            home_keys[fingerprint].add(key)
    assert all(
        keys[a] & home_keys[b] or keys[b] & home_keys[a]
        for a, b in zip(originals, perturbed)
    )


def test_splitting_dense_cluster_preserves_components_with_fewer_edges(spark):
    rng = np.random.default_rng(1)
    cluster = np.bitwise_xor.reduce(rng.choice(BIT_MASKS[::6], (500, 5)), axis=1).view(
        np.int64
    )
    outliers = rng.integers(-(2**63), 2**63, 200)
    fingerprints = np.unique([*cluster ^ -77_777_777_777, *outliers]).tolist()
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = collect_sorted(
        build_fingerprint_edges(df, 3, cell_size=8), "source", "target"
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints)) / 2


def test_edge_case_groups_match_brute_force(spark):
    groups_df = group_near_duplicates(
        add_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )
    actual = [
        (r["doc_id"], r["fingerprint"] % 2**64, r["component_id"])
        for r in collect_rows(groups_df)
    ]
    assert Counter(actual) == Counter(compute_expected_groups(make_edge_case_rows()))
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 10


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(spark, settings):
    text = generate_text(500)
    rows = [
        (5, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (7, None),
        (8, ""),
    ]
    rows += [(7, "another text with this id"), (None, "nameless")]
    rows += [(9, "twice", "a"), (9, "twice", "b")]
    result_df = drop_near_duplicates(
        add_conflicting_columns(make_documents(spark, rows))
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in get_executed_plan(result_df).partition("LeftSemi")[0]
    actual = collect_rows(result_df)
    expected = [rows[i][:2] for i in (1, 4, 6, 7, 8)]
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(expected)
    assert_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(drop_near_duplicates(make_documents(spark, [])))


def test_simhash_query_matches_brute_force(spark, realistic):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(realistic, "documents")]
    assert_same_rows(
        collect_rows(queries.simhash_groups(spark, realistic.folder)),
        (
            {
                "doc_id": doc_id,
                "fingerprint": f"{fingerprint:016x}",
                "component_id": component,
            }
            for doc_id, fingerprint, component in compute_expected_groups(rows)
        ),
    )
