"""Remove near-duplicate lines with an exact set-similarity join in Spark SQL.

Each line is represented as a set of words, sorted by ascending frequency. Two similar sets must
share a word in their short prefixes, and length and positional filters prune most pairs that do
(Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). A parity bitmap
prunes nearly all the rest (Sandes et al., "Bitmap filter", 2020), so the join never shuffles the
words themselves: the few remaining candidate pairs are verified against the original lines.

One earlier match is enough to drop a line, so identical sets are deduplicated first. Where many
sets share the same anchor words, each is then compared with two representatives. This resolves
large groups of near-duplicates in linear time, and only unresolved sets probe the full index.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    min_by,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from sluiceway.llm.frames import (
    restore_columns,
    stash_columns,
    settings,
    split_on_whitespace,
    materialize,
    split_words,
)
from sluiceway.operators.bloom import prefilter_by_hash
from sluiceway.operators.keyed import lookup
from sluiceway.operators.reuse import evaluate_once
from sluiceway.session import configure
from sluiceway.sources.workspace import staged

_SPARK_CONF = {
    # Every step writes a staging table, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The word frequencies are an uncorrelated subquery that is read inside ``transform``.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Fit all word count buckets into the faster of Spark's two aggregation hash maps.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "18",
    # Keep batches small so the texts are still in the CPU cache when they are split.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}

# Staging tables hold mostly hashes, which do not benefit from Parquet dictionary encoding.
_SCRATCH_OPTIONS = {"parquet.enable.dictionary": "false"}

# One parity bitmap is selective enough up to this many words. Larger sets get a second one.
_SMALL_SET_SIZE = 64

# Number of words per set whose XOR is unrolled for codegen, and the size of each unrolled block.
_COMPILED_WORDS, _BLOCK = 128, 16

# Size, in 64-bit words, of the prefilters that keep unneeded lines and sets out of shuffles.
_BITMAP_WORDS = 1 << 18

# Smaller anchor groups produce so few pairs that they are left to the prefix join.
_MIN_ANCHOR_GROUP_SIZE = 8

# The prefix join is split by word into this many sequential passes to limit shuffle disk usage.
_NUM_PASSES = 2

# Per-set summary used by the candidate filters. ``id`` and ``tag`` locate the set's first line.
_SKETCH_COLUMNS = ("id", "tag", "size", "parity", "odd_parity")

_DOCUMENT_KEY = ["id", "text_hash"]


def drop_repeated_lines(
    documents: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequency_bits: int = 18,
) -> DataFrame:
    """Remove every line that matches an earlier line in the corpus, even one that is also removed.

    Lines are split on ``\\n`` and ordered by id, then by position. Two lines match if the Jaccard
    similarity of their word sets is at least ``threshold``. Words are split on ASCII whitespace
    and not normalized. All rows and columns are preserved, and ``n_lines`` and ``n_removed`` are
    added or replaced. Word frequencies are counted in 2^``frequency_bits`` hash buckets, which
    affects only performance.

    Blank lines are always kept. A null text stays null and has no lines; a text with all lines
    removed becomes empty. Null ids sort first, and different texts with the same id are ordered by
    hash. Rows with the same id and text count as one document and get the same result. The input
    is scanned four times, so pass a materialized table rather than an expensive plan.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    similarity = Fraction(threshold).limit_denominator(1_000_000)
    rows = stash_columns(
        documents, id=col(id_col), text=col(text_col), text_hash=xxhash64(text_col)
    )
    lines = _explode_lines(rows)

    with settings(configure(documents.sparkSession), _SPARK_CONF), ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df, **_SCRATCH_OPTIONS))

        def find_duplicates(*candidate_dfs: DataFrame) -> DataFrame:
            pairs = reduce(DataFrame.union, map(stage, candidate_dfs))
            return stage(
                _verified(
                    pairs.distinct(), stage(_candidate_lines(pairs, rows)), similarity
                )
            )

        sets = stage(
            _distinct_sets(
                lines, _build_frequency_sort_key(lines, frequency_bits), similarity
            )
        )
        anchor_matches = find_duplicates(
            _anchor_pairs(stage(_explode_shared_anchors(sets)), similarity)
        )
        joined, bypassed = _flag_settled(sets, anchor_matches)
        prefix_matches = find_duplicates(
            *_prefix_pairs(stage(joined).unionByName(bypassed), similarity)
        )
        retained = materialize(
            _unmatched_line_numbers(sets, anchor_matches.union(prefix_matches))
        )

    deduplicated = _with_remaining_lines(lookup(rows, retained, _DOCUMENT_KEY))
    n_lines, n_remaining = (
        coalesce(array_size(name), lit(0)) for name in ("lines", "remaining")
    )
    text = array_join("remaining", "\n")
    return restore_columns(
        deduplicated,
        documents,
        {text_col: text, "n_lines": n_lines, "n_removed": n_lines - n_remaining},
    )


def _explode_lines(rows: DataFrame) -> DataFrame:
    """Explode texts into one row per ``line``, with its corpus position in ``place``."""
    exploded = rows.selectExpr(
        *_DOCUMENT_KEY, r"posexplode(split(text, '\n')) AS (line_no, line)"
    )
    return exploded.select(struct(*_DOCUMENT_KEY, "line_no").alias("place"), "line")


def _word_sets(lines: DataFrame) -> DataFrame:
    """Return each distinct word set's first ``place``, word ``hashes`` and number of ``copies``."""
    hashes = transform(
        split_on_whitespace("line", "\t\v\f\r"), lambda word: xxhash64(word)
    )
    distinct_hashes = array_remove(array_distinct(hashes), xxhash64(lit("")))
    hashed = (
        lines.where(_has_words("line"))
        .select("place", distinct_hashes.alias("hashes"))
        .withColumn("size", F.size("hashes"))
        .withColumn("set_hash", expr(_xor_of("hashes", lambda word_hash: word_hash)))
    )
    # The grouping keys are independent of word order, and all must match for sets to be equal.
    grouped = hashed.groupBy(
        "set_hash", "size", array_min("hashes"), array_max("hashes")
    )
    earliest = grouped.agg(
        expr("min(struct(place, hashes)) AS first"), count("*").alias("copies")
    )
    return earliest.select("first.*", "copies")


def _build_frequency_sort_key(
    lines: DataFrame, bits: int
) -> Callable[[Column], Column]:
    """Return a function that maps a word hash to a key that sorts rare words first.

    The key replaces the top byte of the hash with the log frequency of the word's bucket.
    A word is counted once per distinct set containing it, and there are at least 256 buckets.
    """
    bits = max(bits, 8)

    def get_bucket(word_hash: Column) -> Column:
        return shiftrightunsigned(word_hash, 64 - bits)

    # This always-true filter stops ``copies`` from being pruned, so the shuffle is identical to the
    # one in ``_distinct_sets``. Spark then reuses the exchange and tokenizes each line only once.
    words = (
        _word_sets(lines).where("copies > 0").select(explode("hashes").alias("word"))
    )
    counts = words.groupBy(get_bucket(col("word"))).count()
    # Add one to every bucket so that empty buckets also appear in the array.
    buckets = (
        lines.sparkSession.range(1 << bits)
        .selectExpr("id", "1L AS count")
        .union(counts)
    )
    # Hashes in a bucket share their top byte, so a single XOR can replace it.
    entry = f"shiftleft(id, 8) | (least(floor(2.5 * log2(count)), 127) ^ (id >> {bits - 8}))"
    masks_sql = (
        f"transform(sort_array(collect_list({entry})), entry -> shiftleft(entry, 56))"
    )
    masks = (
        buckets.groupBy("id")
        .agg(F.sum("count").alias("count"))
        .selectExpr(masks_sql)
        .scalar()
    )

    def sort_key(word_hash: Column) -> Column:
        # Spark sorts an array much faster when its elements are non-nullable.
        return coalesce(masks[get_bucket(word_hash)].bitwiseXOR(word_hash), lit(0))

    return sort_key


def _distinct_sets(
    lines: DataFrame, sort_key: Callable[[Column], Column], similarity: Fraction
) -> DataFrame:
    """Return each distinct word set's first ``place``, sketch, ``prefix`` and two anchors."""
    # Sort the keys in a projection to use codegen. A generator would evaluate the sort in
    # interpreted mode, and a filter on the keys would compute them twice.
    keyed = _word_sets(lines).select(
        "place",
        "copies",
        F.size("hashes").alias("size"),
        sort_array(transform("hashes", sort_key)).alias("keys"),
    )
    prefix_length = _prefix_length("size", similarity)
    n_rarer = "size(filter(rarest, key -> key < last_class))"
    odd_parity = _parity_bitmap(lambda key: f"{key} >> 6 & 1")
    return evaluate_once(
        keyed,
        rarest=f"slice(keys, 1, {prefix_length})",
        last_class=f"element_at(keys, {prefix_length}) & {127 << 56}L",
    ).selectExpr(
        "place",
        "copies",
        "size",
        # Each word flips one of 64 bits; the second bitmap covers only half of the words.
        f"{_parity_bitmap(lambda key: '1L')} AS parity",
        f"if(size > {_SMALL_SET_SIZE}, {odd_parity}, NULL) AS odd_parity",
        f"transform(rarest, key -> int(key & {2**31 - 1}L)) AS prefix",
        f"xxhash64(slice(keys, {n_rarer} + 1, 2)) AS anchor",
        f"xxhash64(slice(keys, {prefix_length} + 1, 3)) AS later_anchor",
    )


def _has_words(line: str) -> str:
    """Build a SQL predicate for non-blank lines. It usually short-circuits on the first byte."""
    return rf"({line} >= '!' OR {line} RLIKE r'[^\x20\x09-\x0D]')"


def _parity_bitmap(indicator: Callable[[str], str]) -> str:
    """Build SQL for a 64-bit parity bitmap of the ``keys`` for which ``indicator`` gives 1."""
    return _xor_of("keys", lambda key: f"shiftleft({indicator(key)}, int({key} & 63))")


def _xor_of(values: str, term: Callable[[str], str]) -> str:
    """Build SQL that XORs ``term`` over the array ``values``, whose length is in column ``size``.

    Spark interprets ``aggregate`` but generates code for plain expressions, so the leading elements
    are unrolled. Blocks past the end of the array are skipped.
    """
    tail = f"slice({values}, {_COMPILED_WORDS + 1}, size)"
    xor_sql = f"aggregate({tail}, 0L, (bits, value) -> bits ^ {term('value')})"
    for end in range(_COMPILED_WORDS, 0, -_BLOCK):
        block = (
            f"coalesce({term(f'get({values}, {i})')}, 0L)"
            for i in range(end - _BLOCK, end)
        )
        xor_sql = " ^ ".join([*block, f"if(size > {end}, {xor_sql}, 0L)"])
    return xor_sql


def _explode_shared_anchors(sets: DataFrame) -> DataFrame:
    """Return one row per set and anchor (as ``word``), prefiltered to frequent anchors.

    An anchor is a hash of a few words near the end of the prefix. The words that differ between
    near-duplicates are usually rarer than the shared ones, so they sort before the anchor.
    """
    anchors = "stack(2, anchor, later_anchor) AS word"
    members = _with_line_key(sets).selectExpr(*_SKETCH_COLUMNS, "copies", anchors)
    frequent_anchors = (
        members.groupBy("word").count().where(f"count >= {_MIN_ANCHOR_GROUP_SIZE}")
    )
    return prefilter_by_hash(members, frequent_anchors, "word", _BITMAP_WORDS)


def _anchor_pairs(members: DataFrame, similarity: Fraction) -> DataFrame:
    """Pair each set with its anchor's earliest set and most copied set (the likely original)."""
    earliest = members.groupBy("word").agg(
        *(min_by(name, "id").alias(name) for name in _SKETCH_COLUMNS)
    )
    duplicated = members.where("copies > 1").groupBy("word")
    most_copied = duplicated.agg(
        *(max_by(name, "copies").alias(name) for name in _SKETCH_COLUMNS)
    )
    # Null-safe equality forces a shuffle on both sides, so Spark can split skewed partitions.
    return _pairs(
        members,
        earliest.union(most_copied),
        ["a.word <=> b.word", *_candidate_filters(similarity)],
    )


def _prefix_pairs(sets: DataFrame, similarity: Fraction) -> list[DataFrame]:
    """Generate candidate pairs for unresolved sets with a prefix join, one DataFrame per pass.

    Between two unresolved sets only the larger probes, so the smaller is indexed by a shorter
    prefix. A known duplicate (``is_settled``) does not probe. It matters only as the earlier line
    of a pair, and is indexed by its full prefix.
    """
    index_length = _prefix_length("size", 2 * similarity / (1 + similarity))
    index_prefix = f"if(is_settled, prefix, slice(prefix, 1, {index_length}))"
    columns = [*_SKETCH_COLUMNS, "at", "word", "get(prefix, at - 1) AS word_before"]
    probes = sets.where("is_settled IS NULL").selectExpr(
        "*", "posexplode(prefix) AS (at, word)"
    )
    index = sets.selectExpr("*", f"posexplode({index_prefix}) AS (at, word)")
    conditions = [
        "a.word = b.word",
        *_candidate_filters(similarity),
        # Positional filter: if this is the first shared word, the shorter suffix bounds the overlap.
        _meets_threshold("least(a.size - a.at, b.size - b.at)", similarity),
        "if(b.is_settled, (a.id < b.id) IS NOT TRUE, (b.size, b.tag) <= (a.size, a.tag))",
        # Skip sets that were already paired on the preceding word.
        "(a.word_before = b.word_before) IS NOT TRUE",
    ]
    probes, index = probes.selectExpr(columns), index.selectExpr(*columns, "is_settled")
    pass_filters = (
        f"pmod(word, {_NUM_PASSES}) = {part}" for part in range(_NUM_PASSES)
    )
    return [
        _pairs(probes.where(part), index.where(part), conditions)
        for part in pass_filters
    ]


def _candidate_filters(similarity: Fraction) -> list[str]:
    """Build predicates on sketches ``a`` and ``b`` that any two distinct, similar sets satisfy."""
    parity_diff = "a.parity ^ b.parity"
    odd_diff = "coalesce(a.odd_parity ^ b.odd_parity, 0L)"
    # The two bitmaps encode the parities of 128 word buckets. Each mismatch implies a word found in
    # only one set. If either set lacks the second bitmap, the first one's 64 buckets are compared.
    hamming_distance = f"bit_count({odd_diff}) + bit_count({odd_diff} ^ {parity_diff})"
    return [
        _meets_threshold(
            f"shiftright(a.size + b.size - ({hamming_distance}), 1)", similarity
        ),
        # Length filter: the overlap cannot exceed the size of the smaller set.
        _meets_threshold("least(a.size, b.size)", similarity),
        f"NOT ({' AND '.join(f'a.{name} <=> b.{name}' for name in _SKETCH_COLUMNS)})",
    ]


def _meets_threshold(overlap: str, similarity: Fraction) -> str:
    """Build SQL testing whether the ``overlap`` of ``a`` and ``b`` meets the Jaccard threshold."""
    numerator, denominator = similarity.as_integer_ratio()
    return f"{overlap} * {numerator + denominator}L >= (a.size + b.size) * {numerator}L"


def _prefix_length(size: str, min_overlap_ratio: Fraction) -> str:
    """Build SQL for the prefix length that guarantees a shared word at ``min_overlap_ratio``."""
    numerator, denominator = (1 - min_overlap_ratio).as_integer_ratio()
    return f"int({size} * {numerator}L DIV {denominator} + 1)"


def _with_line_key(rows: DataFrame) -> DataFrame:
    """Add a compact line key, ``address``. Collisions are harmless, as both lines are verified."""
    tagged = rows.selectExpr(
        "*", "place.id AS id", "hash(place.text_hash, place.line_no) AS tag"
    )
    return tagged.withColumn("address", expr(_line_key()))


def _line_key(qualifier: str = "") -> str:
    """Build SQL for a line key. Its upper 32 bits depend only on the document id."""
    return f"xxhash64({qualifier}id) ^ ({qualifier}tag & {2**32 - 1}L)"


def _pairs(left: DataFrame, right: DataFrame, conditions: list[str]) -> DataFrame:
    joined = left.alias("a").join(right.alias("b"), expr(" AND ".join(conditions)))
    return joined.selectExpr(f"{_line_key('a.')} AS one", f"{_line_key('b.')} AS other")


def _candidate_lines(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the lines referenced by ``pairs``, plus a few false positives.

    Documents are prefiltered to avoid splitting texts that contain no candidates.
    """
    line_keys = pairs.selectExpr("explode(array(one, other)) AS address")
    doc_keys = line_keys.selectExpr("xxhash64(address >> 32) AS owner")
    rows = rows.withColumn("owner", expr("xxhash64(xxhash64(id) >> 32)"))
    lines = _with_line_key(
        _explode_lines(prefilter_by_hash(rows, doc_keys, "owner", _BITMAP_WORDS))
    )
    return prefilter_by_hash(
        lines.select("address", "place", "line"), line_keys, "address", _BITMAP_WORDS
    )


def _flag_settled(
    sets: DataFrame, duplicates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``is_settled``: true for sets whose ``place`` is in ``duplicates``, otherwise null.

    Return two DataFrames: the few sets that needed the join, and the rest, which bypassed it.
    """
    sets, duplicate_keys = _with_line_key(sets), _with_line_key(duplicates)
    candidates, bypassed = (
        prefilter_by_hash(sets, duplicate_keys, "address", _BITMAP_WORDS, how)
        for how in ("left_semi", "left_anti")
    )
    joined = lookup(
        candidates, duplicates.withColumn("is_settled", lit(True)), ["place"]
    )
    return joined, bypassed.withColumn("is_settled", lit(None).cast("boolean"))


def _verified(pairs: DataFrame, lines: DataFrame, similarity: Fraction) -> DataFrame:
    """Check exact Jaccard similarity and return the later ``place`` of each matching pair."""
    for join_key, alias in (("one", "a"), ("other", "b")):
        keyed_lines = lines.select(
            col("address").alias(join_key), struct("place", "line").alias(alias)
        )
        pairs = lookup(pairs, keyed_lines, [join_key], "inner")
    word_sets = [
        array_distinct(split_words(f"{alias}.line")).alias(alias) for alias in "ab"
    ]
    later_position = greatest("a.place", "b.place").alias("place")
    return (
        pairs.where("a.place != b.place")
        .select(later_position, inline(array(struct(word_sets))))
        .selectExpr(
            "place",
            "size(array_intersect(a, b)) AS overlap",
            "struct(size(a) AS size) AS a",
            "struct(size(b) AS size) AS b",
        )
        .where(_meets_threshold("overlap", similarity))
        .select("place")
        .distinct()
    )


def _unmatched_line_numbers(sets: DataFrame, matched: DataFrame) -> DataFrame:
    """Collect each document's line numbers found in ``sets`` but not ``matched`` into ``kept``."""
    line_bit = "shiftleft(1L, place.line_no & 63)"
    flags = sets.selectExpr("place.*", f"{line_bit} AS first", "0L AS matched").union(
        matched.selectExpr("place.*", "0L", line_bit)
    )
    # A document's lines are spread across partitions, so map-side aggregation would not help.
    by_document = flags.repartition(*_DOCUMENT_KEY)
    # ``collect_list`` is slow, so first aggregate each block of 64 lines into a bitmap.
    blocks = by_document.groupBy(*_DOCUMENT_KEY, expr("line_no >> 6")).agg(
        expr("bit_or(first) & ~bit_or(matched) AS bits"),
        F.min("line_no").alias("lowest"),
        F.max("line_no").alias("highest"),
    )
    line_numbers = "filter(sequence(lowest, highest), no -> bit_get(bits, no & 63) = 1)"
    return blocks.groupBy(_DOCUMENT_KEY).agg(
        expr(f"flatten(collect_list({line_numbers})) AS kept")
    )


def _with_remaining_lines(rows: DataFrame) -> DataFrame:
    """Add the arrays ``lines`` (all lines) and ``remaining`` (blank or listed in ``kept``)."""
    blank_line_numbers = (
        f"filter(sequence(0, size(lines) - 1), no -> NOT {_has_words('lines[no]')})"
    )
    line_numbers = f"sort_array(concat(coalesce(kept, array()), {blank_line_numbers}))"
    with_lines = evaluate_once(rows, lines=r"split(text, '\n')")
    return evaluate_once(
        with_lines, remaining=f"transform({line_numbers}, no -> lines[no])"
    )
