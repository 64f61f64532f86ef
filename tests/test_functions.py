"""Test the strict JSON, timestamp and money functions. All malformed inputs are synthetic."""

import random

import pytest

from sluiceway.contracts import Registry
from sluiceway.functions import jsons, money, times
from sluiceway.functions.sql import let, literal
from sluiceway.operators.changes import split_lines
from sluiceway.operators.validation import validate_messages
from sluiceway.reports.feed import extract_image_attributes
from sluiceway.reports.payloads import profile_fields
from tests.awkward import MIXED_JSON_VALUES, INVALID_TIMESTAMPS, TIMESTAMPS
from tests.models import lake, values
from tests.support import (
    change,
    make_input_df,
    make_change_lines_df,
    collect_sorted,
    message,
    make_stored_event,
)

WELL_FORMED_JSON = [
    '{"a":1}',
    ' \t\r\n{"a":1}\n',
    "null",
    '""',
    "-0",
    "1e400",
    '{"a":1,"a":2}',
    "[[]]",
]
MALFORMED_JSON = [
    *(
        "",
        " ",
        "{",
        '{"a":1} x',
        '{"a":1}{"a":1}',
        "1,2",
        "1],[2",
        "1]",
        "[1,]",
        '{"a":1,}',
    ),
    *(
        "NaN",
        "Infinity",
        "-Infinity",
        "01",
        "1.",
        ".5",
        "+1",
        "0x1",
        "tru",
        "True",
        "nullx",
    ),
    *(
        "{'a':1}",
        "{a:1}",
        '"\\x"',
        '"\\u12"',
        '"tab\there"',
        "/**/1",
        "1//",
        "﻿{}",
        "{}\x00",
    ),
    *(" {}", "\f{}", "\v{}"),
]


@pytest.fixture
def evaluate(spark):
    """Provide a function that evaluates a SQL expression with each input text as ``line_text``."""

    def evaluate_expr(expr, texts):
        return [
            value
            for _, value in collect_sorted(
                make_change_lines_df(spark, *texts), "line_id", expr
            )
        ]

    return evaluate_expr


def test_parse_accepts_only_single_well_formed_json_value(evaluate):
    texts = WELL_FORMED_JSON + MALFORMED_JSON
    actual = evaluate(f"{jsons.parse('line_text')} IS NOT NULL", texts)
    assert dict(zip(texts, actual)) == {
        text: text in WELL_FORMED_JSON for text in texts
    }


def test_fully_parses_large_and_deeply_nested_documents(evaluate):
    texts = ["1" * 5_000, '{"a":"' + "x" * 3_000_000 + '"}']
    texts += [
        "[" * depth + "]" * depth for depth in (500, 998, 999, 1_000, 1_001, 5_000)
    ]
    texts += [
        '{"' + "n" * length + '":1}' for length in (49_999, 50_000, 50_001, 100_000)
    ]
    truncated = [text[:-1] for text in texts[1:]]
    actual = evaluate(f"{jsons.parse('line_text')} IS NOT NULL", texts + truncated)
    assert actual == [True] * len(texts) + [False] * len(truncated)


def test_documents_exceeding_parser_limits_follow_same_grammar(evaluate):
    rng = random.Random(7)
    tokens = [*"[]{},: 1", '"a"', '"a":', '"\\u0061":', "null", "[]", "{}"]
    texts = [
        *WELL_FORMED_JSON,
        *MALFORMED_JSON,
        *MIXED_JSON_VALUES,
        '{"b": [1, {"c": "]"} ] , "a":{}}',
        "[1}",
        "{]",
    ]
    texts += ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(150)]
    long_key_expr = f"""concat('{{"', repeat('n', 60000), '":', line_text, '}}')"""
    fallback_expr = f"map_values({let(long_key_expr, jsons.parse_object)})[0]"
    expected = evaluate(f"to_json({jsons.parse('line_text')})", texts)
    assert evaluate(f"to_json({fallback_expr})", texts) == expected


def test_validates_profiles_and_decodes_deep_documents_and_long_keys(spark):
    depth, long_key = 5_000, "n" * 100_000
    bodies = ['{"a":' * depth + "7" + "}" * depth, f'{{"a":1,"{long_key}":[true]}}']
    registry = Registry.parse(spark, {"note": '{"required": ["a"]}'})
    messages_df = make_input_df(
        spark, "queue_messages", (message("m", body) for body in bodies)
    )
    assert collect_sorted(validate_messages(messages_df, registry), "verdict") == [
        "valid",
        "valid",
    ]

    events_df = make_input_df(
        spark, "stored_events", (make_stored_event("e", body) for body in bodies)
    )
    assert collect_sorted(profile_fields(events_df), "path", "json_type") == sorted(
        [("/a" * level, "object") for level in range(depth)]
        + [("/a" * depth, "number"), ("/a", "number")]
        + [(f"/{long_key}", "array"), (f"/{long_key}/*", "boolean")]
    )

    list_depth = depth // 2
    nested = '{"L":[' * list_depth + '{"N":"1.50"}' + "]}" * list_depth
    attributes = f'"NewImage": {{"deep":{nested},"{long_key}":{{"N":"2"}},'
    record = change("a", "INSERT", 0).replace('"NewImage": {', attributes)
    numbers_df = extract_image_attributes(make_change_lines_df(spark, record)).where(
        "type_tag = 'N'"
    )
    expected = [("/deep" + "/0" * list_depth, "1.50"), (f"/{long_key}", "2")]
    assert collect_sorted(numbers_df, "path", "text_value") == expected


def test_duplicate_json_keys_keep_last_value(evaluate):
    field_expr = jsons.string(f"{jsons.fields(jsons.parse('line_text'), ['a'])}.a")
    texts = ['{"a":"x","\\u0061":"y"}', '{"a":"x","a":1}', '{"A":"x"}']
    assert evaluate(field_expr, texts) == ["y", None, None]


def test_detects_overflow_only_in_numbers(evaluate):
    texts = [
        "1e308",
        "2e308",
        "[-1E+400]",
        '"1e400"',
        "1e-400",
        "9" * 400,
        '{"e999":0.1e309}',
    ]
    actual = evaluate(jsons.has_overflow("line_text"), texts)
    assert actual == [values.has_numeric_overflow(text) for text in texts]


def test_normalized_json_is_identical_iff_values_are_equal(evaluate):
    canonical_expr = f"to_json(parse_json({jsons.normalize_numbers('line_text')}))"
    canonical = dict(
        zip(MIXED_JSON_VALUES, evaluate(canonical_expr, MIXED_JSON_VALUES))
    )
    for left in MIXED_JSON_VALUES:
        for right in MIXED_JSON_VALUES:
            is_equal = values.same(
                values.decode_floats(left), values.decode_floats(right)
            )
            assert (canonical[left] == canonical[right]) == is_equal, (left, right)


def test_date_times_follow_rfc_3339(evaluate):
    texts = [
        *TIMESTAMPS,
        *INVALID_TIMESTAMPS,
        "2024-12-10T00:00:00.123456789012-23:59",
        "1582-10-10T00:00:00Z",
    ]
    assert evaluate(times.parse_date_time("line_text"), texts) == list(
        map(values.instant, texts)
    )


def test_to_cents_rounds_exact_decimal_half_away_from_zero(evaluate):
    expected = {
        "1.005": 101,
        "-2.675": -268,
        "1.5E-2": 2,
        "7": 700,
        "1e12": None,
        '"5"': None,
    }
    expected |= {
        "1.00499999999999999999e0": 100,
        "1.004" + "9" * 60: 100,
        "1e-999999999": 0,
    }
    number_text_expr = jsons.number_text(jsons.parse_numbers_as_strings("line_text"))
    cents_expr = money.to_cents("parse_json(line_text)", number_text_expr)
    assert evaluate(cents_expr, expected) == list(expected.values())


def test_sql_literal_round_trips_special_characters(spark):
    texts = [
        "it's",
        "\\",
        "\\u0041",
        "a\nb\x00",
        "${spark.master}",
        "%_",
        "😀",
        "'' OR 1=1 --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_split_lines_matches_reference_implementation(spark):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices('{}{}""\\ \t\r\na', k=rng.randrange(14)))
        for _ in range(4000)
    ]
    texts.append('{"a":"' + '\\"}{' * 100_000 + '"}{}')
    expected = [
        (line_id, piece_no, piece)
        for line_id, text in enumerate(texts)
        for piece_no, piece in enumerate(lake.cut(text), 1)
    ]
    pieces_df = split_lines(make_change_lines_df(spark, *texts))
    assert collect_sorted(pieces_df, "line_id", "piece_no", "piece") == expected
