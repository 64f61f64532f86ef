"""Test compiled schemas against the reference validator, and the rejection of invalid contracts."""

import json
import random
import re

import pytest

from sluiceway.contracts import ContractError, Registry, keywords, policies
from sluiceway.contracts.matching import matches
from sluiceway.jobs.drafts import profile_members, write_draft_contracts
from sluiceway.jobs.registry import seed_registry
from sluiceway.operators.validation import validate_messages
from sluiceway.plans.contracts import contract_check, seed_contracts
from sluiceway.reports.conformance import find_rejected_events, violations
from sluiceway.sources.registry_table import (
    RegistryTable,
    load_registry,
    read_contract_files,
)
from tests.models import values
from tests.support import (
    START,
    make_input_df,
    make_change_lines_df,
    collect_sorted,
    message,
    make_stored_event,
    write_tables,
    write_text,
)

PROPERTY_NAMES = ["a", "A", "b/c", ""]
SCALARS = [
    None,
    True,
    False,
    0,
    1,
    2.0,
    2.5,
    -3,
    0.07,
    "",
    "1",
    "a",
    "ab",
    "😀😀",
    "true",
]


def random_value(rng, depth=2):
    match rng.choice(["scalar", "array", "object"] if depth else ["scalar"]):
        case "array":
            return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]
        case "object":
            names = rng.sample(PROPERTY_NAMES, rng.randrange(4))
            return {name: random_value(rng, depth - 1) for name in names}
    return rng.choice(SCALARS)


def random_schema(rng, depth=2):
    def random_subschema():
        return random_schema(rng, depth - 1)

    def random_names():
        return rng.sample(PROPERTY_NAMES, rng.randint(1, 2))

    def random_bound():
        return rng.randrange(3)

    generators = {
        "type": lambda: rng.choice(
            [*sorted(keywords.TYPE_NAMES), ["integer", "object"]]
        ),
        "enum": lambda: [random_value(rng, 1) for _ in range(4)],
        "const": lambda: random_value(rng, 1),
        "pattern": lambda: rng.choice(["^a", "b$", "^.{2}$", r"\d"]),
        "multipleOf": lambda: rng.choice([2, 0.5, 0.01]),
        "uniqueItems": lambda: True,
        "required": random_names,
        "dependentRequired": lambda: {name: random_names() for name in random_names()},
        **dict.fromkeys(
            "minimum maximum exclusiveMinimum exclusiveMaximum".split(), random_bound
        ),
        **dict.fromkeys("minLength maxLength minItems maxItems".split(), random_bound),
        **dict.fromkeys(
            "minProperties maxProperties minContains maxContains".split(), random_bound
        ),
    }
    selected = rng.sample(sorted(generators), 1 if depth else 2)
    if depth:
        nested_generators = {
            **dict.fromkeys(
                "items contains not if then else".split(), random_subschema
            ),
            **dict.fromkeys(
                "additionalProperties propertyNames".split(), random_subschema
            ),
            **dict.fromkeys(
                "allOf anyOf oneOf prefixItems".split(),
                lambda: [random_subschema(), random_subschema()],
            ),
            "properties": lambda: {name: random_subschema() for name in random_names()},
            "dependentSchemas": lambda: {
                name: random_subschema() for name in random_names()
            },
            "patternProperties": lambda: {"^[ab]": random_subschema()},
        }
        generators, selected = generators | nested_generators, selected + rng.sample(
            sorted(nested_generators), 2
        )
    return {keyword: generators[keyword]() for keyword in selected}


def validate_bodies(spark, schema, bodies, assert_formats=False):
    registry = Registry.parse(spark, {"note": json.dumps(schema)}, assert_formats)
    messages = [message(f"{i:03}", json.dumps(body)) for i, body in enumerate(bodies)]
    validated_df = validate_messages(
        make_input_df(spark, "queue_messages", messages), registry
    )
    return [
        is_valid
        for _, is_valid in collect_sorted(
            validated_df, "message_id", "verdict = 'valid'"
        )
    ]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_schemas_match_reference_validator(spark, seed):
    rng = random.Random(seed)
    schemas = {f"t{i}": json.dumps(random_schema(rng, i % 3)) for i in range(45)}
    bodies = [json.dumps(random_value(rng)) for _ in range(120)]
    cases = {f"{name} {body}": (name, body) for name in schemas for body in bodies}
    messages_df = make_input_df(
        spark,
        "queue_messages",
        (message(case, body, event_type=name) for case, (name, body) in cases.items()),
    )
    expected = sorted(
        (case, *violation)
        for case, (name, body) in cases.items()
        for violation in values.find_payload_violations(
            values.decode_floats(schemas[name]), body
        )
    )
    registry = Registry.parse(spark, schemas)
    assert (
        collect_sorted(
            violations(messages_df, registry), "message_id", "path", "keyword"
        )
        == expected
    )
    invalid_df = validate_messages(messages_df, registry).where("verdict = 'invalid'")
    assert collect_sorted(invalid_df, "message_id") == sorted(
        {case for case, *_ in expected}
    )


def test_validates_refs_and_conditionals(spark):
    schema = {
        "$defs": {"small/number": {"type": "number", "maximum": 5}},
        "x-owner": "payments",
        "if": {"required": ["a"]},
        "then": {"properties": {"a": {"$ref": "#/$defs/small~1number"}}},
        "else": {"required": ["b"]},
    }
    assert validate_bodies(spark, schema, [{"a": 5}, {"a": 6}, {"b": 6}, {}]) == [
        True,
        False,
        True,
        False,
    ]


def test_recursive_refs_and_unevaluated_keywords_match_reference_validator(spark):
    rng, root_ref = random.Random(3), {"$ref": "#"}
    schemas = [
        {"items": root_ref, "properties": {"a": {"items": root_ref}}, "maximum": 1},
        {
            "anyOf": [
                {"type": "number"},
                {"type": "array", "contains": {"not": root_ref}},
            ]
        },
        {"propertyNames": root_ref, "minLength": 1, "unevaluatedProperties": root_ref},
        {
            "anyOf": [
                {"properties": {"a": {"type": "string"}}},
                {"patternProperties": {"/": {}}},
            ],
            "if": {"required": ["a"]},
            "then": {"properties": {"A": True}},
            "dependentSchemas": {"A": {"properties": {"": True}}},
            "unevaluatedProperties": {"type": "number"},
        },
        {
            "$defs": {"first": {"$anchor": "head", "prefixItems": [True]}},
            "oneOf": [{"$ref": "#head"}, {"type": "string"}],
            "if": {"contains": {"type": "object"}},
            "unevaluatedItems": False,
        },
    ]
    bodies = [random_value(rng, 4) for _ in range(150)]
    for schema in schemas:
        expected = [
            not values.find_payload_violations(schema, json.dumps(body))
            for body in bodies
        ]
        assert (
            validate_bodies(spark, schema, bodies) == expected
            and len(set(expected)) == 2
        )


def test_recursive_contract_validates_deeply_nested_payloads(spark):
    schema = {"properties": {"a": {"items": {"$ref": "#"}}}, "minimum": 1}
    registry = Registry.parse(spark, {"note": json.dumps(schema)})
    bodies = ('{"a":[' * 550 + leaf + "]}" * 550 for leaf in "01")
    messages_df = make_input_df(spark, "queue_messages", map(message, "01", bodies))
    actual = collect_sorted(
        validate_messages(messages_df, registry), "message_id", "verdict"
    )
    assert actual == [("0", "invalid"), ("1", "valid")]


def test_policy_preserves_contract_refs_and_rejects_unresolved_policy_refs(spark):
    contract = {
        "$ref": "#/$defs/n",
        "$defs": {"n": {"properties": {"a": {"$ref": "#"}}}},
    }
    registry = Registry.parse(spark, {"note": json.dumps(contract)})
    policy = policies.STANDARD_POLICIES["declared_only"]
    policy_expr = policies.compile_policy(
        spark, "closed", policy, registry, "parse_json(line_text)"
    )
    bodies_df = make_change_lines_df(spark, '{"a":{"b":1}}', '{"b":1}').selectExpr(
        "*", "'note' AS event_type"
    )
    assert collect_sorted(bodies_df, "line_id", policy_expr) == [(0, True), (1, False)]
    with pytest.raises(ContractError, match="'lost'"):
        policies.compile_policy(
            spark, "lost", {"$ref": "#nowhere"}, registry, "document"
        )


def test_anchored_pattern_rejects_trailing_newline(spark):
    texts = ["1234", "1234\n", "12345"]
    assert validate_bodies(spark, {"pattern": "^[0-9]{4}$"}, texts) == [
        True,
        False,
        False,
    ]
    assert validate_bodies(spark, {"pattern": r"^[$&&[]\$x{$"}, ["[$x{", "a$x{"]) == [
        True,
        False,
    ]


def test_patterns_with_repeated_groups_handle_megabyte_input(spark):
    text = "a1 " * 350_000
    assert validate_bodies(
        spark, {"pattern": "^([a-z]|[0-9]| )*$"}, [text, text + "!"]
    ) == [True, False]
    texts = [text, text[:30_000] + "a"]
    assert validate_bodies(spark, {"pattern": r"^(\w+ |--)*$"}, texts) == [True, False]


def test_patterns_with_repeated_groups_match_python_regex(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab1 -", k=rng.randrange(7))) for _ in range(400)]
    patterns = [
        *(r"^(a|b1?)+$", r"(ab){2}", r"^(a*|-)*b", "(a|-|.)+1"),
        *(r"(\b\w+ ?){2,3}$", r"(^a|b$|\B1){2,}"),
        *(
            r"^(?=.{2,4}$)(?!1)([ab1]+-?)+$",
            r"(?i)^(A[^B]?)*?$",
            r"^((?!ab).)*$",
            r"^(a|)+()*$",
        ),
    ]
    match_exprs = (matches("line_text", pattern) for pattern in patterns)
    assert collect_sorted(
        make_change_lines_df(spark, *texts), "line_id", *match_exprs
    ) == [
        (line_id, *(bool(re.search(pattern, text)) for pattern in patterns))
        for line_id, text in enumerate(texts)
    ]


def test_patterns_support_named_backreferences_and_control_characters(spark):
    schema = {"pattern": r"(?<n>a)\k<n>\cA\p{Greek}"}
    assert keywords.review(json.dumps(schema)) == (True, "")
    assert validate_bodies(spark, schema, ["aa\x01λ", "a\x01λ"]) == [True, False]


def test_formats_are_validated_only_with_assert_formats(spark):
    bodies = ["2024-02-29", "2023-02-29", 5]
    assert validate_bodies(spark, {"format": "date"}, bodies) == [True, True, True]
    assert validate_bodies(spark, {"format": "date"}, bodies, assert_formats=True) == [
        True,
        False,
        True,
    ]


@pytest.mark.parametrize(
    "schema_json",
    [
        "{",
        "null",
        '{"minimum": NaN}',
        '{"type": "money"}',
        '{"required": "a"}',
        '{"required": ["a", "a"]}',
        '{"minLength": -1}',
        '{"exclusiveMinimum": true}',
        '{"items": [{}]}',
        '{"anyOf": []}',
        '{"properties": {"a": {"pattern": "("}}}',
        '{"$ref": "#/$defs/missing"}',
        '{"$vocabulary": 3}',
        '{"dependencies": 5}',
        '{"$anchor": "1 2"}',
        *(
            json.dumps({"pattern": pattern})
            for pattern in (r"\p{Foo}", "(?#c)a", "(?P<n>a)(?P=n)")
        ),
        '{"pattern": "[z-a]"}',
    ],
)
def test_rejects_invalid_schema(spark, schema_json):
    assert keywords.review(schema_json) == (False, None)
    with pytest.raises(ContractError, match="'note'"):
        Registry.parse(spark, {"fine": "{}", "note": schema_json})


@pytest.mark.parametrize(
    "schema_json",
    [
        '{"$dynamicRef": "#node"}',
        '{"allOf": [{"$ref": "#"}]}',
        '{"$ref": "other.json"}',
    ],
)
def test_rejects_valid_but_unsupported_schema(spark, schema_json):
    assert keywords.review(schema_json)[0]
    with pytest.raises(ContractError):
        Registry.parse(spark, {"note": schema_json})


def test_property_names_are_not_treated_as_keywords():
    schema = {
        "properties": {"oneOf": {"uniqueItems": True}},
        "default": {"if": 1},
        "$defs": {},
    }
    assert keywords.review(json.dumps(schema)) == (True, "$defs,uniqueItems")


def test_seed_registry_is_idempotent_and_reports_malformed_files(spark, tmp_path):
    entries = [
        {"event_type": "note", "schema": {"type": name}} for name in ("array", "object")
    ]
    write_text(tmp_path / "files/good.json", json.dumps(entries, indent=2))
    write_text(tmp_path / "files/cut.json", json.dumps(entries)[:-1])
    for _ in range(2):
        table = RegistryTable(spark, str(tmp_path / "registry"))
        failed_files = seed_registry(
            table, read_contract_files(spark, str(tmp_path / "files"))
        )
        assert [file.file_name for file in failed_files] == ["cut.json"]
        assert collect_sorted(table.read(), "event_type", "schema_json") == [
            ("note", '{"type":"object"}')
        ]


def test_contract_check_and_seeding_use_original_schema_text(spark, tmp_path):
    schemas = [
        '{"maximum":1e400}',
        '{"pattern":"\\\\p{Foo}"}',
        '{"if":{},"uniqueItems":true}',
    ]
    entries = (
        f'{{"event_type":"t{i}","schema":{schema}}}' for i, schema in enumerate(schemas)
    )
    file = {"file_name": "f", "loaded_at": START, "file_text": f"[{','.join(entries)}]"}
    malformed_contract = {"event_type": "old", "schema_json": "{"}
    data_dir = write_tables(
        tmp_path, contract_files=[file], event_contracts=[malformed_contract]
    ).folder
    assert collect_sorted(
        contract_check(spark, data_dir), "entry_no", "is_valid", "extra_keywords"
    ) == [
        (0, False, None),
        (1, True, ""),
        (2, False, None),
        (3, True, "if,uniqueItems"),
    ]
    assert collect_sorted(seed_contracts(spark, data_dir), "schema_json") == sorted(
        ["{", *schemas]
    )


def test_loads_large_registry_without_truncation(spark):
    contracts_df = spark.range(10_500).selectExpr(
        "string(id) AS event_type", "'{}' AS schema_json"
    )
    assert len(Registry.load(contracts_df)) == 10_500


def test_draft_contract_includes_property_seen_only_once(spark, tmp_path):
    payload_expr = """if(id = 0, '{"once": 3}', '{}') AS payload"""
    events_df = spark.range(20_000).selectExpr("'note' AS event_type", payload_expr)
    write_draft_contracts(profile_members(events_df), str(tmp_path / "drafts"))
    (draft_json,) = collect_sorted(spark.read.text(str(tmp_path / "drafts")), "value")
    expected_schema = {"type": ["integer"], "minimum": 3, "maximum": 3}
    assert json.loads(draft_json)[0]["schema"]["properties"] == {
        "once": expected_schema
    }


def test_draft_contracts_accept_their_source_events(spark, tmp_path):
    payloads = [
        {
            "kind": "ab"[i % 2],
            "size": i,
            "note": [None, f"n{i}"][i % 2],
            f"rare{i}": True,
        }
        for i in range(30)
    ]
    events = [
        make_stored_event(f"e{i}", json.dumps(payload))
        for i, payload in enumerate(payloads)
    ]
    profile_df = profile_members(make_input_df(spark, "stored_events", events))
    write_draft_contracts(profile_df, str(tmp_path / "drafts"))
    table = RegistryTable(spark, str(tmp_path / "registry"))
    assert not seed_registry(
        table, read_contract_files(spark, str(tmp_path / "drafts"))
    )
    registry = load_registry(spark, table.path)
    assert [set(contract.properties) for contract in registry] == [
        set().union(*payloads)
    ]

    invalid_event = make_stored_event(
        "stranger", '{"kind": "c", "size": 30, "rare7": "text"}'
    )
    rejected_df = find_rejected_events(
        make_input_df(spark, "stored_events", [*events, invalid_event]), registry
    )
    assert collect_sorted(rejected_df, "event_id", "violations") == [("stranger", 4)]
