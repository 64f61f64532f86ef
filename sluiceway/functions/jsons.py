"""Strict JSON parsing and accessors built on Spark's variant type.

JSON values are represented as variants. SQL NULL means "missing" and is distinct from JSON null.
Typed accessors never coerce JSON types: ``"750"`` is not a number and ``750`` is not a string.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from sluiceway.functions.sql import (
    traverse_breadth_first,
    identifier,
    let,
    literal,
    variable,
)

WHITE_SPACE = " \t\r\n"

NODE_TYPE = "struct<path: string, value: variant>"

# By default, Spark accepts single quotes and NaN but rejects very long numbers and strings.
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxNumLen', '2147483647', 'maxStringLen', '2147483647')"
)

# Limits of Spark's parser on nesting depth and member name length.
_PARSER_MAX_DEPTH = 999
_PARSER_MAX_NAME_LENGTH = 50_000

# Spark processes variants recursively, so in documents that exceed the parser's depth limit,
# containers at this depth are stored as raw text under a random key that producers cannot predict.
_DEFERRED_PARSE_DEPTH = 200
_DEFERRED_PARSE_KEY = f"fold{uuid.uuid4().hex}"

# Prefix that marks the numbers quoted by ``parse_numbers_as_strings``.
_NUMBER_MARKER = f"number{uuid.uuid4().hex}"

# Maps the prefix of a variant's Spark type name to its JSON type.
_JSON_TYPE_MAP = (
    "map('ARR', 'array', 'STR', 'string', 'BOO', 'boolean', 'VOI', 'null', "
    "'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
)

# A number above 1.8e308 has a three-digit exponent or over 200 consecutive digits.
_LARGE_EXPONENT = r'[eE]\+?[0-9]{3,}+(?![\w"-])'
_MANY_DIGITS = r"[0-9]{200}"

# Matches a string, a number (the only capture group), or a run of other characters.
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|(-?[0-9][0-9.eE+-]*+)|[^"0-9-]++'

# A parse step is an optional comma, an optional key, then a bracket, string or unquoted literal.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_PARSE_STEP_PATTERN = (
    rf"\G{_WHITESPACE_PATTERN}(,?){_WHITESPACE_PATTERN}(?:({_STRING}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})?+"
    rf"([\[\]{{}}]|{_STRING}|[\w.+-]++){_WHITESPACE_PATTERN}"
)

# Parser state: the open brackets, whether the innermost container has a value yet, and the entries
# of containers shallower than the deferred parse depth. Each list is ordered most recent first.
_CONTAINER_TYPE = (
    "struct<name: string, at: int, entries: array<struct<k: string, v: variant>>>"
)
_PARSER_STATE_TYPE = (
    f"struct<brackets: string, is_filled: boolean, open: array<{_CONTAINER_TYPE}>>"
)


def parse(text: str) -> str:
    """Parse ``text`` into a variant, or return NULL unless it is exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash as a sentinel second element, which proves that the whole
    input was consumed. Rare inputs that exceed the parser's limits fall back to iterative parsing.
    """
    sentinel = f"xxhash64({text})"
    wrapped = f"concat('[', {text}, ',', string({sentinel}), ']')"
    fallback = f"if(octet_length({text}) > {_PARSER_MAX_DEPTH}, {_parse_iteratively(text)}, NULL)"
    return let(
        f"from_json({wrapped}, 'array<variant>', {_STRICT_OPTIONS})",
        lambda pair: f"if({cast(f'get({pair}, 1)', 'bigint')} = {sentinel}, {pair}[0], {fallback})",
    )


def _parse_iteratively(text: str) -> str:
    """Parse JSON that exceeds Spark's depth or name length limit; return NULL for other input."""
    acc, step = variable(), variable()
    last_char = f"right(btrim({step}, {literal(WHITE_SPACE)}), 1)"
    # Accumulates current depth, max depth, max step length and total length.
    stats = (
        f"array({acc}[0] + int({last_char} IN ('[', '{{')) - int({last_char} IN (']', '}}')), "
        f"greatest({acc}[0], {acc}[1]), greatest({acc}[2], octet_length({step})), "
        f"{acc}[3] + octet_length({step}))"
    )
    is_complete = f"{acc}[0] = 0 AND {acc}[3] = octet_length({text})"
    exceeds_limits = (
        f"{acc}[1] >= {_PARSER_MAX_DEPTH} OR {acc}[2] >= {_PARSER_MAX_NAME_LENGTH}"
    )
    initial_state = f"CAST(struct('', false, array(struct(NULL, 0, array()))) AS {_PARSER_STATE_TYPE})"

    def parse_steps(steps: str) -> str:
        return (
            f"if(aggregate({steps}, array(0, 0, 0, 0), ({acc}, {step}) -> {stats}, "
            f"{acc} -> if({is_complete}, {exceeds_limits}, false)), "
            f"aggregate({_decode_steps(steps)}, {initial_state}, "
            f"({acc}, {step}) -> {_advance_parser(acc, step, steps)}).open[0].entries[0].v, NULL)"
        )

    return let(
        f"regexp_extract_all({text}, {literal(_PARSE_STEP_PATTERN)}, 0)", parse_steps
    )


def _decode_steps(steps: str) -> str:
    """Split each step into fields, decoding ``name`` and scalar ``value`` with Spark's parser."""
    step, index = variable(), variable()

    def parse_scalar(token: str) -> str:
        is_non_scalar = f"{token} IN ('', '[', ']', '{{', '}}')"
        wrapped = f"""if({is_non_scalar}, NULL, concat('{{"v":', {token}, '}}'))"""
        return f"from_json({wrapped}, 'v variant', {_STRICT_OPTIONS}).v"

    comma, name, token = (
        f"regexp_extract({step}, {literal(_PARSE_STEP_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    return (
        f"transform({steps}, ({step}, {index}) -> named_struct('no', {index}, 'word', {token}, "
        f"'has_comma', {comma} != '', 'has_name', {name} != '', "
        f"'name', {cast(parse_scalar(name), 'string')}, 'value', {parse_scalar(token)}))"
    )


def _advance_parser(state: str, step: str, steps: str) -> str:
    """Return the parser state after consuming ``step``, or NULL after a syntax error."""
    brackets = f"{state}.brackets"
    stack = f"{state}.open"
    innermost = f"left({brackets}, 1)"
    depth = f"octet_length({brackets})"
    entries = f"{stack}[0].entries"
    start_index = f"{stack}[0].at"
    entry, index = variable(), variable()

    def build_state(
        new_brackets: str, has_value: bool, max_depth: int, containers: str
    ) -> str:
        new_stack = f"if({depth} > {max_depth}, {stack}, {containers})"
        return f"named_struct('brackets', {new_brackets}, 'is_filled', {has_value}, 'open', {new_stack})"

    def build_container(name: str, start: str, items: str) -> str:
        return f"array(named_struct('name', {name}, 'at', {start}, 'entries', {items}))"

    def add_entry(level: int, name: str, value: str) -> str:
        target = f"{stack}[{level}]"
        new_entries = (
            f"concat(array(named_struct('k', {name}, 'v', {value})), {target}.entries)"
        )
        ancestors = f"slice({stack}, {level + 2}, {_DEFERRED_PARSE_DEPTH})"
        return f"concat({build_container(f'{target}.name', f'{target}.at', new_entries)}, {ancestors})"

    raw_text = f"concat({innermost}, array_join(slice({steps}, {start_index} + 2, {step}.no - {start_index}), ''))"
    is_last_for_key = f"array_position({entries}.k, {entry}.k) = {index} + 1"
    container_value = f"""CASE WHEN {depth} = {_DEFERRED_PARSE_DEPTH}
        THEN to_variant_object(map('{_DEFERRED_PARSE_KEY}', {raw_text}))
        WHEN {innermost} = '[' THEN to_variant_object(reverse({entries}.v))
        ELSE to_variant_object(map_from_entries(
            filter({entries}, ({entry}, {index}) -> {is_last_for_key}))) END"""
    after_close = add_entry(1, f"{stack}[0].name", container_value)
    after_open = (
        f"concat({build_container(f'{step}.name', f'{step}.no', 'array()')}, {stack})"
    )
    after_scalar = add_entry(0, f"{step}.name", f"{step}.value")
    return f"""CASE WHEN concat({innermost}, {step}.word) IN ('[]', '{{}}')
            AND NOT {step}.has_comma AND NOT {step}.has_name
        THEN {build_state(f"substr({brackets}, 2)", True, _DEFERRED_PARSE_DEPTH, after_close)}
        WHEN {state} IS NULL OR {step}.has_comma != {state}.is_filled
            OR {depth} = 0 AND {state}.is_filled
            OR if({innermost} = '{{', {step}.name IS NULL, {step}.has_name) THEN NULL
        WHEN {step}.word IN ('[', '{{')
        THEN {build_state(f"concat({step}.word, {brackets})", False, _DEFERRED_PARSE_DEPTH - 1, after_open)}
        WHEN {step}.value IS NOT NULL THEN {build_state(brackets, True, _DEFERRED_PARSE_DEPTH - 1, after_scalar)} END"""


def parse_deferred(value: str) -> str:
    """Parse ``value`` if it is a deeply nested container stored as text, else return it as is."""
    return let(
        f"try_variant_get({value}, '$.{_DEFERRED_PARSE_KEY}', 'string')",
        lambda text: f"if({text} IS NULL, {value}, {parse(text)})",
    )


def parse_deferred_nodes(nodes: str) -> str:
    node = variable()
    parsed_node = (
        f"named_struct('path', {node}.path, 'value', {parse_deferred(f'{node}.value')})"
    )
    return f"transform({nodes}, {node} -> {parsed_node})"


def parse_numbers_as_strings(text: str) -> str:
    """Parse well-formed JSON, encoding each number as a string that ``number_text`` can read."""
    token = variable()
    quoted = f"""if({token} RLIKE '^-?[0-9]', concat('"{_NUMBER_MARKER}', {token}, '"'), {token})"""
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"
    return let(f"array_join(transform({tokens}, {token} -> {quoted}), '')", parse)


def number_text(value: str) -> str:
    """Return the original text of a number from ``parse_numbers_as_strings``."""
    return f"substr({cast(value, 'string')}, {len(_NUMBER_MARKER) + 1})"


def to_json_preserving_numbers(value: str) -> str:
    """Serialize a value from ``parse_numbers_as_strings`` to JSON, restoring its numbers."""
    return f"""regexp_replace(to_json({value}), '"{_NUMBER_MARKER}([^"]*)"', '$1')"""


def parse_object(text: str) -> str:
    """Parse ``text`` into a map of members, or return NULL unless it is exactly one JSON object."""
    return members(parse(text))


def trim_whitespace(text: str, chars: str = WHITE_SPACE) -> str:
    """Strip leading and trailing ``chars`` from ``text``.

    Spark's trim decodes the whole string, so it is skipped in the common case of an unpadded object.
    """
    is_trimmed = f"startswith({text}, '{{') AND endswith({text}, '}}')"
    return f"if({is_trimmed}, {text}, btrim({text}, {literal(chars)}))"


def has_overflow(text: str) -> str:
    """Check whether well-formed JSON text contains a number too large for a 64-bit float."""
    numbers = f"regexp_extract_all({text}, {literal(_TOKEN)}, 1)"
    token = variable()
    return (
        f"(({text} RLIKE {literal(_LARGE_EXPONENT)} "
        f"OR octet_length({text}) >= 200 AND {text} RLIKE {literal(_MANY_DIGITS)}) "
        f"AND exists({numbers}, {token} -> "
        f"{token} != '' AND abs(try_cast({token} AS double)) <=> double('inf')))"
    )


def cast(value: str, sql_type: str) -> str:
    """Cast ``value`` to ``sql_type``, returning NULL if the cast fails."""
    return f"try_variant_get({value}, '$', {literal(sql_type)})"


def kind(value: str) -> str:
    """Return the type: ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    # Check for containers first to avoid inferring their full nested schema.
    return (
        f"CASE WHEN {is_object(value)} THEN 'object' "
        f"WHEN try_variant_get({value}, '$[0]') IS NOT NULL THEN 'array' "
        f"ELSE {_JSON_TYPE_MAP}[substr(schema_of_variant({value}), 1, 3)] END"
    )


def is_string(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def is_number(value: str) -> str:
    return f"substr(schema_of_variant({value}), 1, 3) IN ('BIG', 'DEC', 'DOU')"


def is_whole(value: str) -> str:
    """Check whether ``value`` is a number with no fractional part, regardless of notation."""
    return f"({is_number(value)} AND {cast(value, 'double')} % 1D = 0D)"


def is_boolean(value: str) -> str:
    return f"schema_of_variant({value}) = 'BOOLEAN'"


def is_object(value: str) -> str:
    return f"{fields(value, [])} IS NOT NULL"


def string(value: str) -> str:
    """Return the decoded text of a JSON string, else NULL."""
    return f"if({is_string(value)}, {cast(value, 'string')}, NULL)"


def number(value: str) -> str:
    """Return a JSON number as a double (infinite on overflow), else NULL."""
    return f"if({is_number(value)}, {cast(value, 'double')}, NULL)"


def finite_number(value: str) -> str:
    """Return a JSON number that fits in a double, else NULL."""
    as_double = cast(value, "double")
    return f"if({is_number(value)} AND abs({as_double}) < double('inf'), {as_double}, NULL)"


def whole_number(value: str) -> str:
    """Return a whole number (``750``, ``750.0``, ``7.5e2``) that fits in a bigint, else NULL."""
    # Casting the double 2^63 to bigint would saturate instead of failing.
    saturates = (
        f"schema_of_variant({value}) = 'DOUBLE' AND {cast(value, 'double')} >= {2**63}D"
    )
    return f"if({is_whole(value)} AND NOT ({saturates}), {cast(value, 'bigint')}, NULL)"


def integer_literal(value: str) -> str:
    """Return an integer literal (no fraction or exponent) that fits in a bigint, else NULL."""
    return f"if(schema_of_variant({value}) = 'BIGINT', {cast(value, 'bigint')}, NULL)"


def boolean(value: str) -> str:
    """Return a JSON ``true`` or ``false`` as a boolean, else NULL."""
    return f"if({is_boolean(value)}, {cast(value, 'boolean')}, NULL)"


def members(value: str) -> str:
    """Return the members of a JSON object as a map sorted by key, else NULL."""
    return cast(value, "map<string, variant>")


def fields(
    value: str, names: Sequence[str], aliases: Sequence[str] | None = None
) -> str:
    """Return the named members of a JSON object as a struct of variants, else NULL.

    This is cheaper than ``members`` when the names are known. Spark resolves fields
    case-insensitively, so names that come from data should be given ``aliases``.
    """

    def build_struct_type(field_names: Sequence[str]) -> str:
        return f"struct<{', '.join(f'{identifier(name)}: variant' for name in field_names)}>"

    selected = cast(value, build_struct_type(names))
    return f"CAST({selected} AS {build_struct_type(aliases)})" if aliases else selected


def elements(value: str) -> str:
    """Return the elements of a JSON array, else NULL."""
    return cast(value, "array<variant>")


def pointer(parent: str, name: str) -> str:
    """Build the JSON Pointer (RFC 6901) for member ``name`` under the pointer ``parent``."""
    return f"concat({parent}, '/', replace(replace({name}, '~', '~0'), '/', '~1'))"


def depth_bound(text: str) -> str:
    """Return an upper bound on the nesting depth of JSON text by counting opening brackets."""
    stripped = f"replace(replace({text}, '[', ''), '{{', '')"
    return f"(octet_length({text}) - octet_length({stripped}))"


def member_nodes(value: str, path: str) -> str:
    """Return a ``(path, value)`` node per member of the object at ``path``; NULL for non-objects."""
    entry = variable()
    return (
        f"transform(map_entries({members(value)}), {entry} -> "
        f"named_struct('path', {pointer(path, f'{entry}.key')}, 'value', {entry}.value))"
    )


def element_nodes(value: str, path: str, positions: bool = True) -> str:
    """Return a node per element of the array at ``path``, addressed by its index or by ``*``."""
    element, index = variable(), variable()
    segment = f"string({index})" if positions else "'*'"
    return (
        f"transform({elements(value)}, ({element}, {index}) -> "
        f"named_struct('path', concat({path}, '/', {segment}), 'value', {element}))"
    )


def flatten_nodes(value: str, text: str, positions: bool = False) -> str:
    """List all nodes of the parsed ``text`` breadth-first; array paths follow ``element_nodes``."""

    def get_children(node: str) -> str:
        node_value, path = f"{node}.value", f"{node}.path"
        return parse_deferred_nodes(
            f"coalesce({member_nodes(node_value, path)}, {element_nodes(node_value, path, positions)}, "
            f"CAST(array() AS array<{NODE_TYPE}>))"
        )

    root = f"array(named_struct('path', '', 'value', {value}))"
    return traverse_breadth_first(root, get_children, NODE_TYPE, depth_bound(text))


def normalize_numbers(text: str) -> str:
    """Rewrite well-formed JSON so that numbers that are equal as doubles have identical text.

    Overflowing numbers, which Spark would serialize as strings, become the only integer literals.
    """
    token = variable()
    # Adding zero turns -0.0 into 0.0.
    value = f"(try_cast({token} AS double) + 0D)"
    normalized = (
        f"if(abs({value}) < double('inf'), format_string('%.16e', {value}), "
        f"string(int(signum({value}))))"
    )
    tokens = f"regexp_extract_all({text}, {literal(_TOKEN)}, 0)"
    rewritten = f"if({token} RLIKE '^-?[0-9]', {normalized}, {token})"
    return f"array_join(transform({tokens}, {token} -> {rewritten}), '')"


def canonicalize(value: str) -> str:
    """Serialize ``value`` to canonical JSON, independent of formatting and member order.

    ``value`` must not contain overflowing numbers, which would collide with the string "Infinity".
    """
    return normalize_numbers(f"to_json({value})")
