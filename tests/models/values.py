"""Plain-Python reference helpers for JSON, JSON Schema and RFC 3339 values."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
INVALID_JSON = object()


def _reject_json_constant(name):
    raise ValueError(name)


def decode(text, **hooks):
    try:
        return json.loads(text, parse_constant=_reject_json_constant, **hooks)
    except (TypeError, ValueError):
        return INVALID_JSON


def decode_floats(text):
    return decode(text, parse_int=float)


def decode_object(text, **hooks):
    value = decode(text, **hooks)
    return value if isinstance(value, dict) else None


def has_numeric_overflow(text):
    numbers = []
    decode(text, parse_int=numbers.append, parse_float=numbers.append)
    return any(math.isinf(float(number)) for number in numbers)


def kind(value):
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def same(left, right):
    if kind(left) != kind(right):
        return False
    if isinstance(left, dict):
        return left.keys() == right.keys() and all(
            same(left[name], right[name]) for name in left
        )
    if isinstance(left, list):
        return len(left) == len(right) and all(map(same, left, right))
    return left == right


def get_nested(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_nested_string(value, *keys):
    nested_value = get_nested(value, *keys)
    return nested_value if isinstance(nested_value, str) else None


def append_json_pointer(path, name):
    return f"{path}/{str(name).replace('~', '~0').replace('/', '~1')}"


def is_date(text):
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def parse_epoch_seconds(text):
    """Parse an RFC 3339 date-time into exact epoch seconds, or return None if it is invalid."""
    pattern = r"(.{10})T(\d\d):(\d\d):(\d\d)(\.\d+)?(?:Z|([+-])(\d\d):(\d\d))"
    match = re.fullmatch(pattern, text, re.ASCII) if isinstance(text, str) else None
    if not match or not is_date(match[1]):
        return None
    hour, minute, second, offset_hour, offset_minute = (
        int(match[i] or 0) for i in (2, 3, 4, 7, 8)
    )
    if max(hour, offset_hour) > 23 or max(minute, second, offset_minute) > 59:
        return None
    days = (date.fromisoformat(match[1]) - EPOCH.date()).days
    offset = (offset_hour * 3600 + offset_minute * 60) * (-1 if match[6] == "-" else 1)
    return (
        days * 86400
        + hour * 3600
        + minute * 60
        + second
        - offset
        + Fraction(match[5] or 0)
    )


def instant(text):
    seconds = parse_epoch_seconds(text)
    return (
        None
        if seconds is None
        else EPOCH + timedelta(microseconds=math.floor(seconds * 10**6))
    )


def to_millis(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def from_millis(millis):
    return EPOCH + timedelta(milliseconds=millis)


def day_parts(timestamp):
    return {"year": timestamp.year, "month": timestamp.month, "day": timestamp.day}


def select_columns(row, columns):
    return {column: row[column] for column in columns.split()}


def group_by(rows, key):
    """Group rows by a key function or by a space-separated string of column names."""
    groups = defaultdict(list)
    for row in rows:
        row_key = (
            tuple(select_columns(row, key).values())
            if isinstance(key, str)
            else key(row)
        )
        groups[
            row_key[0] if isinstance(key, str) and len(row_key) == 1 else row_key
        ].append(row)
    return groups


def deduplicate(rows, key):
    return [group[0] for group in group_by(rows, key).values()]


def count(rows, **filters):
    return sum(
        all(row[column] == value for column, value in filters.items()) for row in rows
    )


def distinct(rows, name, without=(None,)):
    return len({row[name] for row in rows} - set(without))


def nearest_rank_percentile(values, percent):
    return (
        sorted(values)[math.ceil(Fraction(len(values) * percent, 100)) - 1]
        if values
        else None
    )


def find_schema_violations(schema, value, path="", root=None):
    """Return schema violations as (path, keyword) pairs. Numbers must be decoded as floats."""
    root = schema if root is None else root
    if isinstance(schema, bool):
        return set() if schema else {(path, "false")}

    def find_errors(subschema, item=value, item_path=path):
        return find_schema_violations(subschema, item, item_path, root)

    violations = set()
    for keyword, rule in schema.items():
        if not _holds(
            keyword,
            rule,
            schema,
            value,
            lambda subschema, item=value: not find_errors(subschema, item),
        ):
            violations.add((path, keyword))
    for subschema in schema.get("allOf", []):
        violations |= find_errors(subschema)
    if "if" in schema:
        violations |= find_errors(
            schema.get("else" if find_errors(schema["if"]) else "then", True)
        )
    if "$ref" in schema:
        violations |= find_errors(_resolve_ref(root, schema["$ref"]))
    keyword = {"array": "unevaluatedItems", "object": "unevaluatedProperties"}.get(
        kind(value)
    )
    if keyword in schema:
        sibling_rules = {name: rule for name, rule in schema.items() if name != keyword}
        unevaluated = _get_keys_or_indices(value) - _get_evaluated_keys(
            sibling_rules, value, root
        )
        violations |= {
            (append_json_pointer(path, key), keyword)
            for key in unevaluated
            if find_errors(schema[keyword], value[key])
        }
    if isinstance(value, list):
        prefix_schemas = schema.get("prefixItems", [])
        for i, item in enumerate(value):
            subschema = (
                prefix_schemas[i]
                if i < len(prefix_schemas)
                else schema.get("items", True)
            )
            violations |= find_errors(subschema, item, append_json_pointer(path, i))
    if isinstance(value, dict):
        missing = set(schema.get("required", [])) - set(value)
        violations |= {
            (append_json_pointer(path, name), "required") for name in missing
        }
        for name, item in value.items():
            item_path = append_json_pointer(path, name)
            subschemas = [
                sub for key, sub in schema.get("properties", {}).items() if key == name
            ]
            pattern_schemas = schema.get("patternProperties", {})
            subschemas += [
                sub
                for pattern, sub in pattern_schemas.items()
                if _search_pattern(pattern, name)
            ]
            for subschema in subschemas:
                violations |= find_errors(subschema, item, item_path)
            if not subschemas and find_errors(
                schema.get("additionalProperties", True), item
            ):
                violations.add((item_path, "additionalProperties"))
            if find_errors(schema.get("propertyNames", True), name):
                violations.add((item_path, "propertyNames"))
            for dependency in set(
                schema.get("dependentRequired", {}).get(name, [])
            ) - set(value):
                violations.add(
                    (append_json_pointer(path, dependency), "dependentRequired")
                )
            violations |= find_errors(
                schema.get("dependentSchemas", {}).get(name, True)
            )
    return violations


def _resolve_ref(root, reference):
    anchored = [
        sub for sub in root.get("$defs", {}).values() if get_nested(sub, "$anchor")
    ]
    by_anchor = {f"#{sub['$anchor']}": sub for sub in anchored}
    return by_anchor.get(reference) or get_nested(root, *reference.split("/")[1:])


def _get_keys_or_indices(value):
    return set(value if isinstance(value, dict) else range(len(value)))


def _get_evaluated_keys(schema, value, root):
    """Return the property names or indices evaluated by the schema or its applicable subschemas."""

    def is_valid(subschema, item=value):
        return not find_schema_violations(subschema, item, "", root)

    if isinstance(schema, bool):
        return set()
    subschemas = [
        sub
        for keyword in ("anyOf", "oneOf")
        for sub in schema.get(keyword, [])
        if is_valid(sub)
    ]
    subschemas += schema.get("allOf", []) + (
        [_resolve_ref(root, schema["$ref"])] if "$ref" in schema else []
    )
    if "if" in schema:
        branch = ("if", "then") if is_valid(schema["if"]) else ("else",)
        subschemas += [schema.get(keyword, True) for keyword in branch]
    if isinstance(value, list):
        evaluates_all = schema.keys() & {"items", "unevaluatedItems"}
        evaluated = {
            i
            for i, item in enumerate(value)
            if is_valid(schema.get("contains", False), item)
        }
        evaluated |= _get_keys_or_indices(schema.get("prefixItems", []))
    else:
        evaluates_all = schema.keys() & {
            "additionalProperties",
            "unevaluatedProperties",
        }
        patterns = schema.get("patternProperties", {})
        evaluated = {
            name
            for name in value
            if any(_search_pattern(pattern, name) for pattern in patterns)
        }
        evaluated |= _get_keys_or_indices(schema.get("properties", {}))
        subschemas += [
            schema.get("dependentSchemas", {}).get(name, True) for name in value
        ]
    return (
        _get_keys_or_indices(value)
        if evaluates_all
        else evaluated.union(
            *(_get_evaluated_keys(sub, value, root) for sub in subschemas)
        )
    )


def _search_pattern(pattern, text):
    return re.search(re.sub(r"(?<!\\)\$", r"\\Z", pattern), text, re.ASCII)


def _holds(keyword, rule, schema, value, is_valid):
    match keyword, kind(value):
        case "type", json_type:
            allowed_types = [rule] if isinstance(rule, str) else rule
            return (
                json_type in allowed_types
                or json_type == "number"
                and value.is_integer()
                and "integer" in allowed_types
            )
        case "enum", _:
            return any(same(value, option) for option in rule)
        case "const", _:
            return same(value, rule)
        case "anyOf", _:
            return any(map(is_valid, rule))
        case "oneOf", _:
            return sum(map(is_valid, rule)) == 1
        case "not", _:
            return not is_valid(rule)
        case "pattern", "string":
            return _search_pattern(rule, value)
        case (
            ("minLength", "string")
            | ("minItems", "array")
            | ("minProperties", "object")
        ):
            return len(value) >= rule
        case (
            ("maxLength", "string")
            | ("maxItems", "array")
            | ("maxProperties", "object")
        ):
            return len(value) <= rule
        case "minimum", "number":
            return value >= rule
        case "maximum", "number":
            return value <= rule
        case "exclusiveMinimum", "number":
            return value > rule
        case "exclusiveMaximum", "number":
            return value < rule
        case "multipleOf", "number":
            return Fraction(repr(value)) % Fraction(repr(rule)) == 0
        case "uniqueItems", "array":
            equal_pairs = sum(same(left, right) for left in value for right in value)
            return not rule or equal_pairs == len(value)
        case "contains" | "minContains" | "maxContains", "array" if (
            "contains" in schema
        ):
            match_count = sum(is_valid(schema["contains"], item) for item in value)
            if keyword == "contains":
                return match_count or "minContains" in schema
            return (
                match_count >= rule if keyword == "minContains" else match_count <= rule
            )
    return True


def bad_formats(schema, value, path=""):
    if not isinstance(schema, dict):
        return
    format_name = schema.get("format")
    if isinstance(value, str) and format_name in ("date", "date-time"):
        if not (
            is_date(value)
            if format_name == "date"
            else parse_epoch_seconds(value) is not None
        ):
            yield path, format_name, value
    for subschema in schema.get("allOf", []):
        yield from bad_formats(subschema, value, path)
    if isinstance(value, list):
        for i, item in enumerate(value):
            yield from bad_formats(
                schema.get("items"), item, append_json_pointer(path, i)
            )
    if isinstance(value, dict):
        for name, item in value.items():
            yield from bad_formats(
                get_nested(schema, "properties", name),
                item,
                append_json_pointer(path, name),
            )


def find_payload_violations(schema, text):
    return (
        {("", "overflow")}
        if has_numeric_overflow(text)
        else find_schema_violations(schema, decode_floats(text))
    )


def verdict(registry, event_type, text):
    if decode(text) is INVALID_JSON:
        return "malformed"
    if event_type not in registry:
        return "unknown_type"
    return "invalid" if find_payload_violations(registry[event_type], text) else "valid"
