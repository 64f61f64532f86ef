"""Parse and validate JSON Schema (draft 2020-12) definitions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any
from urllib.parse import unquote

from sluiceway.contracts.patterns import is_valid as is_pattern

Schema = dict[str, Any] | bool

# Keywords that every consumer of a contract is expected to support.
CORE_KEYWORDS = frozenset(
    "type properties required additionalProperties items enum const pattern minLength maxLength "
    "minimum maximum exclusiveMinimum exclusiveMaximum minItems maxItems allOf anyOf not "
    "format default title description".split()
)

TYPE_NAMES = frozenset("array boolean integer null number object string".split())

# Keywords whose value is a schema, a list of schemas, or an object of schemas.
_SUBSCHEMA_KEYWORDS = (
    "additionalProperties propertyNames items contains not if then else "
    "unevaluatedItems unevaluatedProperties contentSchema"
).split()
_SUBSCHEMA_LIST_KEYWORDS = "allOf anyOf oneOf prefixItems".split()
_SUBSCHEMA_MAP_KEYWORDS = (
    "properties patternProperties dependentSchemas $defs definitions".split()
)


class ContractError(ValueError):
    """Raised when a contract is not a valid schema or requires an unsupported check."""


def _is_non_negative_integer(value: Any) -> bool:
    return isinstance(value, float) and value >= 0 and value.is_integer()


def _is_name_list(value: Any) -> bool:
    return (
        isinstance(value, list)
        and all(isinstance(name, str) for name in value)
        and len(set(value)) == len(value)
    )


def _is_type(value: Any) -> bool:
    names = [value] if isinstance(value, str) else value
    return _is_name_list(names) and bool(names) and TYPE_NAMES.issuperset(names)


def _is_anchor(value: Any) -> bool:
    return isinstance(value, str) and bool(
        re.fullmatch(r"[A-Za-z_][-A-Za-z0-9._]*", value)
    )


_KEYWORD_VALIDATORS = (
    (["type"], _is_type),
    (["pattern"], is_pattern),
    (["required"], _is_name_list),
    (["multipleOf"], lambda value: isinstance(value, float) and value > 0),
    (["enum", "examples"], lambda value: isinstance(value, list)),
    (
        "minimum maximum exclusiveMinimum exclusiveMaximum".split(),
        lambda value: isinstance(value, float),
    ),
    (
        "minLength maxLength minItems maxItems minContains maxContains "
        "minProperties maxProperties".split(),
        _is_non_negative_integer,
    ),
    (
        "format title description contentEncoding contentMediaType "
        "$schema $id $ref $dynamicRef $recursiveRef $comment".split(),
        lambda value: isinstance(value, str),
    ),
    (["$id"], lambda value: "#" not in value[:-1]),
    (["$anchor", "$dynamicAnchor", "$recursiveAnchor"], _is_anchor),
    (
        "uniqueItems deprecated readOnly writeOnly".split(),
        lambda value: isinstance(value, bool),
    ),
    (_SUBSCHEMA_LIST_KEYWORDS, lambda value: isinstance(value, list) and bool(value)),
    (
        [*_SUBSCHEMA_MAP_KEYWORDS, "dependentRequired", "dependencies", "$vocabulary"],
        lambda value: isinstance(value, dict),
    ),
    (
        ["$vocabulary"],
        lambda value: all(isinstance(flag, bool) for flag in value.values()),
    ),
    (["patternProperties"], lambda value: all(map(is_pattern, value))),
    (["dependentRequired"], lambda value: all(map(_is_name_list, value.values()))),
)


def parse_schema(schema_json: str) -> Schema:
    """Decode and validate a schema."""
    return validate_schema(decode(schema_json))


def decode(schema_json: str) -> Any:
    """Decode schema JSON, parsing all numbers as floats for consistency with payloads."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    try:
        return json.loads(schema_json, parse_int=float, parse_constant=reject_constant)
    except (TypeError, ValueError, RecursionError) as error:
        raise ContractError(f"the schema is not JSON: {error}") from error


def validate_schema(schema: Any) -> Schema:
    """Return the schema, raising ``ContractError`` on an invalid subschema or local reference."""
    keywords_used(schema)
    return schema


def iter_subschemas(root: Any) -> Iterator[dict[str, Any]]:
    """Yield each schema object in or referenced by ``root`` once; raise if any is malformed."""
    pending, seen = [root], set()
    while pending:
        for subschema in _iter_nested_schemas(pending.pop()):
            if id(subschema) not in seen:
                seen.add(id(subschema))
                if is_local_ref(subschema.get("$ref", "")):
                    pending.append(resolve_ref(root, subschema["$ref"]))
                yield subschema


def _iter_nested_schemas(schema: Any) -> Iterator[dict[str, Any]]:
    pending = [schema]
    while pending:
        subschema = pending.pop()
        if isinstance(subschema, bool):
            continue
        if not isinstance(subschema, dict):
            raise ContractError(
                f"a schema must be an object or a boolean, not {subschema!r}"
            )
        for keyword, value in subschema.items():
            if not all(
                check(value)
                for keywords, check in _KEYWORD_VALIDATORS
                if keyword in keywords
            ):
                raise ContractError(f"{value!r} is not a valid value for {keyword}")
            if keyword in _SUBSCHEMA_KEYWORDS:
                pending.append(value)
            elif keyword in _SUBSCHEMA_LIST_KEYWORDS:
                pending.extend(value)
            elif keyword in _SUBSCHEMA_MAP_KEYWORDS:
                pending.extend(value.values())
            elif keyword == "dependencies":
                pending.extend(dep for dep in value.values() if not _is_name_list(dep))
        yield subschema


def keywords_used(schema: Schema) -> set[str]:
    """Return the keywords used at any depth of a schema, excluding property names."""
    return {keyword for subschema in iter_subschemas(schema) for keyword in subschema}


def is_local_ref(target: str) -> bool:
    return target.startswith("#")


def resolve_ref(root: Schema, target: str) -> Schema:
    """Resolve a local ``$ref``, such as ``#/$defs/id`` or ``#anchor``, against ``root``."""
    if target[1:2] not in ("", "/"):
        matches = [
            node
            for node in _iter_nested_schemas(root)
            if node.get("$anchor") == target[1:]
        ]
        if len(matches) != 1:
            raise ContractError(f"$ref {target} points at {len(matches)} anchors")
        return matches[0]
    resolved: Any = root
    try:
        for segment in unquote(target).split("/")[1:]:
            name = segment.replace("~1", "/").replace("~0", "~")
            resolved = resolved[int(name) if isinstance(resolved, list) else name]
    except (LookupError, TypeError, ValueError) as error:
        raise ContractError(f"$ref {target} points at nothing") from error
    return resolved


def review(schema_json: str) -> tuple[bool, str | None]:
    """Return whether a schema is valid and, if so, its non-core keywords, comma-separated."""
    try:
        return True, ",".join(
            sorted(keywords_used(parse_schema(schema_json)) - CORE_KEYWORDS)
        )
    except ContractError:
        return False, None
