"""Compile a JSON Schema into a Spark SQL expression over a variant, avoiding per-row Python.

The same schema traversal supports three outputs: whether a value is valid (a short-circuiting
boolean), its rule violations, and its date format errors (both arrays of findings). A combiner
(the visitor's ``report``) determines how the individual rules are combined.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from decimal import Decimal
from functools import partial
from itertools import chain
from typing import Any

from sluiceway.contracts import keywords
from sluiceway.contracts.keywords import ContractError, Schema
from sluiceway.contracts.matching import matches
from sluiceway.functions import jsons, times
from sluiceway.functions.sql import double, is_in, let, literal, text_array, variable

NO_FINDINGS = (
    "CAST(array() AS array<struct<path: string, keyword: string, found: string>>)"
)

# Standard keywords that are not validated. Non-standard keywords are treated as annotations.
UNCHECKED_KEYWORDS = frozenset(
    "$dynamicRef $dynamicAnchor $recursiveRef $recursiveAnchor $vocabulary dependencies".split()
)

_TYPE_CHECKS: dict[str, Callable[[str], str]] = {
    "array": lambda value: f"{jsons.elements(value)} IS NOT NULL",
    "boolean": jsons.is_boolean,
    "integer": jsons.is_whole,
    "null": lambda value: f"is_variant_null({value})",
    "number": jsons.is_number,
    "object": jsons.is_object,
    "string": jsons.is_string,
}
_FORMAT_CHECKS = {"date": times.is_date, "date-time": times.is_date_time}
_NUMBER_BOUNDS = {
    "minimum": ">=",
    "maximum": "<=",
    "exclusiveMinimum": ">",
    "exclusiveMaximum": "<",
}


def conforms(schema: Schema, value: str, assert_formats: bool = False) -> str:
    """Build a predicate that tests whether the variant ``value`` satisfies ``schema``."""
    return _SchemaVisitor(schema, _BooleanCombiner(assert_formats)).check_document(
        value
    )


def violations(schema: Schema, value: str, assert_formats: bool = False) -> str:
    """Build an array with one finding (JSON Pointer and keyword) per rule ``value`` violates."""
    return _SchemaVisitor(schema, _ViolationCombiner(assert_formats)).check_document(
        value
    )


def bad_formats(schema: Schema, value: str) -> str:
    """Build an array with one finding per malformed string; ``keyword`` holds the format name."""
    return _SchemaVisitor(schema, _FormatErrorCombiner()).check_document(value)


def finding(path: str, keyword: str, found: str = "string(NULL)") -> str:
    """Build an array expression containing a single finding."""
    return f"array(named_struct('path', {path}, 'keyword', {literal(keyword)}, 'found', {found}))"


@dataclass(frozen=True)
class _InstanceLocation:
    """A value within the document and its JSON Pointer, both as SQL expressions.

    ``entered`` tracks the ``$ref`` targets already entered for this value, for cycle detection.
    The value may be a property name, or a deeply nested subtree that is still unparsed JSON text.
    """

    value: str
    path: str = "''"
    entered: tuple[int, ...] = ()
    is_name: bool = False
    may_be_folded: bool = False

    def member(self, name: str, value: str) -> _InstanceLocation:
        return _InstanceLocation(
            value, jsons.pointer(self.path, name), may_be_folded=True
        )

    def element(self, index: str, value: str) -> _InstanceLocation:
        return _InstanceLocation(
            value, f"concat({self.path}, '/', string({index}))", may_be_folded=True
        )


@dataclass(frozen=True)
class _BooleanCombiner:
    """Combines rules into a single boolean expression."""

    assert_formats: bool = False
    passed = "true"

    def rule(self, keyword: str, location: _InstanceLocation, predicate: str) -> str:
        return predicate

    def format_rule(
        self, name: str, location: _InstanceLocation, predicate: str
    ) -> str:
        return (
            self.rule("format", location, predicate)
            if self.assert_formats
            else self.passed
        )

    def together(self, exprs: list[str]) -> str:
        return " AND ".join(exprs)

    def for_each(self, array: str, element: str, index: str, expr: str) -> str:
        if index in expr:
            return f"NOT array_contains(transform({array}, ({element}, {index}) -> {expr}), false)"
        return f"forall({array}, {element} -> {expr})"


class _ViolationCombiner(_BooleanCombiner):
    """Combines rules into an array of violations."""

    passed = NO_FINDINGS

    def rule(self, keyword: str, location: _InstanceLocation, predicate: str) -> str:
        return f"if({predicate}, {NO_FINDINGS}, {finding(location.path, keyword)})"

    def together(self, exprs: list[str]) -> str:
        return f"concat({', '.join(exprs)})"

    def for_each(self, array: str, element: str, index: str, expr: str) -> str:
        return f"flatten(transform({array}, ({element}, {index}) -> {expr}))"


class _FormatErrorCombiner(_ViolationCombiner):
    """Collects only ``format`` violations, along with the invalid strings."""

    def rule(self, keyword: str, location: _InstanceLocation, predicate: str) -> str:
        return NO_FINDINGS

    def format_rule(
        self, name: str, location: _InstanceLocation, predicate: str
    ) -> str:
        text = jsons.cast(location.value, "string")
        return f"if({predicate}, {NO_FINDINGS}, {finding(location.path, name, text)})"


@dataclass(frozen=True)
class _SchemaVisitor:
    """Traverses a schema to generate SQL. ``followed`` is the current stack of ``$ref`` targets.

    SQL expressions cannot recurse, so ``recursive`` targets are evaluated up front against every
    value in the document, bottom-up. A recursive reference then looks up its location in the
    precomputed ``failures``.
    """

    root: Schema
    report: _BooleanCombiner
    followed: tuple[int, ...] = ()
    recursive: list[Schema] = field(default_factory=list)
    failures: str = field(default_factory=variable)
    is_at_any_depth: bool = False

    def check_document(self, value: str) -> str:
        result = self.check(self.root, _InstanceLocation(value))
        if not self.recursive:
            return result
        node, failure_keys = variable(), []
        # Compiling a target can append more targets to the list during iteration.
        for i, target in enumerate(self.recursive):
            visitor = replace(self, followed=(id(target),), is_at_any_depth=True)
            predicate = visitor._holds(
                target,
                _InstanceLocation(f"{node}.value", f"{node}.path", (id(target),)),
            )
            failure_keys.append(f"if({predicate}, NULL, concat('{i}', {node}.path))")
        bottom_up_nodes = f"reverse({jsons.flatten_nodes(value, f'to_json({value})', positions=True)})"
        failures_expr = (
            f"aggregate({bottom_up_nodes}, {text_array([])}, ({self.failures}, {node}) -> "
            f"concat(array_compact(array({', '.join(failure_keys)})), {self.failures}))"
        )
        return f"transform(array({failures_expr}), {self.failures} -> {result})[0]"

    def check(self, schema: Schema, location: _InstanceLocation) -> str:
        if isinstance(schema, bool):
            return (
                self.report.passed
                if schema
                else self.report.rule("false", location, "false")
            )
        if self.is_at_any_depth and location.may_be_folded and schema.keys() - {"$ref"}:
            as_parsed = partial(replace, location, may_be_folded=False)
            return let(
                jsons.parse_deferred(location.value),
                lambda v: self.check(schema, as_parsed(value=v)),
            )
        value = location.value
        declared_type = schema.get("type")
        passed = self.report.passed

        def on_type_mismatch(json_type: str) -> str:
            """Return the result for a value not of ``json_type``, avoiding a second type check."""
            return (
                self.report.rule("type", location, "false")
                if declared_type == json_type
                else passed
            )

        def check_container(
            container: str, build_rules: Callable, json_type: str
        ) -> str:
            """Apply rules to the value's elements or properties, extracting them only once."""
            if location.is_name:
                return on_type_mismatch(json_type)
            var = variable()
            body = self._when(
                f"{var} IS NOT NULL",
                build_rules(schema, location, var),
                on_type_mismatch(json_type),
            )
            return self._each(f"array({container})", var, variable(), body)

        string_rules = self._string_rules(schema, location)
        number_rules = self._number_rules(schema, location)
        aliases = _property_aliases(schema)
        fields = jsons.fields(value, list(aliases), list(aliases.values()))
        return self._all(
            [
                self._when(
                    jsons.is_string(value), string_rules, on_type_mismatch("string")
                ),
                self._when(
                    jsons.is_number(value), number_rules, on_type_mismatch("number")
                ),
                check_container(jsons.elements(value), self._array_rules, "array"),
                check_container(fields, self._object_rules, "object"),
                *self._value_rules(schema, location),
                *self._combined_rules(schema, location),
            ]
        )

    def _value_rules(self, schema: dict, location: _InstanceLocation) -> Iterator[str]:
        if schema.get("type") not in (None, "string", "number", "array", "object"):
            type_names = (
                [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
            )
            predicates = (_TYPE_CHECKS[name](location.value) for name in type_names)
            yield self.report.rule("type", location, _any_of(predicates))
        if "enum" in schema:
            yield self.report.rule(
                "enum", location, _equals_any(location.value, schema["enum"])
            )
        if "const" in schema:
            yield self.report.rule(
                "const", location, _equals_any(location.value, [schema["const"]])
            )

    def _string_rules(self, schema: dict, location: _InstanceLocation) -> Iterator[str]:
        text = jsons.cast(location.value, "string")
        yield from self._size_rules(schema, location, "Length", f"char_length({text})")
        if "pattern" in schema:
            yield self.report.rule(
                "pattern", location, matches(text, schema["pattern"])
            )
        if (name := schema.get("format")) in _FORMAT_CHECKS:
            yield self.report.format_rule(name, location, _FORMAT_CHECKS[name](text))

    def _number_rules(self, schema: dict, location: _InstanceLocation) -> Iterator[str]:
        number = jsons.cast(location.value, "double")
        for keyword, comparison in _NUMBER_BOUNDS.items():
            if keyword in schema:
                predicate = f"{number} {comparison} {double(schema[keyword])}"
                yield self.report.rule(keyword, location, predicate)
        if "multipleOf" in schema:
            yield self.report.rule(
                "multipleOf", location, _is_multiple(number, schema["multipleOf"])
            )

    def _array_rules(
        self, schema: dict, location: _InstanceLocation, elements: str
    ) -> Iterator[str]:
        size = f"size({elements})"
        element, index = variable(), variable()
        yield from self._size_rules(schema, location, "Items", size)

        prefix_items = schema.get("prefixItems", [])
        for position, subschema in enumerate(prefix_items):
            child = location.element(str(position), f"get({elements}, {position})")
            yield self._when(f"{size} > {position}", [self.check(subschema, child)])
        if "items" in schema:
            remaining = (
                f"slice({elements}, {len(prefix_items) + 1}, {size})"
                if prefix_items
                else elements
            )
            child = location.element(f"{index} + {len(prefix_items)}", element)
            yield self._each(
                remaining, element, index, self.check(schema["items"], child)
            )

        if schema.get("uniqueItems"):
            canonical = (
                f"transform({elements}, {element} -> {jsons.canonicalize(element)})"
            )
            yield self.report.rule(
                "uniqueItems", location, f"size(array_distinct({canonical})) = {size}"
            )
        item_location = location.element(index, element)
        if "contains" in schema:
            predicate = self._holds(schema["contains"], item_location)
            count = f"size(filter({elements}, ({element}, {index}) -> {predicate}))"
            yield from self._size_rules(schema, location, "Contains", count)
            if "minContains" not in schema:
                yield self.report.rule("contains", location, f"{count} > 0")

        def check_evaluated(visitor: _SchemaVisitor, subschema: dict) -> Iterator[str]:
            evaluates_all = "items" in subschema or "unevaluatedItems" in subschema
            yield (
                "true"
                if evaluates_all
                else f"{index} < {len(subschema.get('prefixItems', []))}"
            )
            yield visitor._holds(subschema.get("contains", False), item_location)

        if "unevaluatedItems" in schema:
            rule = self._unevaluated_rule(
                "unevaluatedItems", schema, location, item_location, check_evaluated
            )
            yield self._each(elements, element, index, rule)

    def _object_rules(
        self, schema: dict, location: _InstanceLocation, fields: str
    ) -> Iterator[str]:
        aliases = _property_aliases(schema)
        members = jsons.members(location.value)

        def locate(name: str) -> _InstanceLocation:
            return location.member(literal(name), f"{fields}.{aliases[name]}")

        def has_property(name: str) -> str:
            return f"{locate(name).value} IS NOT NULL"

        yield from self._size_rules(schema, location, "Properties", f"size({members})")
        for name in aliases:
            if_present = self.check(
                schema.get("properties", {}).get(name, True), locate(name)
            )
            is_required = name in schema.get("required", [])
            if_missing = (
                self.report.rule("required", locate(name), "false")
                if is_required
                else None
            )
            yield self._when(has_property(name), [if_present], if_missing)
        for name, dependencies in schema.get("dependentRequired", {}).items():
            rules = (
                self.report.rule("dependentRequired", locate(dep), has_property(dep))
                for dep in dependencies
            )
            yield self._when(has_property(name), rules)
        for name, subschema in schema.get("dependentSchemas", {}).items():
            yield self._when(has_property(name), [self.check(subschema, location)])

        entry = variable()
        entry_expr = self._all(self._entry_rules(schema, location, entry))
        yield self._each(f"map_entries({members})", entry, variable(), entry_expr)

    def _entry_rules(
        self, schema: dict, location: _InstanceLocation, entry: str
    ) -> Iterator[str]:
        """Yield the rules evaluated for every property of an object, regardless of its name."""
        name = f"{entry}.key"
        child = location.member(name, f"{entry}.value")

        def check_declared(subschema: dict) -> list[str]:
            pattern_checks = (
                matches(name, pattern)
                for pattern in subschema.get("patternProperties", {})
            )
            return [is_in(name, subschema.get("properties", {})), *pattern_checks]

        def check_evaluated(visitor: _SchemaVisitor, subschema: dict) -> list[str]:
            evaluates_all = (
                "additionalProperties" in subschema
                or "unevaluatedProperties" in subschema
            )
            return ["true"] if evaluates_all else check_declared(subschema)

        for pattern, subschema in schema.get("patternProperties", {}).items():
            yield self._when(matches(name, pattern), [self.check(subschema, child)])
        if "additionalProperties" in schema:
            allowed = [
                *check_declared(schema),
                self._holds(schema["additionalProperties"], child),
            ]
            yield self.report.rule("additionalProperties", child, _any_of(allowed))
        if "unevaluatedProperties" in schema:
            yield self._unevaluated_rule(
                "unevaluatedProperties", schema, location, child, check_evaluated
            )
        if "propertyNames" in schema:
            name_location = _InstanceLocation(f"CAST({name} AS variant)", is_name=True)
            predicate = self._holds(schema["propertyNames"], name_location)
            yield self.report.rule("propertyNames", child, predicate)

    def _combined_rules(
        self, schema: dict, location: _InstanceLocation
    ) -> Iterator[str]:
        for subschema in schema.get("allOf", []):
            yield self.check(subschema, location)
        if "anyOf" in schema:
            predicates = (
                self._holds(subschema, location) for subschema in schema["anyOf"]
            )
            yield self.report.rule("anyOf", location, _any_of(predicates))
        if "oneOf" in schema:
            count = " + ".join(
                f"int({self._holds(subschema, location)})"
                for subschema in schema["oneOf"]
            )
            yield self.report.rule("oneOf", location, f"{count} = 1")
        if "not" in schema:
            forbidden = _any_of([self._holds(schema["not"], location)])
            yield self.report.rule("not", location, f"NOT {forbidden}")
        if "if" in schema:
            then = self.check(schema.get("then", True), location)
            otherwise = self.check(schema.get("else", True), location)
            yield f"if({self._holds(schema['if'], location)}, {then}, {otherwise})"
        if "$ref" in schema:
            yield self._follow(schema["$ref"], location)

    def _follow(self, reference: str, location: _InstanceLocation) -> str:
        target, location = self._enter(reference, location)
        if id(target) not in self.followed or location.is_name:
            return replace(self, followed=(*self.followed, id(target))).check(
                target, location
            )
        if id(target) not in map(id, self.recursive):
            self.recursive.append(target)
        key = f"concat('{list(map(id, self.recursive)).index(id(target))}', {location.path})"
        return self.report.rule(
            "$ref", location, f"NOT array_contains({self.failures}, {key})"
        )

    def _enter(
        self, reference: str, location: _InstanceLocation
    ) -> tuple[Schema, _InstanceLocation]:
        if not keywords.is_local_ref(reference):
            raise ContractError(
                f"$ref {reference} does not point into the contract itself"
            )
        target = keywords.resolve_ref(self.root, reference)
        if id(target) in location.entered:
            raise ContractError(
                f"$ref {reference} leads back to itself on the same value"
            )
        return target, replace(location, entered=(*location.entered, id(target)))

    def _unevaluated_rule(
        self,
        keyword: str,
        schema: dict,
        location: _InstanceLocation,
        child: _InstanceLocation,
        check_evaluated: Callable,
    ) -> str:
        """Require the property or item ``child`` to satisfy ``keyword`` unless already evaluated."""
        siblings = {name: value for name, value in schema.items() if name != keyword}
        allowed = [
            self._is_covered(siblings, location, check_evaluated),
            self._holds(schema[keyword], child),
        ]
        return self.report.rule(keyword, child, _any_of(allowed))

    def _is_covered(
        self, schema: Schema, location: _InstanceLocation, check_evaluated: Callable
    ) -> str:
        """Build a predicate for whether ``schema`` or a matching subschema evaluates the child."""
        if isinstance(schema, bool):
            return "false"
        alternatives = [*schema.get("anyOf", []), *schema.get("oneOf", [])]
        branches = [("true", subschema) for subschema in schema.get("allOf", [])]
        branches += [
            (self._holds(subschema, location), subschema) for subschema in alternatives
        ]
        if "if" in schema:
            condition = _any_of([self._holds(schema["if"], location)])
            branches += [
                (condition, schema["if"]),
                (condition, schema.get("then", True)),
            ]
            branches.append((f"NOT {condition}", schema.get("else", True)))
        for name, subschema in schema.get("dependentSchemas", {}).items():
            branches.append(
                (
                    f"map_contains_key({jsons.members(location.value)}, {literal(name)})",
                    subschema,
                )
            )
        predicates = [
            f"{self._is_covered(subschema, location, check_evaluated)} AND {guard}"
            for guard, subschema in branches
        ]
        if "$ref" in schema:
            target, ref_location = self._enter(schema["$ref"], location)
            visitor = replace(self, followed=(*self.followed, id(target)))
            predicates.append(
                visitor._is_covered(target, ref_location, check_evaluated)
            )
        return _any_of([*check_evaluated(self, schema), *predicates])

    def _size_rules(
        self, schema: dict, location: _InstanceLocation, suffix: str, size: str
    ) -> Iterator[str]:
        for keyword, comparison in ((f"min{suffix}", ">="), (f"max{suffix}", "<=")):
            if keyword in schema:
                predicate = f"{size} {comparison} {double(schema[keyword])}"
                yield self.report.rule(keyword, location, predicate)

    def _holds(self, schema: Schema, location: _InstanceLocation) -> str:
        """Compile a subschema to a boolean predicate, regardless of the current combiner."""
        boolean_visitor = replace(
            self, report=_BooleanCombiner(self.report.assert_formats)
        )
        return boolean_visitor.check(schema, location)

    def _all(self, exprs: Iterable[str]) -> str:
        nontrivial = [expr for expr in exprs if expr != self.report.passed]
        if len(nontrivial) > 1:
            return self.report.together(nontrivial)
        return nontrivial[0] if nontrivial else self.report.passed

    def _when(
        self, condition: str, exprs: Iterable[str], otherwise: str | None = None
    ) -> str:
        then = self._all(exprs)
        otherwise = otherwise or self.report.passed
        if then == otherwise:
            return then
        if (then, otherwise) == ("true", "false"):
            return condition
        return f"if({condition}, {then}, {otherwise})"

    def _each(self, array: str, element: str, index: str, expr: str) -> str:
        if expr == self.report.passed:
            return expr
        return self.report.for_each(array, element, index, expr)


def _property_aliases(schema: dict) -> dict[str, str]:
    """Map each property the schema references by name to its struct field alias."""
    dependent_required = schema.get("dependentRequired", {})
    names = chain(
        schema.get("required", []),
        schema.get("properties", {}),
        schema.get("dependentSchemas", {}),
        dependent_required,
        *dependent_required.values(),
    )
    return {name: f"m{i}" for i, name in enumerate(dict.fromkeys(names))}


def _any_of(predicates: Iterable[str]) -> str:
    """OR predicates inside ``if``, as Spark takes seconds to parse long parenthesized expressions."""
    return f"if({' OR '.join(predicates) or 'false'}, true, false)"


def _equals_any(value: str, options: list[Any]) -> str:
    """Build a predicate for whether ``value`` equals any of ``options`` in JSON type and content."""
    predicates = []
    if strings := [option for option in options if isinstance(option, str)]:
        predicates.append(
            f"{jsons.is_string(value)} AND {is_in(jsons.cast(value, 'string'), strings)}"
        )
    if numbers := ", ".join(
        double(option) for option in options if isinstance(option, float)
    ):
        predicates.append(
            f"{jsons.is_number(value)} AND {jsons.cast(value, 'double')} IN ({numbers})"
        )
    for option in options:
        if option is None:
            predicates.append(f"is_variant_null({value})")
        elif isinstance(option, bool):
            predicates.append(f"{jsons.boolean(value)} <=> {json.dumps(option)}")
        elif option in ([], {}):
            content = jsons.elements(value) if option == [] else jsons.members(value)
            predicates.append(f"size({content}) <=> 0")
        elif isinstance(option, (list, dict)):
            expected = jsons.canonicalize(
                f"try_parse_json({literal(json.dumps(option))})"
            )
            predicates.append(f"{jsons.canonicalize(value)} = {expected}")
    return _any_of(predicates)


def _is_multiple(number: str, divisor: float) -> str:
    """Check divisibility using decimals when both numbers fit, so 0.07 is a multiple of 0.01."""
    double_check = f"{number} % {double(divisor)} = 0D"
    decimal_divisor = Decimal(repr(divisor))
    if divisor >= 1e20 or decimal_divisor.as_tuple().exponent < -18:
        return double_check

    def check_decimal(value: str) -> str:
        return f"if(double({value}) = {number}, {value} % {decimal_divisor:f}BD = 0, {double_check})"

    return let(f"try_cast({number} AS decimal(38, 18))", check_decimal)
