"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations

import itertools
import math
import re
from collections.abc import Callable, Iterable

# Quotes, backslashes, control characters, and "${", which triggers Spark's variable substitution.
_NEEDS_ESCAPE = re.compile(r"['\\\x00-\x1f\ud800-\udfff]|(?<=\$)\{")
_variable_counter = itertools.count()


def literal(text: str) -> str:
    """Quote and escape arbitrary ``text`` as a SQL string literal."""
    return "'" + _NEEDS_ESCAPE.sub(lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def double(number: float) -> str:
    """Format ``number`` as a 64-bit float literal."""
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def digest(text: str) -> str:
    """Return a 32-byte SHA-256 digest, so that ``text`` can be compared without shuffling it."""
    return f"unhex(sha2({text}, 256))"


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether ``value`` is one of the given strings; false if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def text_array(values: Iterable[str]) -> str:
    """Build an array of string literals, which may be empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<string>)"


def switch(value: str, branches: dict[str, str], default: str) -> str:
    """Build a CASE expression on the string ``value``. Only the matching branch is evaluated."""
    if not branches:
        return default
    cases = (
        f"WHEN {value} = {literal(key)} THEN {result}"
        for key, result in branches.items()
    )
    return f"CASE {' '.join(cases)} ELSE {default} END"


def variable() -> str:
    """Generate a lambda variable name that does not shadow a column or an enclosing variable."""
    return f"_v{next(_variable_counter)}"


def let(value: str, body: Callable[[str], str]) -> str:
    """Evaluate ``value`` once and bind it to a variable for reuse in ``body``."""
    name = variable()
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def traverse_breadth_first(
    roots: str, get_children: Callable[[str], str], node_type: str, max_depth: str
) -> str:
    """Return all nodes of a forest within one row, in breadth-first order.

    ``roots`` is an array of ``node_type`` and ``get_children`` returns such an array for a node.
    ``max_depth`` is any upper bound on the number of levels below the roots.
    """
    levels = variable()
    step = variable()
    node = variable()
    frontier = f"element_at({levels}, -1)"
    next_level = f"flatten(transform({frontier}, {node} -> {get_children(node)}))"
    return (
        f"aggregate(sequence(1, greatest({max_depth}, 1)), "
        f"CAST(array({roots}) AS array<array<{node_type}>>), "
        f"({levels}, {step}) -> "
        f"if(size({frontier}) = 0, {levels}, concat({levels}, array({next_level}))), "
        f"{levels} -> flatten({levels}))"
    )
