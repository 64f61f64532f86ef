"""Parsing of monetary amounts in JSON payloads."""

from __future__ import annotations

from sluiceway.functions import jsons
from sluiceway.functions.sql import double

# Amounts of this magnitude or greater are treated as corrupt.
AMOUNT_LIMIT = 1e12


def amount(value: str) -> str:
    """Return a valid amount as a double, else NULL."""
    return f"if({_is_valid_amount(value)}, {jsons.cast(value, 'double')}, NULL)"


def to_cents(value: str, raw_text: str) -> str:
    """Convert a valid amount to whole cents, rounding half away from zero.

    Rounding uses the original digits, so 1.005 gives 101 although the nearest double is smaller.
    Spark stores numbers with an exponent or very many digits as doubles; ``raw_text``, the
    number's original text, is evaluated only in those cases.
    """
    needs_raw_text = (
        f"schema_of_variant({value}) = 'DOUBLE' AND abs({jsons.number(value)}) > 0.001D"
    )
    exact_amount = f"try_cast({raw_text} AS decimal(16, 2))"
    decimal_amount = (
        f"if({needs_raw_text}, {exact_amount}, {jsons.cast(value, 'decimal(16, 2)')})"
    )
    return f"if({_is_valid_amount(value)}, bigint({decimal_amount} * 100), NULL)"


def _is_valid_amount(value: str) -> str:
    return f"abs({jsons.number(value)}) < {double(AMOUNT_LIMIT)}"
