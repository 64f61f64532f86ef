"""SQL helpers for the message envelope: routing attributes and the body."""

from __future__ import annotations

from sluiceway.functions import jsons
from sluiceway.functions.sql import literal, variable


def attribute(name: str, attributes: str = "attributes") -> str:
    """Return the string value of attribute ``name``, or an empty string if it is missing."""
    return f"coalesce({attributes}[{literal(name)}].string_value, '')"


def composite_id(client_id: str = "client_id", event_id: str = "event_id") -> str:
    """Build an event's composite ID in the data lake. Distinct keys can produce the same ID."""
    return f"concat({client_id}, '#', {event_id})"


def payload(body: str = "body") -> str:
    """Return the payload to store: the body with surrounding JSON whitespace trimmed."""
    return jsons.trim_whitespace(body)


def attribute_text(attributes: str = "attributes") -> str:
    """Format attributes as one human-readable line, ``name=type:value;...``, sorted by name."""
    name = variable()
    entry = f"{attributes}[{name}]"
    formatted = (
        f"concat({name}, '=', coalesce({entry}.data_type, ''), ':', "
        f"coalesce({entry}.string_value, hex({entry}.binary_value), ''))"
    )
    return f"concat_ws(';', transform(sort_array(map_keys({attributes})), {name} -> {formatted}))"
