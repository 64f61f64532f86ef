"""Flatten change feed item images, in which every value is tagged with its type.

``{"S": "x"}``, ``{"N": "1.50"}`` and ``{"B": "AA=="}`` are string-encoded scalars; the other
scalar types are ``BOOL`` and ``NULL``. ``M`` and ``L`` contain nested tagged values; ``SS``,
``NS`` and ``BS`` are sets of untagged strings.
"""

from __future__ import annotations

from collections.abc import Callable

from sluiceway.functions import jsons
from sluiceway.functions.sql import traverse_breadth_first, let, variable


def flatten_image(image: str, json_text: str) -> str:
    """Flatten an image into ``(path, type_tag, text_value)`` structs, one per scalar at any depth.

    ``json_text`` is the raw JSON containing the image. Values of unrecognized shape are skipped.
    """
    node = variable()
    attributes = jsons.member_nodes(image, "''")
    all_nodes = traverse_breadth_first(
        attributes, _children, jsons.NODE_TYPE, jsons.depth_bound(json_text)
    )
    return f"array_compact(transform({all_nodes}, {node} -> {_unwrap_type_tag(node, _leaf)}))"


def _unwrap_type_tag(node: str, build_expr: Callable[[str, str, str], str]) -> str:
    """Return ``build_expr(path, tag, content)`` if the node is a single-key object, else NULL."""

    def unwrap_entry(entries: str) -> str:
        result = build_expr(
            f"{node}.path", f"get({entries}, 0).key", f"get({entries}, 0).value"
        )
        return f"if(size({entries}) = 1, {result}, NULL)"

    return let(f"map_entries({jsons.members(f'{node}.value')})", unwrap_entry)


def _children(node: str) -> str:
    def parse_and_expand(path: str, tag: str, content: str) -> str:
        return let(
            jsons.parse_deferred(content),
            lambda parsed: _expand_container(path, tag, parsed),
        )

    empty_array = f"CAST(array() AS array<{jsons.NODE_TYPE}>)"
    return jsons.parse_deferred_nodes(
        f"coalesce({_unwrap_type_tag(node, parse_and_expand)}, {empty_array})"
    )


def _expand_container(path: str, tag: str, content: str) -> str:
    items = jsons.element_nodes(content, path)
    item = variable()
    all_strings = f"forall({items}, {item} -> {jsons.is_string(f'{item}.value')})"
    # Set elements are untagged, so add the scalar type tag: S for SS, N for NS, B for BS.
    tagged = f"to_variant_object(map(substr({tag}, 1, 1), {item}.value))"
    return f"""CASE WHEN {tag} = 'M' THEN {jsons.member_nodes(content, path)}
        WHEN {tag} = 'L' THEN {items}
        WHEN {tag} IN ('SS', 'NS', 'BS') AND {all_strings}
        THEN transform({items}, {item} -> named_struct('path', {item}.path, 'value', {tagged}))
        END"""


def _leaf(path: str, tag: str, content: str) -> str:
    is_scalar = (
        f"{tag} IN ('S', 'N', 'B') AND {jsons.is_string(content)} "
        f"OR {tag} = 'BOOL' AND {jsons.is_boolean(content)} OR {tag} = 'NULL'"
    )
    text_value = f"if({tag} = 'NULL', NULL, {jsons.cast(content, 'string')})"
    row = f"named_struct('path', {path}, 'type_tag', {tag}, 'text_value', {text_value})"
    return f"if({is_scalar}, {row}, NULL)"
