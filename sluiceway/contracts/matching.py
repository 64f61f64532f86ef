"""Stack-safe regex matching in Spark SQL for strings of any length.

Java's regex engine recurses once per repetition of a group, so a long string would overflow the
stack and crash the executor. Patterns that repeat only single characters use Java's engine
directly. Others are compiled to a nondeterministic finite automaton (NFA), which is simulated by
tracking the active states for each character. The strategy depends only on the pattern.
"""

from __future__ import annotations

import json
from dataclasses import replace
from itertools import product

from sluiceway.contracts.keywords import ContractError
from sluiceway.contracts.patterns import RegexNode, parse, with_sets
from sluiceway.functions.sql import literal, variable

# Counted repeats are unrolled, so nested ones could produce too many states for a query plan.
MAX_STATES = 20_000

# The context on either side of a position (string boundary, word character or other character),
# and the condition that each anchor places on the two contexts.
_EDGE, _WORD, _OTHER = range(3)
_ANCHORS = {
    "^": lambda before, after: before == _EDGE,
    r"\A": lambda before, after: before == _EDGE,
    r"\z": lambda before, after: after == _EDGE,
    r"\b": lambda before, after: (before == _WORD) != (after == _WORD),
    r"\B": lambda before, after: (before == _WORD) == (after == _WORD),
    "": lambda before, after: True,
}
_MATCH_ANY = RegexNode("repeat", "*", ((RegexNode("character", "(?s:.)"),),))


def matches(text: str, pattern: str) -> str:
    """Build a SQL predicate that tests whether ``pattern`` matches anywhere in ``text``."""
    root = parse(pattern)
    return _compile_match(
        text,
        (
            root
            if any(map(_prevents_char_class_rewrite, root.walk()))
            else with_sets(root)
        ),
    )


def _prevents_char_class_rewrite(part: RegexNode) -> bool:
    """Return whether the node makes it unsafe to rewrite groups as character classes.

    A backreference needs its capture group, and the ``s`` flag changes what a dot matches.
    """
    return (
        part.kind == "reference" or part.kind in ("flags", "group") and "s" in part.text
    )


def _compile_match(text: str, whole: RegexNode) -> str:
    repeats = [node for node in whole.walk() if _is_repeated_group(node)]
    first, *others = whole.options
    if (
        repeats
        and not others
        and [node.text for node in first[:2]] in (["^", "(?="], ["^", "(?!"])
    ):
        # Compile a leading lookahead as a separate pattern.
        start, lookahead, *rest = first
        lookahead_sql = _compile_match(
            text, replace(whole, options=((start, replace(lookahead, text="(?:")),))
        )
        main_sql = _compile_match(text, replace(whole, options=((start, *rest),)))
        return f"if({'NOT ' * (lookahead.text == '(?!')}{lookahead_sql}, {main_sql}, false)"
    if repeats and all(map(_is_nfa_compatible, whole.walk())):
        return _NFA(whole).accept(text)
    if all(_is_deterministic_group(repeat.options[0][0]) for repeat in repeats):
        return f"{text} RLIKE {literal(whole.java())}"
    raise ContractError(
        "cannot check a repeated group beside a lookaround, reference or flag"
    )


def _is_repeated_group(part: RegexNode) -> bool:
    return (
        part.kind == "repeat"
        and part.options[0][0].kind == "group"
        and _repeat_bounds(part)[1] != 1
    )


def _is_nfa_compatible(part: RegexNode) -> bool:
    if part.kind == "group":
        return part.text in ("(", "(?:", "(?d:")
    return part.kind != "reference" and not (part.kind == "flags" and "m" in part.text)


def _is_deterministic_group(group: RegexNode) -> bool:
    """Return whether the group has no branching, so Java can repeat it without recursion."""
    variable_kinds = ("repeat", "reference")
    return all(
        len(node.options) < 2 and node.kind not in variable_kinds
        for node in group.walk()
    )


def _repeat_bounds(repeat: RegexNode) -> tuple[int, int | None]:
    if repeat.text[0] != "{":
        return {"*": (0, None), "+": (1, None), "?": (0, 1)}[repeat.text[0]]
    bounds = repeat.text.strip("{}?").split(",")
    return int(bounds[0]), int(bounds[-1]) if bounds[-1] else None


class _NFA:
    """An NFA of numbered ``(condition, successors)`` states. State 0 is the accepting state."""

    def __init__(self, whole: RegexNode):
        self._flags = "(?d)" + "".join(
            node.text for node in whole.walk() if node.kind == "flags"
        )
        self._states: list[tuple[str, list[int]]] = [("(?!)", [])]
        self._start = self._chain([_MATCH_ANY, whole, _MATCH_ANY], 0)

    def accept(self, text: str) -> str:
        """Build a SQL predicate that tests whether the NFA accepts all of ``text``."""
        conditions = sorted({cond for cond, _ in self._states} - _ANCHORS.keys())
        condition_ids = [
            conditions.index(cond) if cond in conditions else -1
            for cond, _ in self._states
        ]
        transitions = [(successors or [0])[0] for _, successors in self._states]
        closures = [
            [
                self._ready(state_id, before, after)
                for state_id in range(len(self._states))
            ]
            for before, after in product(range(3), repeat=2)
        ]
        acc = variable()
        character = variable()
        state = variable()

        def epsilon_closure(after: object) -> str:
            table = f"{_int_array_literal(closures, 3)}[{acc}.before * 3 + {after}]"
            return f"array_distinct(flatten(transform({acc}.states, {state} -> {table}[{state}])))"

        context = f"if({character} RLIKE '[0-9A-Za-z_]', {_WORD}, {_OTHER})"
        cases = " ".join(
            f"WHEN {condition_id} THEN {character} RLIKE {literal(self._flags + cond)}"
            for condition_id, cond in enumerate(conditions)
        )
        is_match = f"CASE {_int_array_literal(condition_ids, 1)}[{state}] {cases} END"
        matched_states = f"filter({epsilon_closure(context)}, {state} -> {is_match})"
        next_states = f"transform({matched_states}, {state} -> {_int_array_literal(transitions, 1)}[{state}])"
        return (
            f"aggregate(regexp_extract_all({text}, '(?s).', 0), "
            f"named_struct('states', {_int_array_literal([self._start], 1)}, 'before', {_EDGE}), "
            f"({acc}, {character}) -> named_struct('states', {next_states}, 'before', {context}), "
            f"{acc} -> array_contains({epsilon_closure(_EDGE)}, 0))"
        )

    def _chain(
        self, nodes: list[RegexNode] | tuple[RegexNode, ...], next_state: int
    ) -> int:
        for node in reversed(nodes):
            next_state = self._unfold(node, next_state)
        return next_state

    def _unfold(self, part: RegexNode, next_state: int) -> int:
        """Add the states for ``part``, leading to ``next_state``, and return the entry state."""
        if part.kind == "flags":
            return next_state
        if part.kind == "group":
            return self._add(
                "", [self._chain(option, next_state) for option in part.options]
            )
        if part.kind != "repeat":
            return self._add(part.text, [next_state])
        (min_count, max_count), body, entry = (
            _repeat_bounds(part),
            part.options[0],
            next_state,
        )
        if max_count is None:
            entry = self._add("", [next_state])
            self._states[entry][1].append(self._chain(body, entry))
        for _ in range(min_count, max_count or 0):
            entry = self._add("", [next_state, self._chain(body, entry)])
        for _ in range(min_count):
            entry = self._chain(body, entry)
        return entry

    def _add(self, cond: str, successors: list[int]) -> int:
        if len(self._states) >= MAX_STATES:
            raise ContractError(
                "cannot check a pattern with such large counts in its repeats"
            )
        self._states.append((cond, successors))
        return len(self._states) - 1

    def _ready(self, state: int, before: int, after: int) -> list[int]:
        """Return the epsilon closure of ``state`` in this context, excluding zero-width states."""
        seen, pending = set(), [state]
        while pending:
            if (state_id := pending.pop()) not in seen:
                seen.add(state_id)
                cond, successors = self._states[state_id]
                pending += (
                    successors
                    if cond in _ANCHORS and _ANCHORS[cond](before, after)
                    else []
                )
        return sorted(
            state_id for state_id in seen if self._states[state_id][0] not in _ANCHORS
        )


def _int_array_literal(numbers: list, depth: int) -> str:
    return f"from_json('{json.dumps(numbers)}', '{'array<' * depth}int{'>' * depth}')"
