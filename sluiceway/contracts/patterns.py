"""Validate contract regex patterns and translate them to the Java syntax that Spark uses."""

from __future__ import annotations

import re
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import regex

_ESCAPE = (
    r"\\(?:[pPx]\{[^}]*\}|[pPc][A-Za-z]|x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|0[0-7]{0,2}|.)"
)
_TOKEN = re.compile(
    r"(?P<anchor>[$^]|\\[AzbB])"
    r"|(?P<reference>\\[1-9][0-9]*|\\k<\w+>)"
    r"|(?P<flags>\(\?[ims]+\))"
    r"|(?P<group>\((?:\?(?:[=!]|<[=!]|P?<\w+>|[ims]*(?:-[ims]+)?:))?)"
    r"|(?P<repeat>(?:[*+?]|\{[0-9]+(?:,[0-9]*)?\})\??)"
    r"|(?P<option>\|)|(?P<end>\))"
    rf"|(?P<character>{_ESCAPE}|\[\^?\]?(?:\[:[a-z]+:\]|\\.|[^\]\\])*\]|.)",
    re.DOTALL,
)
_CHAR_CLASS_ITEM = re.compile(rf"{_ESCAPE}|\[:[a-z]+:\]|.", re.DOTALL)

# Map POSIX character classes to their Java equivalents.
_POSIX_NAMES = (
    "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit"
)
_POSIX_CLASSES = {
    f"[:{name.lower()}:]": rf"\p{{{name}}}" for name in _POSIX_NAMES.split()
}
_POSIX_CLASSES["[:word:]"] = r"\w"

# Characters that need different escaping in Java. Here \b is a backspace in a character class.
_JAVA_REPLACEMENTS = {
    "[": r"\[",
    "{": r"\{",
    "&": r"\&",
    r"\0": r"\x00",
    r"\b": r"\x08",
    r"\v": r"\x0b",
}


@dataclass(frozen=True)
class RegexNode:
    """A regex syntax tree node: a character, anchor, backreference, flags, group or repeat.

    ``text`` uses Java syntax; it is the opening token for a group and the quantifier for a repeat.
    Groups and repeats hold their children in ``options``, one sequence per alternative.
    """

    kind: str
    text: str
    options: tuple[tuple[RegexNode, ...], ...] = ()

    def walk(self) -> Iterator[RegexNode]:
        yield self
        for option in self.options:
            for node in option:
                yield from node.walk()

    def java(self) -> str:
        body = "|".join(
            "".join(node.java() for node in option) for option in self.options
        )
        return f"{self.text}{body})" if self.kind == "group" else body + self.text


def parse(pattern: str) -> RegexNode:
    """Parse a pattern into a root group node, raising ``ValueError`` if it is not a valid regex.

    ``$`` becomes a strict end-of-input anchor, since Java's would accept ``"1234\\n"`` as four digits.
    """
    groups: list[tuple[str, list[list[RegexNode]]]] = [("(?d:", [[]])]
    group_names: list[str] = []
    python_tokens = []
    for token in _TOKEN.finditer(pattern):
        kind, text, (_, options) = token.lastgroup, token[0], groups[-1]
        if kind == "group" and re.fullmatch(r"\((\?P?<\w+>)?", text):
            group_names.append(text.partition("<")[2])
            text = "("
        elif kind == "reference" and text[1] == "k":
            text = rf"(?:\{group_names.index(text[3:]) + 1})"
        python_tokens.append(
            _to_python_syntax(text) if kind in ("anchor", "character") else text
        )

        if kind == "group":
            groups.append((text, [[]]))
        elif kind == "option":
            options.append([])
        elif kind == "end" and len(groups) > 1:
            closed_group = _make_group(*groups.pop())
            groups[-1][1][-1].append(closed_group)
        elif kind == "repeat" and options[-1] and options[-1][-1].kind != "repeat":
            options[-1].append(RegexNode(kind, text, ((options[-1].pop(),),)))
        elif kind in ("end", "repeat"):
            raise ValueError(f"unexpected {text} in {pattern!r}")
        elif kind == "character":
            options[-1].append(RegexNode(kind, _translate_items(text, _to_java_item)))
        else:
            options[-1].append(RegexNode(kind, text.replace("$", r"\z")))

    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", FutureWarning)
            re.compile("".join(python_tokens))
    except (re.error, OverflowError, RecursionError) as error:
        raise ValueError(f"{pattern!r}: {error}") from error
    return _make_group(*groups[0])


def is_valid(pattern: object) -> bool:
    try:
        return isinstance(pattern, str) and parse(pattern) is not None
    except ValueError:
        return False


def with_sets(part: RegexNode) -> RegexNode:
    """Rewrite groups like ``([a-z]|_)`` as character classes, which Java repeats without recursion."""
    options = tuple(tuple(map(with_sets, option)) for option in part.options)
    chars = [
        option[0].text
        for option in options
        if len(option) == 1 and option[0].kind == "character"
    ]
    if part.text not in ("(", "(?:") or len(chars) < len(options):
        return replace(part, options=options)
    replacements = {".": r"[^\n]", "-": r"\-", "]": r"\]"}
    return RegexNode(
        "character", f"[{''.join(replacements.get(text, text) for text in chars)}]"
    )


def _make_group(opening: str, options: list[list[RegexNode]]) -> RegexNode:
    return RegexNode("group", opening, tuple(map(tuple, options)))


def _translate_items(character: str, translate: Callable[[str], str]) -> str:
    """Apply ``translate`` to a single character, or to each item of a character class."""
    if character.startswith("[") and len(character) > 1:
        return f"[{''.join(map(translate, _CHAR_CLASS_ITEM.findall(character[1:-1])))}]"
    return translate(character)


def _to_java_item(item: str) -> str:
    prefixed = re.sub(r"(?<=\\[pP]\{)(?!Is)(?=[A-Z][A-Za-z_]{2,}\})", "Is", item)
    return _POSIX_CLASSES.get(item) or _JAVA_REPLACEMENTS.get(item, prefixed)


def _to_python_syntax(text: str) -> str:
    """Return a placeholder that ``re`` accepts if and only if the character or anchor is valid."""

    def to_placeholder(item: str) -> str:
        if re.fullmatch(r"\\c[A-Za-z]", item):
            return rf"\x{ord(item[2]) % 32:02x}"
        if re.fullmatch(r"\\x\{[0-9A-Fa-f]{1,6}\}", item):
            return rf"\U{item[3:-1]:0>8}"
        if item[:2] in (r"\N", r"\U", r"\Z", "[:") and item not in _POSIX_CLASSES:
            raise ValueError(f"{item} is not known")
        if item[:2] in (r"\p", r"\P") and len(item) > 2:
            try:
                regex.compile(rf"\p{{{item[2:].strip('{}') or 'nothing'}}}")
            except regex.error as error:
                raise ValueError(f"{item} is no Unicode property") from error
            return r"\w"
        return r"\w" if item in _POSIX_CLASSES else item

    return r"\Z" if text == r"\z" else _translate_items(text, to_placeholder)
