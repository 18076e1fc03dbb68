"""Static analysis of Java regular expressions.

An outline is a simplified parse tree: for each alternative, the characters, classes and groups that consume
text. It omits anchors and lookarounds, so it describes a superset of the texts that the pattern matches.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Shorter substrings occur in nearly every note, so they filter out too few rows.
MIN_SELECTIVE_LENGTH = 3

_CONTROL_CHARACTERS = {r"\r": "\r", r"\n": "\n", r"\t": "\t", r"\f": "\f"}
_ESCAPED_CHARACTER = r"\\[rntf]|\\[^A-Za-z0-9]"
_ESCAPED_CLASS = r"\\[dDsSwWhH]|\\[pP]\{[\w=]+\}"
_TOKEN = re.compile(
    rf"""
      (?P<open> \( (?: \?[:>] | (?P<lookaround> \?<?[=!] ) | (?!\?) ) )
    | (?P<bar> \| )
    | (?: (?P<close> \) )
        | (?P<position> \\[bBAZz] | [$^] )
        | (?P<choice> \. | {_ESCAPED_CLASS}
            | \[ (?!\^?\]) (?: [^\[\]\\] | {_ESCAPED_CLASS} | {_ESCAPED_CHARACTER} )+ \] )
        | (?P<character> {_ESCAPED_CHARACTER} | [^\\\[({{*+?] )
      ) (?P<repeat> (?: (?P<optional> [*?] | \{{0+(?:,\d*)?\}} ) | \+ | \{{\d+(?:,\d*)?\}} ) [?+]? )?
    """,
    re.VERBOSE,
)


@dataclass(frozen=True)
class Element:
    """A literal character, character class or group in a pattern, with its quantifier flags."""

    optional: bool
    repeats: bool
    source: str = ""
    character: str = ""
    group: Outline | None = None


Outline = list[list[Element]]

# A disjunction of substrings: a text must contain at least one of them.
Clause = tuple[str, ...]


def parse_outline(pattern: str) -> Outline | None:
    """Parse a pattern into an outline. Return None for flags, backreferences or other unsupported syntax."""
    branches: Outline = [[]]
    group_stack = []
    position = 0
    while position < len(pattern):
        token = _TOKEN.match(pattern, position)
        if token is None or (token["close"] and not group_stack):
            return None
        position = token.end()
        quantifier_flags = bool(token["optional"]), bool(token["repeat"])
        if token["open"]:
            group_stack.append((branches, token["lookaround"]))
            branches = [[]]
        elif token["bar"]:
            branches.append([])
        elif token["close"]:
            group = Element(*quantifier_flags, group=branches)
            branches, lookaround = group_stack.pop()
            if not lookaround:
                branches[-1].append(group)
        elif source := token["character"]:
            branches[-1].append(
                Element(
                    *quantifier_flags,
                    source,
                    _CONTROL_CHARACTERS.get(source, source[-1]),
                )
            )
        elif source := token["choice"]:
            branches[-1].append(Element(*quantifier_flags, source))
    return None if group_stack else branches


def required_clauses(outline: Outline) -> list[Clause]:
    """Return the clauses that every match satisfies, with the most selective and cheapest to scan first."""
    if len(outline) > 1:
        branch_clauses = [required_clauses([branch]) for branch in outline]
        if not all(branch_clauses):
            return []
        literals = {lit for clauses in branch_clauses for lit in clauses[0]}
        return [
            tuple(
                sorted(
                    lit
                    for lit in literals
                    if not any(other in lit for other in literals - {lit})
                )
            )
        ]
    clauses: set[Clause] = set()
    literal_runs = [""]
    for element in outline[0]:
        if not element.optional:
            literal_runs[-1] += element.character
            clauses.update(required_clauses(element.group) if element.group else ())
        if element.repeats or not element.character:
            literal_runs.append("")
    return sorted(clauses | {(run,) for run in literal_runs if run}, key=_clause_cost)


def is_selective(clause: Clause) -> bool:
    """Return whether every substring in the clause is long enough to be a useful filter."""
    return min(map(len, clause)) >= MIN_SELECTIVE_LENGTH


def may_be_empty(outline: Outline) -> bool:
    """Return whether the outline allows a zero-length match."""
    return any(all(map(_is_nullable, branch)) for branch in outline)


def get_first_set(outline: Outline) -> set[str]:
    """Return the characters and character classes that can start a match, as written in the pattern."""
    first_set: set[str] = set()
    for branch in outline:
        for element in branch:
            first_set |= (
                get_first_set(element.group) if element.group else {element.source}
            )
            if not _is_nullable(element):
                break
    return first_set


def _is_nullable(element: Element) -> bool:
    return element.optional or (
        element.group is not None and may_be_empty(element.group)
    )


def _clause_cost(clause: Clause) -> tuple:
    return not is_selective(clause), len(clause), -min(map(len, clause)), clause
