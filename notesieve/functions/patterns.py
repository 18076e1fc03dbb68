"""Cheap substring prefilters (guards) for Java regular expressions.

Most notes match no rule, and a substring check rejects a note many times faster than a regex does.
:func:`build_guarded_pattern` derives the substrings that a pattern requires, so that Spark evaluates
the regex only on texts that contain them. Guards never change results: a pattern that cannot be
parsed into an outline runs unguarded.

Predicates are built as SQL strings, because a lexicon has hundreds of terms and building each as a
``Column`` costs a JVM call.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from os.path import commonprefix

from notesieve.functions.expressions import sql_string_literal
from notesieve.functions.pattern_outline import (
    MIN_SELECTIVE_LENGTH,
    Clause,
    Outline,
    is_selective,
    may_be_empty,
    get_first_set,
    parse_outline,
    required_clauses,
)

# Java lookbehind steps by code point only if the pattern contains a supplementary (non-BMP) character.
# U+10000 is already a letter, so including it has no other effect.
_LETTERS_AND_DIGITS = "\\p{L}\\p{N}\U00010000"
WORD_START = f"(?<![{_LETTERS_AND_DIGITS}])"
WORD_END = f"(?![{_LETTERS_AND_DIGITS}])"

# The word characters used by \b differ between Java versions, so define them explicitly.
_W = f"[_{_LETTERS_AND_DIGITS}]"
_BOUNDARIES = {
    r"\b": f"(?:(?<!{_W})(?={_W})|(?<={_W})(?!{_W}))",
    r"\B": f"(?:(?<={_W})(?={_W})|(?<!{_W})(?!{_W}))",
}
_ESCAPE = re.compile(r"\\Q.*?(?:\\E|\Z)|\\b\{g\}|\\c?.", re.DOTALL)
_LEADING_BOUNDARY = re.compile(rf"(?:\\b|{re.escape(WORD_START)})(?![*+?{{])")
_LEADING_LETTERS = re.compile(
    rf"(?:{_LEADING_BOUNDARY.pattern})?(?P<letters>\w+)(?![*+?{{])"
)

# English letters, from most to least frequent.
_LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"


@dataclass(frozen=True)
class GuardedPattern:
    """A Spark-ready regex and its guards. Every match contains a substring from each of the ``clauses``."""

    regex: str
    clauses: tuple[Clause, ...] = ()
    may_be_empty: bool = True

    def may_match(self, text_col: str) -> str:
        """Return a SQL prefilter predicate with no false negatives and few false positives."""
        predicates = (
            " OR ".join(_contains_sql(text_col, literal) for literal in clause)
            for clause in self.clauses
        )
        return (
            " AND ".join(f"({predicate})" for predicate in predicates)
            or f"{text_col} IS NOT NULL"
        )

    def matches(self, text_col: str) -> str:
        """Return a SQL predicate that is true if and only if the pattern has a non-empty match."""
        regex = sql_string_literal(self.regex)
        sql = f"{self.may_match(text_col)} AND rlike({text_col}, {regex})"
        return (
            f"{sql} AND regexp_replace({text_col}, {regex}, '') <> {text_col}"
            if self.may_be_empty
            else sql
        )


def build_guarded_pattern(pattern: str) -> GuardedPattern:
    """Rewrite a Java pattern to use Unicode word boundaries and derive its substring guards."""
    outline = parse_outline(pattern)
    if outline is None or may_be_empty(outline):
        return GuardedPattern(_with_unicode_boundaries(pattern))
    clauses = required_clauses(outline)
    return GuardedPattern(
        regex=_with_unicode_boundaries(_optimize_leading_boundary(pattern, outline)),
        clauses=tuple(filter(is_selective, clauses)) or tuple(clauses[:1]),
        may_be_empty=False,
    )


def any_match_sql(
    patterns: Iterable[GuardedPattern], text_col: str, exact: bool = True
) -> str:
    """Return a SQL predicate that is true if any pattern matches, and false for null text.

    With ``exact=False``, only the guards are evaluated. Patterns whose guards have a common prefix,
    such as "vape" and "vapor", share one scan of the text.
    """
    groups_by_stem = defaultdict(list)
    for pattern in patterns:
        prefix = commonprefix(pattern.clauses[0]) if pattern.clauses else ""
        stem = (
            prefix[:MIN_SELECTIVE_LENGTH] if len(prefix) >= MIN_SELECTIVE_LENGTH else ""
        )
        groups_by_stem[stem].append(
            (
                prefix,
                pattern.matches(text_col) if exact else pattern.may_match(text_col),
            )
        )
    alternatives = []
    for stem, group in groups_by_stem.items():
        prefixes, predicates = zip(*group)
        guard = (
            f"{_contains_sql(text_col, _suffix_from_rarest_letter(commonprefix(prefixes)))} AND "
            if stem
            else ""
        )
        alternatives.append(f"{guard}({' OR '.join(predicates)})")
    return f"({text_col} IS NOT NULL AND ({' OR '.join(alternatives) or 'false'}))"


def _contains_sql(text_col: str, substring: str) -> str:
    return f"contains({text_col}, {sql_string_literal(substring)})"


def _suffix_from_rarest_letter(substring: str) -> str:
    """Return the selective suffix with the rarest first letter, as Spark compares wherever that letter occurs."""
    starts = range(len(substring) - MIN_SELECTIVE_LENGTH + 1)
    return substring[
        max(starts, key=lambda start: _LETTERS_BY_FREQUENCY.find(substring[start])) :
    ]


def _with_unicode_boundaries(pattern: str) -> str:
    return _ESCAPE.sub(lambda escape: _BOUNDARIES.get(escape[0], escape[0]), pattern)


def _optimize_leading_boundary(pattern: str, outline: Outline) -> str:
    """Return an equivalent pattern that checks a word boundary only where the leading characters match.

    Java scans text faster when a pattern starts with a literal prefix, so that prefix is moved to the front.
    """
    if len(outline) == 1 and (prefix_match := _LEADING_LETTERS.match(pattern)):
        return f"{prefix_match['letters']}(?<={prefix_match[0]}){pattern[prefix_match.end() :]}"
    return f"(?={'|'.join(sorted(get_first_set(outline)))})(?:{pattern})"
