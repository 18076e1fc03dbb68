"""A trigram inverted index, with Boolean queries that select candidate documents for a regex.

A pattern such as ``api_?key`` can only match text that contains all trigrams of ``apikey`` or all of
``api_key``. The index is lowercased, so it supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as regex_syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.llm.arrays import indices
from notesieve.llm.rows import select_keyed_texts

# Maximum number of literal strings a pattern fragment may expand to.
_MAX_EXPANSIONS = 16

# Syntax that Python accepts but interprets differently from Java: nested classes, octal escapes, the u and x flags.
_JAVA_ONLY = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\0|\(\?[a-zA-Z-]*[ux]")


@dataclass(frozen=True)
class TrigramQuery:
    """A Boolean query over trigrams and subqueries: AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: tuple[str | TrigramQuery, ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )

    def holds(self, trigrams: Column) -> Column:
        """Evaluate the query against an array of a document's trigrams."""
        conditions = (
            F.array_contains(trigrams, p) if isinstance(p, str) else p.holds(trigrams)
            for p in self.parts
        )
        return reduce(and_ if self.needs_all else or_, conditions)


def trigram_query(pattern: str) -> TrigramQuery | None:
    """Build a query that every matching text satisfies, or return None if no required trigram can be derived."""
    if _JAVA_ONLY.search(pattern):
        return None
    try:
        return _build_sequence_query(regex_syntax.parse(pattern))
    except re.error:
        return None


def build_postings(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build distinct (``trigram``, row ``key``) postings for ``trigrams``, or for all printable ASCII trigrams.

    A full index is larger than its corpus and pays off when reused across many rule sets; write it
    sorted by ``trigram``. A single scan needs only the trigrams in its own queries.
    """
    # Bytes can be indexed in constant time, unlike the characters of a UTF-8 string.
    lowered = select_keyed_texts(docs).select(
        "key", F.lower("text").cast("binary").alias("bytes")
    )
    positions = lowered.select(
        "*", F.explode(indices(F.lit(1), F.length("bytes") - 1)).alias("place")
    )
    postings = positions.select(
        F.substring("bytes", F.col("place"), 3).cast("string").alias("trigram"), "key"
    )
    trigram = F.col("trigram")
    return postings.filter(
        trigram.rlike("^[ -~]{3}$") if trigrams is None else trigram.isin(*trigrams)
    ).distinct()


def find_candidates(
    postings: DataFrame, queries: Mapping[str, TrigramQuery]
) -> DataFrame:
    """Return each ``key`` that satisfies at least one query, with the ``names`` of the matching queries.

    Postings are grouped by document, so high-frequency trigrams do not cause skew.
    """
    relevant_postings = postings.filter(
        F.col("trigram").isin(*get_query_trigrams(queries.values()))
    )
    grouped = relevant_postings.groupBy("key").agg(
        F.collect_set("trigram").alias("present")
    )
    names = F.array(
        *(
            F.when(query.holds(F.col("present")), name)
            for name, query in queries.items()
        )
    )
    return grouped.select(
        "key", F.array_compact(names.cast("array<string>")).alias("names")
    ).filter("size(names) > 0")


def get_query_trigrams(queries: Iterable[TrigramQuery]) -> list[str]:
    """Return the sorted, distinct trigrams referenced by the queries."""
    return sorted(set().union(*(query.trigrams() for query in queries)))


def _all_of(parts: Iterable[str | TrigramQuery | None]) -> TrigramQuery | None:
    operands = tuple(dict.fromkeys(part for part in parts if part is not None))
    return TrigramQuery(True, operands) if operands else None


def _any_of(parts: Iterable[TrigramQuery | None]) -> TrigramQuery | None:
    operands = tuple(dict.fromkeys(parts))
    return None if None in operands else TrigramQuery(False, operands)


def _any_of_literals(literals: set[str]) -> TrigramQuery | None:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )


def _build_sequence_query(sequence: Iterable[tuple]) -> TrigramQuery | None:
    """Greedily expand runs of regex nodes into literals, and require the trigrams of one literal per run."""
    parts, run_literals = [], {""}
    for opcode, argument in sequence:
        literals = _expand_literals(opcode.name, argument)
        if (extended := _cross_concat(run_literals, literals)) is not None:
            run_literals = extended
            continue
        parts.append(_any_of_literals(run_literals))
        run_literals = literals or {""}
        if literals is None and (branches := _branches(opcode.name, argument)):
            parts.append(_any_of(map(_build_sequence_query, branches)))
    return _all_of([*parts, _any_of_literals(run_literals)])


def _branches(opcode: str, argument) -> list:
    """Return a regex node's subpatterns if at least one of them must match, otherwise an empty list."""
    if opcode == "BRANCH":
        return argument[1]
    if opcode == "SUBPATTERN" or (opcode.endswith("_REPEAT") and argument[0] > 0):
        return [argument[-1]]
    return []


def _expand_literals(opcode: str, argument) -> set[str] | None:
    """Return a regex node's possible matches, lowercased, or None if not a small set of printable ASCII strings."""
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode == "LITERAL":
        return {chr(argument).lower()} if " " <= chr(argument) <= "~" else None
    if opcode == "IN":
        branches = [[member] for member in argument]
    elif opcode.endswith("_REPEAT"):
        branches = [[], argument[-1]] if argument[:2] == (0, 1) else []
    else:
        branches = _branches(opcode, argument)
    expansions = [
        reduce(
            _cross_concat, (_expand_literals(op.name, arg) for op, arg in branch), {""}
        )
        for branch in branches
    ]
    return set().union(*expansions) if expansions and None not in expansions else None


def _cross_concat(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}
