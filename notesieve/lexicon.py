"""Matchers for the search funnel: broad keywords, followed by the regex rules of a lexicon.

Both are compiled into the query plan as literals, so matching needs no joins or Python UDFs. Their
methods take the name of a lowercased text column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.functions.expressions import sql_string_literal
from notesieve.functions.patterns import (
    WORD_END,
    WORD_START,
    GuardedPattern,
    any_match_sql,
    build_guarded_pattern,
)
from notesieve.functions.text import (
    DELIMITED_MATCH,
    SEPARATOR,
    extract_delimited_spans,
    words,
)
from notesieve.sources import schemas
from notesieve.sources.frames import collect_bounded, create_small_dataframe

# Lexicons and keyword lists are hand-curated, so a larger input is assumed to be the wrong table.
MAX_PATTERNS = 10_000


class Rule(NamedTuple):
    """A regular expression in Java syntax, written for lowercased text."""

    rule_id: int
    pattern: str
    category: str


class Lexicon:
    """A set of regex rules, each matched independently from left to right.

    Matches from the same rule never overlap, but matches from different rules may. For ``\\b``, word
    characters are the underscore and all Unicode letters and digits.
    """

    def __init__(self, rules: Iterable[tuple[int, str, str]]):
        self.rules = tuple(sorted(Rule(*rule) for rule in rules))
        self.patterns = {
            rule.rule_id: build_guarded_pattern(rule.pattern) for rule in self.rules
        }
        if len(self.patterns) != len(self.rules):
            raise ValueError("rule ids must be unique")

    @classmethod
    def from_frame(cls, rules_df: DataFrame) -> Lexicon:
        """Build a lexicon from a DataFrame with ``rule_id``, ``pattern`` and ``category`` columns."""
        return cls(
            collect_bounded(
                rules_df.select(*Rule._fields), MAX_PATTERNS, "lexicon rules"
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the rules as a DataFrame."""
        return create_small_dataframe(spark, self.rules, schemas.LEXICON_RULES)

    def matches(self, text_col: str = "text") -> Column:
        """Return whether any rule matches; false for null text."""
        return F.expr(any_match_sql(self.patterns.values(), text_col))

    def may_match(self, text_col: str = "text") -> Column:
        """Return a cheap prefilter that is true whenever a rule matches the text or any substring of it."""
        return F.expr(any_match_sql(self.patterns.values(), text_col, exact=False))

    def matching_rules(self, text_col: str = "text") -> Column:
        """Return the ids of the matching rules."""
        return _matching_ids(self.patterns, text_col)

    def extract(self, text_col: str = "text") -> Column:
        """Return one ``struct<rule_id, category, texts>`` per matching rule. Cheaper than :meth:`find`."""
        sql = self._by_rule(
            text_col,
            "texts: array<string>",
            "array_remove(regexp_extract_all({}, {}, 0), '')",
        )
        return F.expr(f"filter({sql}, rule -> size(rule.texts) > 0)")

    def matched_texts(self, text_col: str = "text") -> Column:
        """Return the matched strings from all rules as a flat array."""
        return F.flatten(self.extract(text_col)["texts"])

    def find(self, text_col: str = "text", offset: Column | int = 0) -> Column:
        """Return every match as ``struct<rule_id, category, span_start, span_end, matched_text>``.

        ``offset`` is the position of the text's first character.
        """
        return _extract_matches(F.expr(self._fenced_by_rule(text_col)), offset)

    def find_in_sentences(self, sentences_col: str = "sentences") -> Column:
        """Like :meth:`find`, but per sentence, with ``sent_num`` and offsets relative to the whole note."""
        candidates_sql = f"filter({sentences_col}, s -> {any_match_sql(self.patterns.values(), 's.text', exact=False)})"
        by_rule_sql = self._fenced_by_rule("s.text")
        delimited = F.expr(
            f"transform({candidates_sql}, s -> struct(s AS sentence, {by_rule_sql} AS by_rule))"
        )

        def extract_sentence_matches(item: Column) -> Column:
            sentence = item["sentence"]
            return _extract_matches(
                item["by_rule"],
                sentence["sent_begin"],
                sentence["sent_num"].alias("sent_num"),
            )

        return F.flatten(F.transform(delimited, extract_sentence_matches))

    def _fenced_by_rule(self, text_col: str) -> str:
        return self._by_rule(
            text_col,
            "fenced: string",
            f"regexp_replace({{}}, {{}}, {sql_string_literal(DELIMITED_MATCH)})",
        )

    def _by_rule(self, text_col: str, field_ddl: str, sql_template: str) -> str:
        """Build a SQL array that applies ``sql_template`` to the text and regex of each rule whose guard passes."""
        cases = []
        for rule_id, _, category in self.rules:
            pattern = self.patterns[rule_id]
            result = sql_template.format(text_col, sql_string_literal(pattern.regex))
            cases.append(
                (
                    pattern.may_match(text_col),
                    f"struct({rule_id}L, {sql_string_literal(category)}, {result})",
                )
            )
        return _conditional_array_sql(
            text_col, cases, f"struct<rule_id: bigint, category: string, {field_ddl}>"
        )


class Keywords:
    """A set of keyword phrases. A phrase matches when its words occur consecutively in the text."""

    def __init__(self, phrases: Iterable[Sequence[str]]):
        """Compile phrases given as sequences of lowercased words, dropping empty and duplicate phrases."""
        self.phrases = tuple(sorted({tuple(phrase) for phrase in phrases if phrase}))
        self.patterns = {
            index: build_guarded_pattern(
                WORD_START + f"{SEPARATOR}++".join(phrase) + WORD_END
            )
            for index, phrase in enumerate(self.phrases)
        }

    @classmethod
    def from_frame(cls, keywords_df: DataFrame) -> Keywords:
        """Build a matcher from a DataFrame's ``keyword`` column, ignoring case, padding and punctuation."""
        phrases_df = keywords_df.select(words(F.lower("keyword")))
        return cls(
            row[0] for row in collect_bounded(phrases_df, MAX_PATTERNS, "key terms")
        )

    def hit(self, text_col: str = "text") -> Column:
        """Return whether any keyword matches; false for null text."""
        return F.expr(any_match_sql(self.patterns.values(), text_col))

    def hitting_phrases(self, text_col: str = "text") -> Column:
        """Return the indices of the matching keywords in :attr:`phrases`."""
        return _matching_ids(self.patterns, text_col)


def _matching_ids(patterns: dict[int, GuardedPattern], text_col: str) -> Column:
    return F.expr(
        _conditional_array_sql(
            text_col,
            [(p.matches(text_col), f"{key}L") for key, p in patterns.items()],
            "bigint",
        )
    )


def _conditional_array_sql(
    text_col: str, cases: Iterable[tuple[str, str]], element_type: str
) -> str:
    """Build a SQL array of the values whose condition is true. Null text short-circuits to an empty array."""
    values = ", ".join(
        f"CASE WHEN {condition} THEN {value} END" for condition, value in cases
    )
    return f"array_compact(CAST(if({text_col} IS NULL, array(), array({values})) AS array<{element_type}>))"


def _extract_matches(
    delimited_by_rule: Column, offset: Column | int, *leading_fields: Column
) -> Column:
    """Extract the matches from each rule's delimited text, shifting their positions by ``offset``."""

    def extract_rule_matches(rule: Column) -> Column:
        return F.transform(
            extract_delimited_spans(rule["fenced"]),
            lambda span: F.struct(
                *leading_fields,
                rule["rule_id"].alias("rule_id"),
                rule["category"].alias("category"),
                (span["start"] + offset).alias("span_start"),
                (span["end"] + offset).alias("span_end"),
                span["text"].alias("matched_text"),
            ),
        )

    return F.flatten(F.transform(delimited_by_rule, extract_rule_matches))
