"""Find and redact credentials, using a trigram index to select candidate documents for each rule.

Rules without a required trigram scan every document. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.functions.expressions import let, evaluate_once
from notesieve.functions.text import cumulative_lengths
from notesieve.llm.arrays import indices, merge_intervals
from notesieve.llm.rows import (
    join_findings,
    select_keyed_rows,
    select_keyed_texts,
    text_or_empty,
)
from notesieve.llm.trigram_index import (
    build_postings,
    find_candidates,
    trigram_query,
    get_query_trigrams,
)
from notesieve.sources.scratch import materialize_as_parquet

PLACEHOLDER = "[REDACTED]"

_MATCHES_TYPE = "array<struct<start: int, rank: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. ``pattern`` is a Java regex that must not produce empty matches.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters. Shorter matches
    still consume their input, so no other match of the same rule can start inside them.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/@]+@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with the ``spans`` of its detected secrets.

    Spans are ``struct<kind, start, end>`` with code point offsets, sorted by start and then rule order.
    Each rule is matched independently from left to right, so spans of different kinds may overlap.
    Every row is returned regardless of its id; null or empty text has no spans.
    ``postings`` is a precomputed index of the same rows. If omitted, the required postings are built on demand.
    """
    return _with_spans(select_keyed_texts(docs), docs, rules, postings).select(
        "doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each merged secret span with ``placeholder``, preserving all rows and columns.

    Text without secrets, including null, is left unchanged.
    """
    scanned = _with_spans(
        select_keyed_rows(docs).withColumn("text", text_or_empty("row.text")),
        docs,
        rules,
        None,
    )

    def redact(characters: Column, spans: Column) -> Column:
        def extract_gap(i: Column) -> Column:
            start = F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
            stop = F.coalesce(F.get(spans, i)["start"], F.size(characters))
            return F.array_join(
                F.transform(
                    indices(start, stop), lambda position: characters[position]
                ),
                "",
            )

        return F.array_join(
            F.transform(F.sequence(F.lit(0), F.size(spans)), extract_gap), placeholder
        )

    redacted = let(
        F.split("text", ""),
        lambda chars: let(merge_intervals("spans"), lambda spans: redact(chars, spans)),
    )
    text = F.when(F.size("spans") > 0, redacted).otherwise(F.col("row.text"))
    return scanned.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(
    df: DataFrame,
    docs: DataFrame,
    rules: Sequence[SecretRule],
    postings: DataFrame | None,
) -> DataFrame:
    kinds = [rule.kind for rule in rules]
    if not kinds or len(set(kinds)) < len(kinds):
        raise ValueError("expected at least one rule, and each kind once")
    queries = {
        rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))
    }
    if queries:
        postings = (
            build_postings(docs, get_query_trigrams(queries.values()))
            if postings is None
            else postings
        )
        df = join_findings(
            df,
            materialize_as_parquet(
                find_candidates(postings, queries), "secret-candidates"
            ),
        )

    def apply_rule(rank: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("names", rule.kind)
            if rule.kind in queries
            else F.lit(True)
        )
        has_match = is_candidate.eqNullSafe(True) & F.col("text").rlike(rule.pattern)
        return F.when(has_match, _find_matches(F.col("text"), rule, rank)).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    def to_span(match: Column) -> Column:
        kind = F.lit(kinds)[match["rank"]]
        return F.struct(
            kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end")
        )

    sorted_matches = F.sort_array(
        F.concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )
    return df.select(
        "*", evaluate_once(F.transform(sorted_matches, to_span)).alias("spans")
    )


def _find_matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Compute match offsets from the cumulative lengths of the matches and the gaps between them."""
    pattern = F.lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        ends = cumulative_lengths(
            F.zip_with(
                F.slice(F.split(text, pattern), 1, F.size(matches)),
                matches,
                _concat_gap_and_match,
            )
        )
        return F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(end - F.length(match), F.lit(rank), end),
        )

    spans = let(F.regexp_extract_all(text, pattern, 0), compute_spans).cast(
        _MATCHES_TYPE
    )
    values = F.regexp_extract_all(text, pattern, rule.group)
    return F.array_compact(
        F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
    )


def _concat_gap_and_match(gap: Column, match: Column) -> Column:
    return F.concat(gap, match)
