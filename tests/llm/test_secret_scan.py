"""Tests that secret scanning with the trigram index has no false negatives. All credentials are fake."""

import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from notesieve.llm import queries
from notesieve.llm.secret_scan import RULES, SecretRule, redact_secrets, scan_secrets
from notesieve.llm.trigram_index import build_postings, find_candidates, trigram_query
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import summarize_spans
from tests.llm.corpora import create_docs_df

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

SAMPLES = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nMADE+UP/KEY=\n-----END TEST PRIVATE KEY-----",
    "github": "ghs_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_login": "://ann:made-up@",
}

ATOMS = st.sampled_from(
    [
        "a",
        "B",
        "ab",
        "abc",
        "cab",
        "é",
        ".",
        "[ab]",
        "[^a]",
        "[a-c]",
        r"\w",
        "(?=a)",
        "(?<!b)",
    ]
)
QUANTIFIERS = st.sampled_from(["", "", "", "?", "*", "+", "{2}", "{0,1}", "+?"])


def sequences(parts):
    return st.lists(
        st.tuples(parts, QUANTIFIERS).map("".join), min_size=1, max_size=4
    ).map("".join)


def groups(inner):
    return st.lists(sequences(inner), max_size=3).map("|".join).map("({})".format)


PATTERNS = sequences(st.recursive(ATOMS, groups, max_leaves=5))
TEXTS = [
    "".join(parts)
    for n in range(5)
    for parts in product([*"aBbcé", "ab", "abc", "cab"], repeat=n)
]


def brute_force_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def satisfies(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        satisfies(text, part) for part in query.parts
    )


def test_query_matches_reference_patterns(spark, corpus):
    expected = [
        (
            doc_id,
            *summarize_spans(brute_force_secret_spans(text), list(REFERENCE_RULES)),
        )
        for doc_id, text in corpus.texts
    ]
    result = queries.secrets(spark, corpus.folder)
    assert_rows_equal(result.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result))


@settings(max_examples=600, deadline=None, derandomize=True, database=None)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    if query := trigram_query(pattern):
        assert all(
            satisfies(text, query) for text in filter(re.compile(pattern).search, TEXTS)
        )


def test_only_rule_without_literals_requires_full_scan():
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) is None] == [
        "hex"
    ]
    query = trigram_query("api_?key")
    assert [satisfies(text, query) for text in ("APIKEY", "api_key", "api key")] == [
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "pattern", ["abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cd", r"\0141bc", "(?x)a b c"]
)
def test_pattern_without_guaranteed_trigrams_has_no_query(pattern):
    assert trigram_query(pattern) is None


def test_prebuilt_full_trigram_index_supports_arbitrary_rules(spark):
    docs = create_docs_df(
        spark, *(f"é {sample} é" for sample in SAMPLES.values()), "nothing here"
    )
    postings = build_postings(docs).cache()
    expected = [
        (i, [(kind, 2, 2 + len(sample))])
        for i, (kind, sample) in enumerate(SAMPLES.items())
    ]
    assert_rows_equal(
        scan_secrets(docs, postings=postings), [*expected, (len(SAMPLES), [])]
    )
    assert (
        find_candidates(postings, {"own": trigram_query("(some|no)thing")}).count() == 1
    )
    assert (
        scan_secrets(docs, [SecretRule("own", "X{30,}")])
        .where("size(spans) > 0")
        .count()
        == 2
    )


def test_redaction_merges_overlapping_spans_and_preserves_clean_rows(spark, odd):
    docs = create_docs_df(
        spark, "🙂 token=0123456789abcdef01 and " + "f" * 16, "clean", None
    )
    assert_rows_equal(
        redact_secrets(docs),
        [(0, "🙂 [REDACTED] and [REDACTED]"), (1, "clean"), (2, None)],
    )
    edge_case_docs = spark.read.parquet(f"{odd.folder}/documents.parquet")
    redacted_rows = redact_secrets(edge_case_docs).collect()
    assert not any(brute_force_secret_spans(row.text or "") for row in redacted_rows)
    assert_rows_equal(
        [(row[0], *row[2:]) for row in redacted_rows], edge_case_docs.drop("text")
    )
