"""Tests for redacting direct identifiers and terms that disclose them. All names, addresses and numbers are fake."""

import math
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notesieve.llm import queries
from notesieve.llm.identifiers import find_identifiers
from notesieve.llm.personal_data import (
    Policy,
    TermExtractor,
    find_disclosive_terms,
    sanitize,
    term_hashes,
)
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import summarize_spans
from tests.llm.corpora import create_docs_df


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            [
                *digits[-1::-2],
                *(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]),
            ]
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_query_matches_reference_patterns(spark, corpus):
    expected = [
        (doc_id, *summarize_spans(brute_force_pii_spans(text), list(RULES)))
        for doc_id, text in corpus.texts
    ]
    result = queries.personal_data(spark, corpus.folder).collect()
    assert_rows_equal([row[:6] for row in result], expected)
    assert not any(row.spans for row in result if not any(row[1:5]))


@settings(max_examples=1_000, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a_@.+- (1é٣", "a@b.c", "1.2", "255", "256", "4111111111111111"]
        ),
        max_size=14,
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    assert [span[:3] for span in find_identifiers(text)] == brute_force_pii_spans(text)


def create_docs_with_background(spark, *texts):
    return create_docs_df(
        spark,
        *texts,
        *(f"write to the clinic about drug number n{i}" for i in range(200)),
    )


def test_redacts_name_that_discloses_email_from_all_documents(spark):
    texts = [f"🙂 Write to Quill about n{i}: Q@mail.example" for i in range(5)] + [
        "QUILL alone"
    ]
    docs = create_docs_with_background(spark, *texts, texts[0], texts[0])
    disclosure = math.log(206 * 5 / (5 * 6)) / math.log(206 / 5)
    assert_rows_equal(
        find_disclosive_terms(docs),
        [(*term_hashes(["quill", "email:q@mail.example"]).tolist(), disclosure)],
    )
    result = {row.doc_id: row for row in sanitize(docs).collect()}
    assert result[1][1:] == (
        "🙂 Write to [TERM] about n1: [EMAIL]",
        [("email", 27, 41), ("term", 11, 16)],
    )
    assert result[5].text == "[TERM] alone"
    assert [doc_id for doc_id, row in sorted(result.items()) if row.spans] == list(
        range(8)
    )


def test_generalizes_terms_until_no_longer_disclosive(spark):
    texts = [f"fluxitis needs the antiflux zorbex, case n{i}" for i in range(4)] + [
        "Zorbex helps."
    ]
    broader_terms = {
        "fluxitis": "illness",
        "zorbex": "antiflux",
        "antiflux": "drug",
        "drug": "zorbex",
    }
    policy = Policy(
        protected_terms=frozenset({"fluxitis"}), broader_terms=broader_terms
    )
    result = dict(
        sanitize(create_docs_with_background(spark, *texts), policy)
        .select("doc_id", "text")
        .collect()
    )
    assert result[0] == "illness [TERM] the drug drug, [TERM] n0"
    assert result[4] == "drug helps."


def test_phrase_repeated_across_documents_counts_as_disclosure_evidence(spark):
    texts = [
        f"n{i} a b c d e f g h rare +1 555 0100 000 and 4111111111111111@bank.example"
        for i in range(9)
    ]
    assert_rows_equal(
        sanitize(create_docs_with_background(spark, *texts))
        .filter("doc_id = 0")
        .select("text", "spans.kind"),
        [
            (
                "n0 a " + "[TERM] " * 8 + "[PHONE] [TERM] [EMAIL]",
                ["email", "card", "phone", *["term"] * 9],
            )
        ],
    )


@pytest.mark.parametrize("n_texts", [1, 2])
def test_redacts_name_cooccurring_with_rare_email(spark, n_texts):
    texts = [f"write to Quill about n{i}: q@mail.example" for i in range(n_texts)]
    result = (
        sanitize(create_docs_with_background(spark, *texts))
        .filter("size(spans) > 0")
        .select("text")
    )
    assert_rows_equal(
        result, [(f"write to [TERM] about n{i}: [EMAIL]",) for i in range(n_texts)]
    )


def test_redacts_name_in_frequently_repeated_signature(spark):
    template = "m%d write to the clinic about the drug number, write to %s"
    signed_text = F.format_string(template, "id", F.lit("Quill q@mail.example"))
    docs = (
        create_docs_with_background(spark)
        .select("doc_id", "text")
        .union(spark.range(200, 2_200).select("id", signed_text))
    )
    result = sanitize(docs).filter("size(spans) > 0").select("text")
    assert_rows_equal(
        result, [(template % (i, "[TERM] [EMAIL]"),) for i in range(200, 2_200)]
    )


def test_single_cooccurrence_with_common_email_is_not_significant(spark):
    texts = [f"write about n{i} to desk@mail.example" for i in range(100)]
    docs = create_docs_with_background(
        spark, *texts, *["write soonish to desk@mail.example"] * 5
    )
    assert_rows_equal(find_disclosive_terms(docs), [])
    hash_pair = term_hashes(["soonish", "email:desk@mail.example"]).tolist()
    assert_rows_equal(
        find_disclosive_terms(docs, Policy(max_chance=1)), [(*hash_pair, 1.0)]
    )


def test_policy_requires_single_lowercase_terms():
    with pytest.raises(ValueError, match="single lower-case term"):
        Policy(protected_terms=frozenset({"Two words"}))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text("aAbé1İΣ漢_ .\n\xa0’🙂", max_size=15), min_size=1, max_size=4),
        max_size=3,
    )
)
def test_cached_term_extraction_matches_full_text_extraction(batches):
    extractor = TermExtractor()
    for texts in batches:
        expected = [
            sorted(set(term_hashes(re.findall(r"[^\W_]+", text)))) for text in texts
        ]
        assert extractor.distinct_terms(pa.array(texts)).to_pylist() == expected
