"""Test that guards do not change what a pattern matches, using Java's regex engine as the reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notesieve.functions.patterns import WORD_END, WORD_START, build_guarded_pattern
from notesieve.lexicon import Keywords, Lexicon
from notesieve.operators.documents import (
    keyword_prefilter,
    match_documents,
    regex_filter_documents,
)
from notesieve.sources.tables import read_table
from tests.helpers import assert_rows_equal, create_notes_df, get_physical_plan

ATOMS = st.sampled_from(
    [
        "a",
        "b",
        "ab",
        "aba",
        "é",
        " ",
        "-",
        r"\.",
        ".",
        "[a-b -]",
        "[^a]",
        r"\s",
        r"\p{L}",
        r"\n",
    ]
)
QUANTIFIERS = st.sampled_from(
    ["", "", "", "?", "*", "+", "{2}", "{0,2}", "{1,}", "+?", "?+"]
)
ZERO_WIDTH_ASSERTIONS = st.sampled_from(
    [r"\b", r"\B", "^", "$", "(?<!a)", "(?<=b)", WORD_START, WORD_END]
)


def sequences(parts):
    return st.lists(parts, min_size=1, max_size=4).map("".join)


def groups(inner):
    opening = st.sampled_from(["(", "(?:", "(?>", "(?=", "(?!"])
    body = st.lists(sequences(inner), min_size=1, max_size=3).map("|".join)
    return st.tuples(opening, body, st.just(")"), QUANTIFIERS).map("".join)


PATTERNS = sequences(
    st.recursive(
        st.tuples(ATOMS, QUANTIFIERS).map("".join) | ZERO_WIDTH_ASSERTIONS,
        groups,
        max_leaves=6,
    )
)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    pattern=PATTERNS,
    texts=st.lists(st.text("aab é-._\n", max_size=8), min_size=6, max_size=6),
)
def test_guarded_pattern_preserves_matches(spark, pattern, texts):
    guarded = build_guarded_pattern(pattern)
    original, rewritten = map(
        spark._jvm.java.util.regex.Pattern.compile, (pattern, guarded.regex)
    )
    for text in texts:
        marked_text = original.matcher(text).replaceAll("<$0>")
        assert rewritten.matcher(text).replaceAll("<$0>") == marked_text
        if marked_text != text:
            assert all(
                any(substring in text for substring in clause)
                for clause in guarded.clauses
            )


@pytest.mark.parametrize(
    ("pattern", "clauses"),
    [
        (r"\b[ -]?vap(ing|es|e)\b", [("vap",)]),
        (r"\b(nicotine|nic)[ -]?(salts?|pods?)", [("nic",), ("pod", "salt")]),
        (r"mist(?!ake)", [("mist",)]),
        (r"fog|\d+", []),
        (r"(?i)vape", []),
        (r"(vape) \1", []),
        (r"[a-z&&[^v]]ape", []),
        (r"[^]v]ape", []),
        (r"\Qvape\E?", []),
    ],
)
def test_required_substrings(pattern, clauses):
    assert list(build_guarded_pattern(pattern).clauses) == clauses


def test_quoted_and_escaped_boundaries_stay_literal(spark):
    lexicon = Lexicon(
        [(1, r"\Qa\b\E", "quoted"), (2, r"c\\b", "escaped"), (3, r"'\$\{x\}", "sql")]
    )
    matches_df = match_documents(create_notes_df(spark, r"a\b c\b '${x}"), lexicon)
    assert_rows_equal(
        matches_df.select("rule_id", "matched_text"),
        [(1, r"a\b"), (2, r"c\b"), (3, "'${x}")],
    )


def test_zero_length_matches_are_ignored(spark):
    lexicon = Lexicon([(1, r"\b(vape)?", "plain"), (2, r"(?i)\b(PIPE)?", "unguarded")])
    filtered_df = regex_filter_documents(
        create_notes_df(spark, "a vape", "a pipe", "neither"), lexicon
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,)])


def test_empty_lexicon_and_keywords_match_nothing(spark):
    notes_df = create_notes_df(spark, "vape", None)
    assert regex_filter_documents(notes_df, Lexicon([])).isEmpty()
    assert match_documents(notes_df, Lexicon([])).isEmpty()
    assert keyword_prefilter(notes_df, Keywords([[]])).isEmpty()


def test_lexicon_supports_hundreds_of_rules(spark):
    lexicon = Lexicon((i, rf"\b{i:03d}brand(s|ed)?\b", "brand") for i in range(400))
    matches_df = match_documents(
        create_notes_df(spark, "007brands and 399BRAND", "400brand"), lexicon
    )
    assert_rows_equal(matches_df.select("doc_id", "rule_id"), [(1, 7), (1, 399)])


def test_rejects_duplicate_rule_ids():
    with pytest.raises(ValueError, match="unique"):
        Lexicon([(1, "a", "noun"), (1, "b", "noun")])


def test_keyword_prefilter_handles_special_unicode_case_mappings(spark):
    notes_df = create_notes_df(
        spark,
        "SMO\N{KELVIN SIGN}E",
        "BIDİ",
        "ΚΑΠΝΟΣ",
        "\N{LATIN SMALL LETTER LONG S}moke",
    )
    filtered_df = keyword_prefilter(
        notes_df, Keywords([["smoke"], ["bidi"], ["καπνος"]])
    )
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,), (3,)])


@pytest.mark.parametrize("n_other_notes", [100, 300_000])
def test_invalid_utf8_bytes_delimit_words_regardless_of_table_size(
    spark, tmp_path, n_other_notes
):
    # Synthetic notes with Windows-1252 quotes and a no-break space, none of which is valid UTF-8.
    invalid_utf8 = F.when(F.col("id") == 0, b"pt \x93vaping\x94 daily").when(
        F.col("id") == 1, b"uses\xa0juul daily"
    )
    text_col = F.coalesce(
        invalid_utf8.cast("string"), F.sha2(F.col("id").cast("string"), 512)
    )
    source_df = spark.range(2 + n_other_notes).select(
        F.col("id").alias("doc_id"), text_col.alias("text")
    )
    source_df.write.parquet(f"{tmp_path}/notes", compression="none")
    notes_df = read_table(spark, f"{tmp_path}/notes")
    lexicon = Lexicon([(1, r"\bvaping\b", "verb"), (2, r"\bjuul\b", "brand")])
    for filtered_df in keyword_prefilter(
        notes_df, Keywords([["vaping"], ["juul"]])
    ), regex_filter_documents(notes_df, lexicon):
        assert_rows_equal(filtered_df.select("doc_id"), [(0,), (1,)])
        assert "Python" not in get_physical_plan(filtered_df)
