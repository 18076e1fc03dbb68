"""Tests for line-level rules, document quality metrics and filtering decisions."""

import re
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F

from notesieve.llm import queries
from notesieve.llm.quality import clean_lines, first_failed_line_rule
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import WORD, find_repeated_positions, get_ngrams
from tests.llm.corpora import create_docs_df, generate_text

LINES = {
    "It costs $5, or 10% more.": None,
    'He said: "Stop!" and left': None,
    "这是一个句子。": None,
    " \t": None,
    f"{generate_text(1, 40)} We use cookies.": None,
    "Home | News | Contact.": "navigation",
    "Shop > Shoes > Boots": "navigation",
    " Read more…\r": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "cheap shoes cheap boots v1.2": "punctuation",
    "BUY!! NOW!! HERE!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def compute_quality_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n_repeat_words = len(
        find_repeated_positions(words, 8, Counter(get_ngrams(words, 8)))
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_query_metrics_match_brute_force(spark, corpus):
    result = queries.quality_verdicts(spark, corpus.folder).collect()
    assert_rows_equal(
        [row[:7] for row in result],
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in corpus.texts],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_reports_first_failed_rule_per_line(spark):
    assert_rows_equal(
        create_docs_df(spark, *LINES).select(
            "text", first_failed_line_rule(F.col("text"))
        ),
        LINES.items(),
    )


def test_removes_bad_lines_then_rejects_heavily_trimmed_documents(spark):
    body = generate_text(1, 30)
    menu = " | ".join(generate_text(2, 40).split())
    docs = create_docs_df(
        spark,
        f"Home | News | Contact\n{body}\n\nAll rights reserved.",
        f"{menu}\n{body}",
        None,
    )
    cleaned_df = clean_lines(docs)
    expected = [
        (0, f"{body}\n", 2, False, True),
        (1, body, 1, False, False),
        (2, "", 0, True, False),
    ]
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "n_removed_lines", "base_failed", "kept"),
        expected,
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", get_physical_plan(cleaned_df))


def test_filter_decisions_agree_with_manual_labels(spark, generated):
    labels = {row["doc_id"]: row["quality"] for row in generated.rows("labels")}
    base_passed_rows = [
        row
        for row in queries.quality_verdicts(spark, generated.folder).collect()
        if not row.base_failed
    ]
    assert (
        mean(row.kept for row in base_passed_rows if labels.get(row.doc_id) == 1) > 0.95
    )
    assert (
        mean(
            row.kept == labels[row.doc_id]
            for row in base_passed_rows
            if labels.get(row.doc_id) is not None
        )
        > 0.9
    )
