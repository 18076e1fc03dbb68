"""Test lexicon backfills and end-to-end funnel validation against manually labelled examples."""

import re
from types import SimpleNamespace

from notesieve.classes import CLASSES
from notesieve.queries import evaluation, jobs
from tests.awkward_study import write_table
from tests.brute_force import ReferenceStudy, compile_java_regex, sentences, words
from tests.helpers import assert_rows_equal


def with_draft_lexicon(study):
    """Return a copy of the study that uses the valid rules from its draft lexicon."""
    revised_study = ReferenceStudy(study.folder)
    revised_study.rules = []
    for line in study.rows("lexicon_draft"):
        pattern, _, category = (
            part.strip(" \t\n\x0b\f\r")
            for part in (line.line_text or "").rpartition(",")
        )
        try:
            regex = compile_java_regex(pattern)
        except re.error:
            continue
        if category and not regex.search(""):
            revised_study.rules.append(
                SimpleNamespace(rule_id=line.line_no, category=category, regex=regex)
            )
    return revised_study


def test_backfill_matches_full_run_with_new_lexicon(spark, given):
    old_terms = {instance.key: instance.term for instance in given.instances}
    expected = [
        (
            *new.key,
            new.term,
            new.prediction,
            {None: "added", new.term: "kept"}.get(old_terms.get(new.key), "updated"),
        )
        for new in with_draft_lexicon(given).instances
    ]
    assert_rows_equal(jobs.lexicon_backfill_job(spark, given.folder), expected)


def test_funnel_validation(spark, study):
    phrases = {" ".join(words(term.keyword)) for term in study.rows("search_terms")} - {
        ""
    }
    keyword_hits = [
        e
        for e in study.labelled
        if any(f" {phrase} " in f" {' '.join(words(e.text))} " for phrase in phrases)
    ]
    regex_hits = [example for example in keyword_hits if study.find(example.text)]
    extracted = [
        example
        for example in regex_hits
        if any(study.find(sent.text) for sent in sentences(example.text))
    ]
    predictions = [
        CLASSES[logits.index(max(logits))]
        for logits in (study.logits(e.text) for e in extracted)
    ]
    correct = [
        example
        for example, prediction in zip(extracted, predictions)
        if example.label == prediction
    ]
    expected = []
    for label in CLASSES:
        counts = [
            sum(e.label == label for e in stage)
            for stage in (study.labelled, keyword_hits, regex_hits, extracted, correct)
        ]
        rates = [
            counts[-1] / divisor if divisor else None
            for divisor in (counts[0], predictions.count(label))
        ]
        expected.append((label, *counts, predictions.count(label), *rates))
    assert_rows_equal(evaluation.funnel_validation_job(spark, study.folder), expected)
