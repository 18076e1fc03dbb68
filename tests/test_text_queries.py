"""Test sentence, match and instance queries against brute-force reference implementations."""

import re

from notesieve.operators import mentions
from notesieve.queries import text
from tests.brute_force import SENTENCE_PATTERN, sentences
from tests.helpers import assert_rows_equal

ABBREVIATION = re.compile(
    r"(?<![^\W_])(?=(dr\.|pt\.|vs\.|approx\.|e\.g\.|y\.o\.|[bt]\.i\.d\.|p\.r\.n\.))"
)


def build_mention_rows(study):
    return [
        (*i.key, *match[:-1], match.text.strip(" "))
        for i in study.instances
        for match in i.matches
    ]


def build_window_rows(study):
    return [
        (i.id, *i.key, sentence.number, order, sentence.text.replace("\r", ""))
        for i in study.instances
        for order, sentence in enumerate(i.window, start=1)
    ]


def test_distinct_documents(spark, study):
    expected = [(note.doc_id, note.text and note.text.lower()) for note in study.notes]
    assert_rows_equal(text.distinct_documents(spark, study.folder), expected)


def test_join_cohort(spark, study):
    texts = {note.doc_id: note.text and note.text.lower() for note in study.notes}
    expected = [
        (row.doc_id, row.row_id, texts[row.doc_id])
        for row in study.listings()
        if row.doc_id in texts
    ]
    assert_rows_equal(text.join_cohort(spark, study.folder), expected)


def test_regex_filter_documents(spark, study):
    expected = [(note.doc_id, note.patient_id) for note in study.notes if note.matches]
    assert_rows_equal(text.regex_filter_documents(spark, study.folder), expected)


def test_split_sentences(spark, study):
    expected = [
        (n.doc_id, *s[:-1], s.text.replace("\r", ""))
        for n in study.notes
        for s in sentences(n.text)
    ]
    assert_rows_equal(text.split_sentences(spark, study.folder), expected)


def test_split_sentences_clinical(spark, study):
    expected = []
    for note in study.notes:
        lowered = (note.text or "").lower()
        masked = list(re.sub(r"(?<=[0-9])\.(?=[0-9])", "x", lowered))
        for match in ABBREVIATION.finditer(lowered):
            masked[match.start(1) : match.end(1)] = match[1].replace(".", "x")
        for sent_num, match in enumerate(SENTENCE_PATTERN.finditer("".join(masked))):
            start, end = match.span()
            expected.append(
                (
                    note.doc_id,
                    sent_num,
                    start,
                    end - 1,
                    lowered[start:end].replace("\r", ""),
                )
            )
    assert_rows_equal(text.split_sentences_clinical(spark, study.folder), expected)


def test_match_documents(spark, study):
    expected = [(note.doc_id, *match) for note in study.notes for match in note.matches]
    assert_rows_equal(text.match_documents(spark, study.folder), expected)


def test_match_sentences(spark, study):
    assert_rows_equal(
        text.match_sentences(spark, study.folder), build_mention_rows(study)
    )


def test_annotate_notes(spark, study):
    matches = {note.doc_id: [] for note in study.notes}
    for instance in study.instances:
        sorted_matches = sorted(
            instance.matches, key=lambda match: (match.start, match.end, match.rule_id)
        )
        matches[instance.note.doc_id] += [
            (instance.own.number, *match) for match in sorted_matches
        ]
    expected = [
        (note.doc_id, sentences(note.text), matches[note.doc_id])
        for note in study.notes
    ]
    assert_rows_equal(text.annotate_notes(spark, study.folder), expected)


def test_context_window(spark, study):
    assert_rows_equal(
        text.context_window(spark, study.folder), build_window_rows(study)
    )


def test_extract_instances(spark, study):
    expected = [(i.id, *i.key, *i.span, i.term, i.text) for i in study.instances]
    assert expected
    assert_rows_equal(text.extract_instances(spark, study.folder), expected)


def test_aggregates_spans_terms_and_text_per_instance(spark, study):
    assert_rows_equal(
        text.instance_spans(spark, study.folder),
        [(i.id, *i.key, *i.span) for i in study.instances],
    )
    assert_rows_equal(
        text.instance_terms(spark, study.folder),
        [(i.id, i.term) for i in study.instances],
    )
    assert_rows_equal(
        text.instance_text(spark, study.folder),
        [(i.id, i.text) for i in study.instances],
    )


def test_annotation_parquet_round_trip_preserves_mentions_and_contexts(
    spark, awkward, tmp_path
):
    text.annotate_notes(spark, awkward.folder).write.parquet(
        str(tmp_path / "annotated")
    )
    annotations_df = spark.read.parquet(str(tmp_path / "annotated"))
    assert_rows_equal(
        mentions.project_mentions(annotations_df), build_mention_rows(awkward)
    )
    duplicated_context_df = mentions.mention_context(
        annotations_df.union(annotations_df)
    )
    context_df = mentions.order_context(mentions.dedupe_context(duplicated_context_df))
    columns = [
        "instance_id",
        "doc_id",
        "matched_sent",
        "sent_num",
        "reading_order",
        "sentence",
    ]
    assert_rows_equal(context_df.select(columns), build_window_rows(awkward))
