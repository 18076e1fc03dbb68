"""Test prediction jobs, aggregations and audits against the brute-force reference implementations."""

import hashlib
import math
from collections import Counter
from itertools import pairwise
from statistics import mean

from notesieve.queries import evaluation, jobs, scoring, usage
from tests.brute_force import (
    DEFINITE,
    WORD,
    group_by,
    count_distinct_patients,
    range_start,
    softmax,
    words,
)
from tests.helpers import assert_rows_equal


def group_by_prediction(study):
    return group_by(study.instances, lambda instance: instance.prediction).items()


def test_regex_filter_job(spark, study):
    assert_rows_equal(jobs.regex_filter_job(spark, study.folder), study.candidates())


def test_regex_filter_resume(spark, study):
    assert 0 < len(study.candidates("filter")) < len(study.candidates())
    assert_rows_equal(
        jobs.regex_filter_resume(spark, study.folder), study.candidates("filter")
    )


def test_prediction_job(spark, study):
    assert_rows_equal(
        jobs.prediction_job(spark, study.folder), study.listed_predictions()
    )


def test_prediction_resume(spark, study):
    assert (
        0 < len(study.listed_predictions("predict")) < len(study.listed_predictions())
    )
    assert_rows_equal(
        jobs.prediction_resume(spark, study.folder), study.listed_predictions("predict")
    )


def test_classify_mentions(spark, study):
    expected = [
        i.prediction_row for i in study.instances if i.note.phrases and i.note.matches
    ]
    assert_rows_equal(jobs.classify_mentions(spark, study.folder), expected)


def test_prediction_upsert(spark, study):
    current_instances = [
        instance
        for note in study.current_notes
        for instance in study.instances_of(note)
    ]
    expected = [
        (*i.key, i.prediction, max(softmax(i.logits))) for i in current_instances
    ]
    assert_rows_equal(jobs.prediction_upsert(spark, study.folder), expected)


def test_batch_counts(spark, study):
    stored_ids = {note.doc_id for note in study.notes}
    matched_ids = {note.doc_id for note in study.notes if note.matches}
    instance_counts = Counter(instance.note.doc_id for instance in study.instances)
    expected = []
    for start, batch in group_by(
        study.listings(), lambda entry: range_start(entry.row_id)
    ).items():
        counts = [
            (
                1,
                row.doc_id in stored_ids,
                row.doc_id in matched_ids,
                instance_counts[row.doc_id],
            )
            for row in batch
        ]
        expected.append((start, *map(sum, zip(*counts))))
    assert_rows_equal(jobs.batch_counts(spark, study.folder), expected)


def test_funnel_counts(spark, study):
    expected, prev_count = [], 0
    for step, notes in study.funnel_steps().items():
        expected.append(
            (
                step,
                len(notes),
                count_distinct_patients(notes),
                len(notes) / prev_count if prev_count else None,
            )
        )
        prev_count = len(notes)
    assert_rows_equal(jobs.funnel_counts(spark, study.folder), expected)


def test_sampled_funnel_estimate(spark, given):
    result = jobs.sampled_funnel_estimate(spark, given.folder).collect()
    assert [row.step for row in result] == ["all", "keyword", "regex"]
    assert result[0].n_sampled >= result[1].n_sampled >= result[2].n_sampled
    for row in result:
        exact_count = len(given.funnel_steps()[row.step])
        assert row.est_notes == 10 * row.n_sampled
        assert abs(row.est_notes - exact_count) <= 15 * math.sqrt(exact_count)
    assert_rows_equal(jobs.sampled_funnel_estimate(spark, given.folder), result)


def test_tokenize_contexts(spark, study):
    expected = []
    for instance in study.instances:
        ids = [token.token_id for token in study.tokens(instance.text)]
        n_words = len(words(instance.text))
        expected.append(
            (
                *instance.key,
                ids,
                n_words,
                ids.count(study.vocabulary["[UNK]"].token_id),
                n_words > 510,
            )
        )
    assert_rows_equal(scoring.tokenize_contexts(spark, study.folder), expected)


def test_truncation_audit(spark, study):
    expected = []
    for i in study.instances:
        if len(words(i.text)) > 510:
            preceding_texts = [
                sentence.text for sentence in i.window if sentence.number < i.own.number
            ]
            match_offset = len(
                " ".join(
                    [*preceding_texts, i.own.text[: i.span[0] - i.own.begin]]
                ).replace("\r", "")
            )
            n_words_before = sum(
                word.end() <= match_offset for word in WORD.finditer(i.text)
            )
            expected.append(
                (*i.key, len(words(i.text)), n_words_before, n_words_before >= 510)
            )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(scoring.truncation_audit(spark, study.folder), expected)


def test_approx_context_lengths(spark, study):
    groups = group_by(study.instances, lambda instance: instance.note.template_type)
    result = scoring.approx_context_lengths(spark, study.folder).collect()
    expected = [
        (template, pct, len(instances))
        for template, instances in groups.items()
        for pct in (50, 90, 99)
    ]
    assert_rows_equal([row[:3] for row in result], expected)
    for row in result:
        lengths = [len(words(instance.text)) for instance in groups[row.template_type]]
        assert row.approx_words in lengths
        assert (
            100 * mean(length <= row.approx_words for length in lengths)
            >= row.pct - 0.5
        )
        assert (
            100 * mean(length < row.approx_words for length in lengths) <= row.pct + 0.5
        )


def test_uncertain_predictions(spark, study):
    expected = []
    for prediction, instances in group_by_prediction(study):
        lowest_margins = sorted(
            (max(i.logits) - sorted(i.logits)[-2], i.key) for i in instances
        )[:100]
        expected += [
            (prediction, rank, *key, margin)
            for rank, (margin, key) in enumerate(lowest_margins, start=1)
        ]
    assert_rows_equal(scoring.uncertain_predictions(spark, study.folder), expected)


def test_review_sample(spark, study):
    expected = []
    for prediction, instances in group_by_prediction(study):
        sample = sorted(
            instances,
            key=lambda instance: hashlib.sha256(instance.id.encode()).hexdigest(),
        )[:100]
        expected += [
            (instance.id, prediction, instance.text, len(instances) / len(sample))
            for instance in sample
        ]
    assert_rows_equal(scoring.review_sample(spark, study.folder), expected)


def test_bootstrap_interval_is_close_to_normal_approximation(spark, given):
    result = evaluation.bootstrap_accuracy_interval(spark, given.folder).collect()
    leaderboard_df = evaluation.model_leaderboard(spark, given.folder).select(
        "model_id", "n", "accuracy"
    )
    assert_rows_equal([row[:3] for row in result], leaderboard_df)
    for _, n, accuracy, low, high in result:
        std_error = math.sqrt(accuracy * (1 - accuracy) / n)
        assert abs(low - (accuracy - 1.96 * std_error)) <= std_error / 2 + 1 / n
        assert abs(high - (accuracy + 1.96 * std_error)) <= std_error / 2 + 1 / n


def test_note_usage_status(spark, study):
    precedence = [*DEFINITE, "Usage-Unknown", "Irrelevant"]
    expected = []
    for doc_id, instances in group_by(
        study.instances, lambda instance: instance.note.doc_id
    ).items():
        classes = {instance.prediction for instance in instances}
        expected.append(
            (
                doc_id,
                len(instances),
                min(classes, key=precedence.index),
                len(classes & set(DEFINITE)) > 1,
            )
        )
    assert_rows_equal(usage.note_usage_status(spark, study.folder), expected)


def test_patient_usage_status(spark, study):
    assert_rows_equal(
        usage.patient_usage_status(spark, study.folder), study.patient_statuses()
    )


def test_usage_transitions(spark, study):
    transitions = []
    for patient_id, history in study.charts().items():
        for earlier, later in pairwise(
            {instance.note.doc_id: instance for instance in history}.values()
        ):
            days = (
                later.note.note_time - earlier.note.note_time
            ).total_seconds() / 86_400
            transitions.append((earlier.prediction, later.prediction, patient_id, days))
    expected = [
        (
            *status_pair,
            len(rows),
            len({row[2] for row in rows}),
            mean(row[3] for row in rows),
        )
        for status_pair, rows in group_by(transitions, lambda row: row[:2]).items()
    ]
    assert_rows_equal(usage.usage_transitions(spark, study.folder), expected)


def test_yearly_prevalence(spark, study):
    demographics = {
        patient.patient_id: (patient.birth_year, patient.sex)
        for patient in study.rows("patients")
    }

    def get_patient_years(notes):
        return {
            (n.patient_id, n.note_time.year)
            for n in notes
            if n.patient_id is not None and n.note_time
        }

    def get_stratum(patient_year):
        patient_id, year = patient_year
        birth_year, sex = demographics.get(patient_id, (None, None))
        return year, None if birth_year is None else (year - birth_year) // 10 * 10, sex

    active = get_patient_years(
        i.note for i in study.instances if i.prediction == "Active-User"
    )
    expected = [
        (
            *key,
            len(observed),
            len(active & set(observed)),
            len(active & set(observed)) / len(observed),
        )
        for key, observed in group_by(
            get_patient_years(study.notes), get_stratum
        ).items()
    ]
    assert_rows_equal(usage.yearly_prevalence(spark, study.folder), expected)


def test_class_by_template(spark, study):
    totals = Counter(instance.note.template_type for instance in study.instances)
    groups = group_by(
        study.instances,
        lambda instance: (instance.note.template_type, instance.prediction),
    )
    expected = [
        (
            *key,
            len(instances),
            len({instance.note.doc_id for instance in instances}),
            len(instances) / totals[key[0]],
        )
        for key, instances in groups.items()
    ]
    assert_rows_equal(usage.class_by_template(spark, study.folder), expected)
