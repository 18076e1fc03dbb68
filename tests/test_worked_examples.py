"""Test queries on small synthetic tables against hand-computed expected values."""

from math import inf, log

import pytest

from notesieve.classes import CLASSES
from notesieve.queries import evaluation, jobs, scoring, training
from tests.awkward_study import write_table
from tests.helpers import assert_rows_equal

ACTIVE, UNKNOWN, NON, IRRELEVANT, FORMER = CLASSES


def weights_to_logits(*weights):
    """Return logits whose softmax is the normalized weights and whose sigmoids are weight / (1 + weight)."""
    return [log(weight) for weight in weights]


NOTES = [
    (30, "E -- CIG"),
    (30, "E -- CIG"),
    (7, "vape!"),
    (8, "vapes é cig"),
    (9, " \t"),
    (10, None),
]

TABLES = {
    "model_configs": [
        (1, "forward", "plain", None, None, CLASSES),
        (2, "backward", None, "multi_label_classification", None, CLASSES[::-1]),
        (3, "single", None, None, None, [NON]),
        (4, "nameless", None, None, None, []),
    ],
    "model_outputs": [
        (1, 1, weights_to_logits(6, 1, 1, 1, 1)),
        (1, 1, weights_to_logits(6, 1, 1, 1, 1)),
        (2, 1, weights_to_logits(2, 1, 5, 1, 1)),
        (3, 1, weights_to_logits(1, 1, 1, 1, 1)),
        (1, 2, weights_to_logits(1, 1, 1, 1, 4)),
        (3, 2, weights_to_logits(1, 1, 4, 1, 1)),
        (4, 2, [900, 1000, -1000, -1000, -1000]),
        (1, 3, weights_to_logits(3)),
        (1, 4, []),
        (2, 2, [inf, 0, 0, 0, 0]),
        (4, 1, [0, None, 0, 0, 0]),
        (2, 3, [0, 0]),
        (1, 99, weights_to_logits(1, 1, 1, 1, 1)),
    ],
    "train_examples": [
        (1, 1, "Vape, vape pen", None, "ER", ACTIVE),
        (1, 1, "Vape, vape pen", None, "ER", ACTIVE),
        (2, 1, "vape", None, "er ", ACTIVE),
        (3, 2, "--", None, None, NON),
        (4, 3, None, None, "ER", "Skip"),
    ],
    "notes": [(doc_id, None, None, None, None, text) for doc_id, text in NOTES],
    "search_terms": [(1, " e-Cig "), (2, "VAPE"), (3, "vape"), (4, "??"), (5, None)],
    "cohort": [
        (7, 1),
        (7, 1),
        (7, 10_000),
        (None, 10_001),
        (None, 0),
        (99, 2),
        (9, 3),
        (9, 4),
        (30, 5_000_000_001),
    ],
    "batch_log": [
        ("filter", 1, 10_001),
        ("filter", 1, 10_001),
        ("Filter", 1, None),
        ("Filter", 1, None),
        ("predict", 1, 1),
        ("predict", 1, 5_001),
        ("predict", 0, 10_000),
        ("predict", 20_001, 30_001),
        ("predict", -9_999, 1),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return lambda query: query(spark, str(data_dir))


def test_top_label_selects_first_label_for_tied_or_saturated_scores(run):
    expected = [
        (1, 1, ACTIVE, 0.6),
        (2, 1, NON, 0.5),
        (3, 1, ACTIVE, 0.2),
        (1, 2, ACTIVE, 0.8),
        (3, 2, NON, 0.8),
    ]
    assert_rows_equal(
        run(scoring.top_label), [*expected, (4, 2, FORMER, 1.0), (1, 3, NON, 0.75)]
    )


def test_class_probabilities_are_mapped_by_label_name(run):
    expected = [
        (1, 1, 0.6, 0.1, 0.1, 0.1, 0.1),
        (1, 2, 0.8, 0.5, 0.5, 0.5, 0.5),
        (1, 3, None, None, 0.75, None, None),
    ]
    result = run(scoring.class_probabilities).filter("example_id IN (1, 4)")
    assert_rows_equal(result, [*expected, (4, 2, 0.0, 0.0, 0.0, 1.0, 1.0)])


def test_class_auc_counts_ties_as_half(run):
    expected = [
        (1, ACTIVE, 2, 1, 0.75),
        (1, NON, 1, 2, 0.5),
        (2, ACTIVE, 1, 1, 1.0),
        (2, NON, 1, 1, 1.0),
    ]
    no_support = [
        (model, name, 0, n, None)
        for model, n in [(1, 3), (2, 2)]
        for name in (UNKNOWN, IRRELEVANT, FORMER)
    ]
    assert_rows_equal(run(evaluation.class_auc), expected + no_support)


def test_threshold_sweep_uses_inclusive_thresholds(run):
    expected = [(pct, 3, 2, 2 / 3, 1.0) for pct in (5, 10, 15, 20)]
    expected += [(pct, 1, 1, 1.0, 0.5) for pct in range(25, 61, 5)]
    expected += [(pct, 0, 0, None, 0.0) for pct in range(65, 96, 5)]
    result = run(evaluation.threshold_sweep).collect()
    assert_rows_equal([row[2:] for row in result if row[:2] == (1, ACTIVE)], expected)
    assert len(result) == 2 * 5 * 19 and (1, FORMER, 15, 1, 0, 0.0, None) in result


def test_confusion_matrix_includes_zero_count_cells(run):
    result = run(evaluation.confusion_matrix).collect()
    model1_rows = [
        (1, ACTIVE, ACTIVE, 1, 0.5),
        (1, ACTIVE, NON, 1, 0.5),
        (1, NON, ACTIVE, 1, 1.0),
    ]
    assert_rows_equal(
        [row for row in result if row.n],
        [*model1_rows, (2, ACTIVE, ACTIVE, 1, 1.0), (2, NON, NON, 1, 1.0)],
    )
    assert (
        len(result) == 50
        and (1, NON, NON, 0, 0.0) in result
        and (1, FORMER, NON, 0, None) in result
    )


def test_compare_models_returns_zero_on_division_by_zero(run):
    expected = [(ACTIVE, 2, 2, 1, 0.5, 0.5, 0.5), (NON, 1, 1, 0, 0.0, 0.0, 0.0)]
    expected += [
        (name, 0, 0, 0, 0.0, 0.0, 0.0) for name in (UNKNOWN, IRRELEVANT, FORMER)
    ]
    result = run(evaluation.compare_models).filter("model_id = 1")
    assert_rows_equal(result, [(1, "forward", "plain", *row) for row in expected])


def test_model_pair_test_uses_shared_examples_only(run):
    assert_rows_equal(run(evaluation.model_pair_test), [(1, 2, 2, 1, 0, 1, 1.0)])


def test_accuracy_by_template_groups_by_raw_value_including_null(run):
    expected = [(1, "ER", 1, 1, 1.0), (1, "er ", 1, 0, 0.0), (1, None, 1, 0, 0.0)]
    assert_rows_equal(
        run(evaluation.accuracy_by_template),
        [*expected, (2, "ER", 1, 1, 1.0), (2, None, 1, 1, 1.0)],
    )


def test_calibration_bins_and_totals(run):
    expected = [
        (1, ACTIVE, 2, 2, 1, 0.2, 0.5, 1 / 3, 0.5),
        (1, ACTIVE, 6, 1, 1, 0.6, 1.0, 1 / 3, 0.5),
        (2, "predicted", 8, 2, 2, 0.8, 1.0, 0.2, 0.8),
        (2, FORMER, 5, 2, 0, 0.5, 0.0, 0.5, None),
    ]
    result = run(evaluation.probability_calibration).collect()
    assert_rows_equal(
        [
            row
            for row in result
            if row[:2] in {expected_row[:2] for expected_row in expected}
        ],
        expected,
    )


def test_tfidf_document_count_includes_tokenless_texts_and_excludes_nulls(run):
    expected = [
        (1, "vape", 2, 2, 2 * log(4 / 3)),
        (1, "pen", 1, 1, log(2)),
        (2, "vape", 1, 2, log(4 / 3)),
    ]
    assert_rows_equal(run(training.tfidf_features), expected)


def test_keyword_search_numbers_whole_word_matches_in_doc_id_order(run):
    assert_rows_equal(run(jobs.keyword_search_job), [(7, 1), (30, 2)])


def test_cohort_validation_returns_first_matching_status(run):
    expected = [
        (0, None, 1, "null_id"),
        (10_001, None, 1, "null_id"),
        (2, 99, 1, "missing_note"),
        (3, 9, 1, "no_text"),
    ]
    expected += [
        (4, 9, 1, "no_text"),
        (1, 7, 2, "ok"),
        (10_000, 7, 1, "listed_before"),
        (5_000_000_001, 30, 1, "ok"),
    ]
    assert_rows_equal(run(jobs.cohort_validation), expected)


def test_batch_ranges_are_half_open(run):
    first_batch = [
        (doc_id, row_id, 1, 10_001)
        for doc_id, row_id in [(7, 1), (99, 2), (9, 3), (9, 4), (7, 10_000)]
    ]
    other_batches = [
        (None, 0, -9_999, 1),
        (None, 10_001, 10_001, 20_001),
        (30, 5_000_000_001, 5_000_000_001, 5_000_010_001),
    ]
    assert_rows_equal(run(jobs.assign_batches), first_batch + other_batches)


def test_batch_log_audit(run):
    expected = [
        ("filter", 1, 10_001, 2, "ok"),
        ("Filter", 1, None, 2, "torn"),
        ("predict", 1, 1, 1, "torn"),
    ]
    expected += [
        ("predict", 1, 5_001, 1, "off_grid"),
        ("predict", 0, 10_000, 1, "off_grid"),
    ]
    expected += [
        ("predict", 20_001, 30_001, 1, "unused"),
        ("predict", -9_999, 1, 1, "ok"),
    ]
    assert_rows_equal(run(jobs.batch_log_audit), expected)
