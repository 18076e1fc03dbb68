"""Test Spark queries against equivalent SQL statements run by DuckDB on the same files."""

import duckdb
import pytest

from notesieve.queries import (
    evaluation,
    evaluation_sql,
    jobs,
    jobs_sql,
    scoring,
    scoring_sql,
    text,
    training,
    training_sql,
)
from notesieve.queries.study import TABLES
from tests.helpers import assert_rows_equal

STATEMENTS = {
    text.keyword_prefilter: jobs_sql.KEYWORD_HITS_SQL,
    jobs.keyword_search_job: jobs_sql.WORK_LIST_SQL,
    jobs.assign_batches: jobs_sql.LISTING_RANGES_SQL,
    jobs.database_range_scan: jobs_sql.LISTED_TEXTS_SQL,
    jobs.cohort_validation: jobs_sql.LISTING_STATUS_SQL,
    jobs.record_batches: jobs_sql.FINISHED_RANGES_SQL,
    jobs.pending_batches: jobs_sql.PENDING_RANGES_SQL,
    jobs.batch_log_audit: jobs_sql.LEDGER_STATUS_SQL,
    scoring.score_contexts: scoring_sql.EXAMPLE_LOGITS_SQL,
    scoring.sigmoid_scores: scoring_sql.SIGMOID_SCORES_SQL,
    scoring.softmax_scores: scoring_sql.SOFTMAX_SCORES_SQL,
    scoring.apply_activation: scoring_sql.ACTIVATED_SCORES_SQL,
    scoring.top_label: scoring_sql.TOP_LABEL_SQL,
    scoring.class_probabilities: scoring_sql.CLASS_PROBABILITIES_SQL,
    scoring.ensemble_predictions: scoring_sql.ENSEMBLE_PREDICTIONS_SQL,
    training.tfidf_features: training_sql.TFIDF_WEIGHTS_SQL,
    training.encoder_features: training_sql.ENCODINGS_SQL,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_MATRIX_SQL,
    evaluation.compare_models: evaluation_sql.CLASS_METRICS_SQL,
    evaluation.model_leaderboard: evaluation_sql.LEADERBOARD_SQL,
    evaluation.model_pair_test: evaluation_sql.PAIRED_TEST_SQL,
    evaluation.accuracy_by_template: evaluation_sql.TEMPLATE_ACCURACY_SQL,
    evaluation.class_auc: evaluation_sql.CLASS_AUC_SQL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP_SQL,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, study, query):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(study.path(table_name)).create_view(table_name)
        relation = connection.sql(STATEMENTS[query])
        columns = relation.columns
        expected = relation.fetchall()
    result_df = query(spark, study.folder)
    assert expected
    assert result_df.columns == columns
    assert_rows_equal(result_df, expected)
