"""DuckDB reference SQL for the evaluation queries."""

from notesieve.queries.scoring_sql import CLASS_LIST, LOGIT_SCORES_SQL

# "scores" has one row per labelled output and class; "judged" has one row per labelled output.
_LABELLED_OUTPUTS_CTE = f"""
WITH classes AS (
    SELECT unnest({CLASS_LIST}) AS class_name
), scores AS (
    SELECT example_id, model_id, model_name, model_configs.feature_set, label, template_type,
        class_labels[logit_index + 1] AS class_name, round(softmax, 6) AS score,
        first(class_labels[logit_index + 1])
            OVER (PARTITION BY example_id, model_id ORDER BY logit DESC, logit_index) AS prediction
    FROM ({LOGIT_SCORES_SQL})
    JOIN model_configs USING (model_id)
    JOIN (SELECT DISTINCT example_id, label, template_type FROM train_examples) USING (example_id)
    WHERE n_logits = 5 AND len(class_labels) = 5 AND label IN (FROM classes)
), judged AS (
    SELECT DISTINCT example_id, model_id, label, template_type, prediction FROM scores
)
"""

CONFUSION_MATRIX_SQL = f"""{_LABELLED_OUTPUTS_CTE}
SELECT model_id, wanted AS label, class_name AS prediction,
    count(*) FILTER (scores.label = wanted AND scores.prediction = class_name) AS n,
    n / nullif(count(*) FILTER (scores.label = wanted), 0) AS label_share
FROM (SELECT *, unnest({CLASS_LIST}) AS wanted FROM scores) scores
GROUP BY model_id, wanted, class_name
"""

CLASS_METRICS_SQL = f"""{_LABELLED_OUTPUTS_CTE}
SELECT model_id, model_name, feature_set, class_name,
    count(*) FILTER (label = class_name) AS support,
    count(*) FILTER (prediction = class_name) AS n_predicted,
    count(*) FILTER (label = class_name AND prediction = class_name) AS n_correct,
    n_correct / greatest(n_predicted, 1) AS "precision",
    n_correct / greatest(support, 1) AS recall,
    2 * n_correct / greatest(support + n_predicted, 1) AS f1
FROM scores
GROUP BY model_id, model_name, feature_set, class_name
"""

LEADERBOARD_SQL = f"""
SELECT model_id, model_name, feature_set, sum(support)::BIGINT AS n, sum(n_correct) / n AS accuracy,
    avg(f1) AS macro_f1, sum(f1 * support) / n AS weighted_f1,
    row_number() OVER (ORDER BY round(avg(f1), 9) DESC, model_id)::INTEGER AS rank
FROM ({CLASS_METRICS_SQL})
GROUP BY model_id, model_name, feature_set
"""

PAIRED_TEST_SQL = f"""{_LABELLED_OUTPUTS_CTE}
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.prediction = b.prediction) AS n_agree,
    count(*) FILTER (a.prediction = a.label AND b.prediction <> b.label) AS only_a,
    count(*) FILTER (a.prediction <> a.label AND b.prediction = b.label) AS only_b,
    pow(only_a - only_b, 2) / nullif(only_a + only_b, 0) AS chi_square
FROM judged a JOIN judged b ON a.example_id = b.example_id AND a.model_id < b.model_id
GROUP BY model_a, model_b
"""

TEMPLATE_ACCURACY_SQL = f"""{_LABELLED_OUTPUTS_CTE}
SELECT model_id, template_type, count(*) AS n, count(*) FILTER (prediction = label) AS n_correct,
    n_correct / n AS accuracy
FROM judged
GROUP BY model_id, template_type
"""

CLASS_AUC_SQL = f"""{_LABELLED_OUTPUTS_CTE}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, class_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_id, class_name, score) - 1) / 2 AS mid_rank
    FROM scores
)
SELECT model_id, class_name,
    count(*) FILTER (label = class_name) AS n_positive, count(*) - n_positive AS n_negative,
    (sum(mid_rank) FILTER (label = class_name) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM ranked
GROUP BY model_id, class_name
"""

THRESHOLD_SWEEP_SQL = f"""{_LABELLED_OUTPUTS_CTE}
SELECT model_id, class_name, threshold_pct,
    count(*) FILTER (score >= threshold_pct / 100) AS n_flagged,
    count(*) FILTER (score >= threshold_pct / 100 AND label = class_name) AS n_correct,
    n_correct / nullif(n_flagged, 0) AS "precision",
    n_correct / nullif(count(*) FILTER (label = class_name), 0) AS recall
FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS threshold_pct FROM scores)
GROUP BY model_id, class_name, threshold_pct
"""
