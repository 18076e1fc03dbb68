"""DuckDB reference SQL for the scoring queries."""

from notesieve.classes import CLASSES, class_column

CLASS_LIST = str(list(CLASSES))

EXAMPLE_TOKENS_SQL = r"""
SELECT example_id, weights, embedding
FROM (
    SELECT example_id, unnest(['[CLS]'] || regexp_extract_all(lower(text), '[\pL\pN]+')[:510] || ['[SEP]']) AS word
    FROM (SELECT DISTINCT example_id, text FROM train_examples WHERE text IS NOT NULL)
)
JOIN model_vocab ON token = CASE WHEN word IN (SELECT token FROM model_vocab) THEN word ELSE '[UNK]' END
"""

_LOGIT_SUMS = ", ".join(
    f"sum(weights[{i}]) AS {class_column('logit', c)}" for i, c in enumerate(CLASSES, 1)
)
EXAMPLE_LOGITS_SQL = (
    f"SELECT example_id, {_LOGIT_SUMS} FROM ({EXAMPLE_TOKENS_SQL}) GROUP BY ALL"
)

# One row per logit, with its sigmoid and softmax scores. Outputs with any non-finite logit are excluded.
LOGIT_SCORES_SQL = """
SELECT *, 1 / (1 + exp(-logit)) AS sigmoid,
    exp(logit - top) / sum(exp(logit - top)) OVER (PARTITION BY example_id, model_id) AS softmax
FROM (
    SELECT example_id, model_id, len(logits) AS n_logits, list_max(logits) AS top,
        unnest(logits) AS logit, unnest(range(len(logits)))::INTEGER AS logit_index
    FROM (SELECT DISTINCT * FROM model_outputs)
    WHERE len(list_filter(logits, lambda x: isfinite(x))) = len(logits)
)
"""

SIGMOID_SCORES_SQL = f"SELECT example_id, model_id, logit_index, sigmoid AS score FROM ({LOGIT_SCORES_SQL})"
SOFTMAX_SCORES_SQL = f"SELECT example_id, model_id, logit_index, softmax AS score FROM ({LOGIT_SCORES_SQL})"

_CONFIGURED_SCORES = f"""
SELECT *, class_labels[logit_index + 1] AS class_name,
    CASE
        WHEN problem_type = 'multi_label_classification' OR len(class_labels) = 1 THEN 'sigmoid'
        WHEN problem_type = 'single_label_classification' OR len(class_labels) > 1 THEN 'softmax'
        ELSE coalesce(function_to_apply, 'none')
    END AS activation,
    CASE activation WHEN 'sigmoid' THEN sigmoid WHEN 'softmax' THEN softmax WHEN 'none' THEN logit END AS score
FROM ({LOGIT_SCORES_SQL}) JOIN model_configs USING (model_id)
"""

ACTIVATED_SCORES_SQL = f"""
SELECT example_id, model_id, logit_index, activation, score FROM ({_CONFIGURED_SCORES}) WHERE score IS NOT NULL
"""

TOP_LABEL_SQL = f"""
SELECT example_id, model_id, class_name AS prediction, score
FROM ({_CONFIGURED_SCORES})
WHERE n_logits = len(class_labels)
QUALIFY row_number() OVER (PARTITION BY example_id, model_id ORDER BY score DESC, logit_index) = 1
"""

_CLASS_MEANS = ", ".join(
    f"avg(score) FILTER (class_name = '{c}') AS {class_column('prob', c)}"
    for c in CLASSES
)

CLASS_PROBABILITIES_SQL = f"""
SELECT example_id, model_id, {_CLASS_MEANS}
FROM ({_CONFIGURED_SCORES})
WHERE n_logits = len(class_labels)
GROUP BY ALL
"""

ENSEMBLE_PREDICTIONS_SQL = f"""
WITH means AS (
    SELECT example_id, class_name, avg(softmax) AS score, max(avg(softmax)) OVER (PARTITION BY example_id) AS best
    FROM ({_CONFIGURED_SCORES})
    WHERE n_logits = 5 AND len(class_labels) = 5 AND model_id IN (
        SELECT min(model_id) FROM model_configs WHERE model_name IN ('cedar', 'damson') GROUP BY model_name
    )
    GROUP BY example_id, class_name
    HAVING count(*) = 2
)
SELECT example_id,
    arg_min(class_name, list_position({CLASS_LIST}, class_name)) FILTER (score >= best - 1e-12) AS prediction,
    {_CLASS_MEANS}
FROM means
GROUP BY ALL
"""
