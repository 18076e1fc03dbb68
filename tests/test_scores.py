"""Example-based tests for activation functions and ensembles."""

import pytest
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.functions.scores import argmax_label, sigmoid_scores, softmax_scores
from notesieve.models.vocabulary import VocabularyModel
from notesieve.operators import scoring
from notesieve.queries.study import Study
from notesieve.sources import schemas
from notesieve.sources.frames import create_small_dataframe
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(
    ("logits", "softmax", "sigmoid", "label"),
    [
        (
            [-1, 0, 0.5, 0, 3],
            [0.015263, 0.04149, 0.068406, 0.04149, 0.833351],
            [0.268941, 0.5, 0.622459, 0.5, 0.952574],
            "Former-User",
        ),
        ([0, 0, 0, 0, 0], [0.2] * 5, [0.5] * 5, "Active-User"),
        (
            [999, 1000, 1000, 0, -1000],
            [0.155362, 0.422319, 0.422319, 0, 0],
            [1, 1, 1, 0.5, 0],
            "Usage-Unknown",
        ),
    ],
)
def test_activations(spark, logits, softmax, sigmoid, label):
    logits_col = F.lit([float(logit) for logit in logits])
    row = (
        spark.range(1)
        .select(
            softmax_scores(logits_col),
            sigmoid_scores(logits_col),
            argmax_label(logits_col, CLASSES),
        )
        .first()
    )
    assert tuple(row) == (
        pytest.approx(softmax, abs=1e-6),
        pytest.approx(sigmoid, abs=1e-6),
        label,
    )


def test_unknown_activations_are_reported(spark, awkward, caplog):
    outputs_df, configs_df = map(
        Study(spark, awkward.folder).table, ("model_outputs", "model_configs")
    )
    scoring.apply_activation(outputs_df, configs_df)
    assert "model 7 has the unknown activation 'Sigmoid'" in caplog.text
    with pytest.raises(ValueError, match="model 7"):
        scoring.apply_activation(outputs_df, configs_df, strict=True)
    with pytest.raises(ValueError, match="tanh"):
        scoring.override_activation(outputs_df, "tanh")


def test_weighted_ensemble(spark, awkward):
    confident_logits = [1000.0, 0.0, 0.0, 0.0, 0.0]
    outputs_df = create_small_dataframe(
        spark,
        [(1, 1, confident_logits), (1, 2, confident_logits)],
        schemas.MODEL_OUTPUTS,
    )
    configs_df = Study(spark, awkward.folder).table("model_configs")
    result_df = scoring.ensemble_predictions(
        outputs_df, configs_df, {"cedar": 1, "damson": 3}
    )
    assert_rows_equal(result_df, [(1, "Former-User", 0.25, 0.0, 0.0, 0.0, 0.75)])


def test_vocabulary_requires_special_tokens(spark, awkward):
    with pytest.raises(ValueError, match=r"lacks \[UNK\]"):
        VocabularyModel(
            Study(spark, awkward.folder).table("model_vocab").filter("token != '[UNK]'")
        )
