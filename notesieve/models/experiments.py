"""Train candidate models on a split of the labelled examples and predict on the held-out set.

``examples`` is the output of :func:`prepare_examples`. Held-out examples are excluded from all fitting, including
vocabulary building. Predictions have the columns ``example_id``, ``label``, ``prediction`` and ``probabilities``.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.classes import CLASSES, class_column
from notesieve.functions.expressions import evaluate_once
from notesieve.functions.scores import argmax_label, softmax_scores
from notesieve.models.features import (
    FEATURE_SETS,
    FeatureBlocks,
    encoder_vectors,
    fit_tfidf,
    with_words,
)
from notesieve.models.interfaces import Classifier, Encoder
from notesieve.models.trainers import (
    Trainer,
    fit_concurrently,
    train_mlp,
    train_svm,
    train_word_svm,
    with_logits,
)
from notesieve.models.word_vectors import WordVectors
from notesieve.operators.examples import (
    N_FOLDS,
    fold,
    is_held_out,
    get_labelled_examples,
)
from notesieve.operators.scoring import predict
from notesieve.sources.scratch import materialize


def prepare_examples(train_examples: DataFrame) -> DataFrame:
    """Materialize the labelled examples to shared storage, since every model reads them several times."""
    examples = materialize(get_labelled_examples(train_examples))
    if examples.isEmpty():
        raise ValueError("there are no labelled examples to train on")
    return examples


def tfidf_inputs(examples: DataFrame) -> DataFrame:
    """Return all examples with TF-IDF ``features`` fitted on the training split."""
    tokenized = with_words(_select_example_columns(examples))
    return (
        fit_tfidf(tokenized.filter(~is_held_out()))
        .transform(tokenized)
        .select("example_id", "doc_id", "label", "features")
    )


def word2vec_inputs(examples: DataFrame) -> DataFrame:
    """Return all examples with their mean Word2Vec vector as ``features``."""
    return encode_examples(
        examples, WordVectors.fit(examples.filter(~is_held_out()), "example_id")
    )


def encode_examples(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Return all examples with their embedding as ``features``."""
    return materialize(encoder_vectors(_select_example_columns(examples), encoder))


def held_out_predictions(
    inputs: DataFrame, trainer: Trainer, held_out: Column | None = None
) -> DataFrame:
    """Classify the ``held_out`` examples (the first fold by default) with a model trained on the rest."""
    held_out = is_held_out() if held_out is None else held_out
    scored = with_logits(inputs.filter(held_out), trainer(inputs.filter(~held_out)))
    with_probabilities = scored.select(
        "example_id",
        "label",
        evaluate_once(softmax_scores(F.col("logits"))).alias("probabilities"),
    )
    prediction = argmax_label(F.col("probabilities"), CLASSES).alias("prediction")
    return with_probabilities.select("example_id", "label", prediction, "probabilities")


def average_predictions(
    svm_predictions: DataFrame, mlp_predictions: DataFrame
) -> DataFrame:
    """Ensemble two models by averaging their probabilities, keeping the originals as ``svm_probs`` and ``mlp_probs``."""
    joined = svm_predictions.select(
        "example_id", "label", F.col("probabilities").alias("svm_probs")
    ).join(
        mlp_predictions.select("example_id", F.col("probabilities").alias("mlp_probs")),
        "example_id",
    )
    mean_probs = F.zip_with(
        "svm_probs", "mlp_probs", lambda svm_prob, mlp_prob: (svm_prob + mlp_prob) / 2
    )
    return joined.withColumns(
        {"prediction": argmax_label(mean_probs, CLASSES), "probabilities": mean_probs}
    )


def ensemble_predictions(examples: DataFrame, encoder: Encoder) -> DataFrame:
    """Ensemble an SVM trained on the encoder's embeddings with an MLP trained on Word2Vec embeddings."""
    fit_functions = [
        lambda: held_out_predictions(encode_examples(examples, encoder), train_svm),
        lambda: held_out_predictions(word2vec_inputs(examples), train_mlp),
    ]
    return average_predictions(
        *fit_concurrently(examples.sparkSession, lambda fit: fit(), fit_functions)
    )


def compare_models(
    examples: DataFrame, encoder: Encoder, classifier: Classifier
) -> DataFrame:
    """Return held-out predictions for the seven candidate models, identified by the ``model`` column."""
    spark = examples.sparkSession
    featurizers = [
        tfidf_inputs,
        word2vec_inputs,
        lambda df: encode_examples(df, encoder),
    ]
    tfidf, word2vec, encoded = fit_concurrently(
        spark, lambda featurize: featurize(examples), featurizers
    )
    candidates = {
        "tfidf_svm": (tfidf, train_word_svm),
        "word2vec_svm": (word2vec, train_svm),
        "encoder_svm": (encoded, train_svm),
        "word2vec_mlp": (word2vec, train_mlp),
        "encoder_mlp": (encoded, train_mlp),
    }
    predictions = fit_concurrently(
        spark, lambda candidate: held_out_predictions(*candidate), candidates.values()
    )
    results = dict(zip(candidates, predictions))
    results["ensemble"] = average_predictions(
        results["encoder_svm"], results["word2vec_mlp"]
    )
    results["sequence_classifier"] = classifier_predictions(
        examples.filter(is_held_out()), classifier
    )
    return _union_results(results, "model")


def classifier_predictions(examples: DataFrame, classifier: Classifier) -> DataFrame:
    """Return predictions from a pretrained classifier."""
    probabilities = F.array(*(class_column("prob", label) for label in CLASSES)).alias(
        "probabilities"
    )
    return predict(_select_example_columns(examples), classifier).select(
        "example_id", "label", "prediction", probabilities
    )


def compare_feature_sets(
    examples: DataFrame, encoder: Encoder, trainer: Trainer = train_svm
) -> DataFrame:
    """Return held-out predictions for each ``feature_set``, using the same trainer for all of them."""
    blocks = FeatureBlocks.index(encoder.encode(examples), ~is_held_out())
    predictions = fit_concurrently(
        examples.sparkSession,
        lambda name: held_out_predictions(blocks.vectors(name), trainer),
        FEATURE_SETS,
    )
    return _union_results(dict(zip(FEATURE_SETS, predictions)), "feature_set")


def cross_validate(
    inputs: DataFrame, trainer: Trainer = train_svm, n_folds: int = N_FOLDS
) -> DataFrame:
    """Return the out-of-fold prediction for every example, along with its ``fold``."""
    predictions = fit_concurrently(
        inputs.sparkSession,
        lambda i: held_out_predictions(inputs, trainer, fold(n_folds) == i),
        range(n_folds),
    )
    return _union_results(dict(enumerate(predictions)), "fold")


def _select_example_columns(examples: DataFrame) -> DataFrame:
    return examples.select("example_id", "doc_id", "label", "text")


def _union_results(
    results: Mapping[str | int, DataFrame], key_column: str
) -> DataFrame:
    columns = ["example_id", "label", "prediction", "probabilities"]
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(key).alias(key_column), *columns)
            for key, df in results.items()
        ),
    )
