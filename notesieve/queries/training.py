"""Feature extraction and classifier training on the hand-labelled contexts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.models import experiments, features
from notesieve.models.experiments import (
    held_out_predictions,
    tfidf_inputs,
    word2vec_inputs,
)
from notesieve.models.trainers import train_mlp, train_svm, train_word_svm
from notesieve.models.word_vectors import WordVectors
from notesieve.operators.examples import get_examples_with_text, is_held_out
from notesieve.plans import funnel, training
from notesieve.queries.study import Study
from notesieve.sources.scratch import new_scratch_path


def tfidf_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the TF-IDF weight of every word in each context."""
    return features.tfidf_features(_load_texts(Study(spark, sf_dir)))


def word2vec_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit Word2Vec on all contexts and encode each as the mean of its word vectors."""
    texts = _load_texts(Study(spark, sf_dir))
    return (
        WordVectors.fit(texts, "example_id")
        .encode(texts)
        .withColumnRenamed("n_tokens", "n_known")
    )


def encoder_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the encoder embedding of each context."""
    study = Study(spark, sf_dir)
    return study.model().encode(_load_texts(study))


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build four feature sets per context: the embedding alone, with the term, with the template, and with both."""
    study = Study(spark, sf_dir)
    encoded = study.model().encode(
        get_examples_with_text(study.table("train_examples").drop("label"))
    )
    return features.FeatureBlocks.index(encoded, ~is_held_out()).sparse_rows()


def train_svm_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an SVM on TF-IDF vectors and return held-out predictions."""
    inputs = tfidf_inputs(_load_examples(Study(spark, sf_dir)))
    return held_out_predictions(inputs, train_word_svm).drop("probabilities")


def train_svm_word2vec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an SVM on Word2Vec embeddings and return held-out predictions."""
    inputs = word2vec_inputs(_load_examples(Study(spark, sf_dir)))
    return held_out_predictions(inputs, train_svm).drop("probabilities")


def train_svm_encoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an SVM on encoder embeddings and return held-out predictions."""
    return held_out_predictions(_encode_examples(Study(spark, sf_dir)), train_svm).drop(
        "probabilities"
    )


def train_mlp_word2vec(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP on Word2Vec embeddings and return held-out predictions."""
    return held_out_predictions(
        word2vec_inputs(_load_examples(Study(spark, sf_dir))), train_mlp
    )


def train_mlp_encoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train an MLP on encoder embeddings and return held-out predictions."""
    return held_out_predictions(_encode_examples(Study(spark, sf_dir)), train_mlp)


def train_ensemble(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return held-out predictions from the averaged scores of the encoder SVM and the Word2Vec MLP."""
    study = Study(spark, sf_dir)
    predictions = experiments.ensemble_predictions(_load_examples(study), study.model())
    return predictions.select(
        "example_id", "label", "prediction", "svm_probs", "mlp_probs"
    )


def tune_word_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fine-tune the study's word-weight classifier on the training split, save it and return held-out predictions."""
    return training.finetune_job(
        spark,
        *_get_example_and_encoder_paths(spark, sf_dir),
        new_scratch_path(spark, "classifier"),
    )


def cross_validate_svm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of the encoder SVM and return out-of-fold predictions."""
    output_path = new_scratch_path(spark, "cross-validation")
    predictions = training.cross_validation_job(
        spark, *_get_example_and_encoder_paths(spark, sf_dir), output_path
    )
    return predictions.select("example_id", "fold", "label", "prediction")


def model_comparison_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the accuracy and macro F1 of seven models on the same held-out examples."""
    examples_path, model_path = _get_example_and_encoder_paths(spark, sf_dir)
    return training.model_comparison_job(
        spark, examples_path, model_path, model_path, new_scratch_path(spark, "models")
    )


def feature_set_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate whether adding the term and template type to the embedding improves the classifier."""
    output_path = new_scratch_path(spark, "feature-sets")
    return training.feature_set_comparison_job(
        spark, *_get_example_and_encoder_paths(spark, sf_dir), output_path
    )


def train_and_classify_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a classifier on all labelled contexts, then load it to classify every mention."""
    study = Study(spark, sf_dir)
    model_path = new_scratch_path(spark, "classifier")
    training.train_classifier_job(spark, study.path("train_examples"), model_path)
    notes_path = study.path("notes")
    lexicon_path = study.path("lexicon_rules")
    predictions = funnel.classify_notes(
        spark,
        notes_path,
        lexicon_path,
        model_path,
        new_scratch_path(spark, "predictions"),
    )
    return predictions.select("doc_id", "sent_num", "prediction")


def _load_texts(study: Study) -> DataFrame:
    return get_examples_with_text(
        study.table("train_examples").select("example_id", "text")
    )


def _load_examples(study: Study) -> DataFrame:
    return experiments.prepare_examples(
        study.table("train_examples").drop("term", "template_type")
    )


def _encode_examples(study: Study) -> DataFrame:
    return experiments.encode_examples(_load_examples(study), study.model())


def _get_example_and_encoder_paths(spark: SparkSession, sf_dir: str) -> tuple[str, str]:
    study = Study(spark, sf_dir)
    return study.path("train_examples"), study.path("model_vocab")
