"""Test features against brute-force reference implementations and evaluate models on held-out accuracy."""

from collections import Counter
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.models import experiments
from notesieve.models.features import FEATURE_SETS, FeatureBlocks
from notesieve.models.trainers import (
    train_mlp,
    train_softmax_head,
    train_svm,
    train_word_svm,
)
from notesieve.models.word_vectors import (
    WordVectors,
    find_nearest_words,
    find_similar_terms,
)
from notesieve.operators.examples import get_examples_with_text, is_held_out
from notesieve.plans.training import model_comparison_job
from notesieve.queries import training
from notesieve.queries.study import Study
from notesieve.sources.e_cigarette import e_cigarette_lexicon
from notesieve.sources.frames import create_small_dataframe
from notesieve.sources.tables import read_table
from tests.brute_force import group_by, softmax, words
from tests.helpers import assert_rows_equal, create_notes_df


def held_out(study):
    return [example for example in study.labelled if example.doc_id % 5 == 0]


def compute_majority_class_fraction(examples):
    return max(Counter(example.label for example in examples).values()) / len(examples)


def accuracy(rows):
    return mean(row.label == row.prediction for row in rows)


def build_feature_vectors(study):
    def get_category(example, block):
        raw_value = getattr(example, block)
        return (
            raw_value.lower().strip(" ") if block == "term" and raw_value else raw_value
        )

    train_set = [example for example in study.examples if example.doc_id % 5]
    vocab = {
        block: sorted({get_category(e, block) for e in train_set} - {None})
        for block in ("term", "template_type")
    }
    return {
        (example.example_id, name): study.encoding(example.text)
        + [
            float(get_category(example, block) == category)
            for block in blocks
            for category in vocab[block]
        ]
        for example in study.examples
        for name, blocks in FEATURE_SETS.items()
    }


@pytest.fixture(scope="module")
def small_examples(spark, awkward):
    return experiments.prepare_examples(
        Study(spark, awkward.folder).table("train_examples")
    )


def test_assemble_features(spark, study):
    expected = [
        (
            *key,
            len(vector),
            [i for i, value in enumerate(vector) if value],
            [value for value in vector if value],
        )
        for key, vector in build_feature_vectors(study).items()
    ]
    assert_rows_equal(training.assemble_features(spark, study.folder), expected)


def test_trainer_feature_vectors_match_reference(spark, awkward):
    study = Study(spark, awkward.folder)
    name = "embedding_term_template"
    encoded_df = study.model().encode(
        get_examples_with_text(study.table("train_examples"))
    )
    vectors = FeatureBlocks.index(encoded_df, ~is_held_out()).vectors(name).collect()
    expected = [
        (key[0], vector)
        for key, vector in build_feature_vectors(awkward).items()
        if key[1] == name
    ]
    assert_rows_equal(
        [(row.example_id, row.features.toArray().tolist()) for row in vectors], expected
    )


def test_word2vec_features(spark, given):
    word_counts = Counter(
        word for example in given.examples for word in words(example.text)
    )
    result = {
        row.example_id: row
        for row in training.word2vec_features(spark, given.folder).collect()
    }
    assert len(result) == len(given.examples)
    for example in given.examples:
        row = result[example.example_id]
        assert row.n_known == sum(
            word_counts[word] >= 5 for word in words(example.text)
        )
        assert len(row.features) == 100 and np.isfinite(row.features).all()
        assert any(row.features) == (row.n_known > 0)
    embedded_examples = [
        example for example in given.labelled if result[example.example_id].n_known
    ]
    labels = np.array([example.label for example in embedded_examples])
    vectors = np.array(
        [result[example.example_id].features for example in embedded_examples]
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_indices = (vectors @ vectors.T - 2 * np.eye(len(embedded_examples))).argmax(
        axis=1
    )
    assert (labels[nearest_indices] == labels).mean() > (
        labels[:, None] == labels
    ).mean() + 0.1


def test_mean_vector_ignores_oov_words_order_and_case(spark, small_examples):
    vectors = WordVectors.fit(small_examples, "example_id", size=4)
    embeddings = dict(vectors.table().collect())
    mean_vector = ((np.array(embeddings["vape"]) * 2 + embeddings["quit"]) / 3).tolist()
    encoded_df = vectors.encode(
        create_notes_df(spark, "vape quit vape", "QUIT zzz vape vape", "zzz")
    )
    assert_rows_equal(
        encoded_df, [(1, 3, mean_vector), (2, 3, mean_vector), (3, 0, [0.0] * 4)]
    )


def test_empty_vocabulary_yields_zero_vectors_and_no_similar_terms(spark):
    notes = create_notes_df(spark, "one vape", "")
    assert_rows_equal(
        WordVectors.fit(notes, "doc_id", size=2).encode(notes),
        [(1, 0, [0.0, 0.0]), (2, 0, [0.0, 0.0])],
    )
    assert find_similar_terms(notes, e_cigarette_lexicon()).isEmpty()


def test_nearest_words_are_exact_over_several_passes(spark):
    embeddings = {
        f"w{i:02d}": vector
        for i, vector in enumerate(np.random.default_rng(0).normal(size=(40, 3)))
    }
    seeds = list(embeddings)[:5]
    rows = [
        (word, vector.tolist(), word in seeds) for word, vector in embeddings.items()
    ]
    vectors = create_small_dataframe(
        spark, rows, "word string, vector array<double>, in_lexicon boolean"
    ).repartition(3)
    unit_vectors = {
        word: vector / np.linalg.norm(vector) for word, vector in embeddings.items()
    }
    expected = []
    for seed in seeds:
        top_k = sorted(
            (-float(unit_vectors[seed] @ unit_vectors[word]), word)
            for word in embeddings
            if word != seed
        )[:4]
        expected += [
            (seed, rank, word, -cosine, word in seeds)
            for rank, (cosine, word) in enumerate(top_k, start=1)
        ]
    assert_rows_equal(find_nearest_words(vectors, 4, seeds_per_pass=2), expected)


@pytest.mark.parametrize(
    ("query", "lead"),
    [
        (training.train_svm_tfidf, 0.3),
        (training.train_svm_word2vec, 0.1),
        (training.train_svm_encoder, 0.2),
        (training.train_mlp_word2vec, 0.1),
        (training.train_mlp_encoder, 0.2),
        (training.train_ensemble, 0.1),
    ],
)
def test_models_outperform_majority_class_baseline(spark, given, query, lead):
    result = query(spark, given.folder).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(example.example_id, example.label) for example in held_out(given)],
    )
    assert accuracy(result) >= compute_majority_class_fraction(result) + lead
    for row in result:
        if distributions := row[3:]:
            assert (
                np.sum(distributions, axis=1) == pytest.approx(1)
                and np.min(distributions) >= 0
            )
            assert row.prediction == CLASSES[np.mean(distributions, axis=0).argmax()]


def test_finetuning_improves_on_the_pretrained_model(spark, given):
    result = training.tune_word_weights(spark, given.folder).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(example.example_id, example.label) for example in held_out(given)],
    )
    assert accuracy(result) >= compute_majority_class_fraction(result) + 0.2
    base_probs = [
        softmax(given.logits(example.text))[CLASSES.index(example.label)]
        for example in held_out(given)
    ]
    finetuned_probs = [row.probabilities[CLASSES.index(row.label)] for row in result]
    assert np.log(finetuned_probs).mean() > np.log(base_probs).mean()


def test_model_comparison_metrics_match_saved_predictions(spark, given, tmp_path):
    model_path = given.path("model_vocab")
    metrics = model_comparison_job(
        spark, given.path("train_examples"), model_path, model_path, str(tmp_path)
    )
    predictions_by_model = group_by(
        read_table(spark, f"{tmp_path}/predictions").collect(), lambda row: row.model
    )
    n_test, expected = len(held_out(given)), []
    for name, rows in predictions_by_model.items():
        true_positives = Counter(
            row.label for row in rows if row.label == row.prediction
        )
        actual_plus_predicted = Counter(
            label for row in rows for label in (row.label, row.prediction)
        )
        macro_f1 = mean(
            2 * true_positives[label] / max(actual_plus_predicted[label], 1)
            for label in CLASSES
        )
        expected.append(
            (name, len(given.labelled) - n_test, n_test, accuracy(rows), macro_f1)
        )
        assert accuracy(rows) >= compute_majority_class_fraction(rows) + 0.1
    assert len(expected) == 7
    assert_rows_equal(metrics, expected)
    n_rejected = len(given.rows("train_examples", "example_id")) - len(given.labelled)
    assert read_table(spark, f"{tmp_path}/rejected").count() == n_rejected


def test_feature_set_comparison(spark, given):
    result = training.feature_set_comparison(spark, given.folder).collect()
    test_set = held_out(given)
    split_sizes = (len(given.labelled) - len(test_set), len(test_set))
    assert_rows_equal(
        [row[:3] for row in result], [(name, *split_sizes) for name in FEATURE_SETS]
    )
    assert (
        min(row.accuracy for row in result)
        >= compute_majority_class_fraction(test_set) + 0.2
    )


def test_cross_validation(spark, given, caplog):
    with caplog.at_level("INFO", "notesieve"):
        result = training.cross_validate_svm(spark, given.folder).collect()
    assert_rows_equal(
        [row[:3] for row in result],
        [(e.example_id, e.doc_id % 5, e.label) for e in given.labelled],
    )
    assert accuracy(result) >= compute_majority_class_fraction(result) + 0.2
    assert caplog.text.count(": accuracy 0.") == 5


def test_trained_model_mostly_agrees_with_pretrained_model(spark, given):
    result = {
        row[:2]: row.prediction
        for row in training.train_and_classify_notes(spark, given.folder).collect()
    }
    assert set(result) == {instance.key for instance in given.instances}
    assert (
        mean(
            result[instance.key] == instance.prediction for instance in given.instances
        )
        >= 0.6
    )
    for same_text_instances in group_by(
        given.instances, lambda instance: instance.text
    ).values():
        assert len({result[instance.key] for instance in same_text_instances}) == 1


def test_predictions_are_invariant_to_held_out_labels_and_text_case(
    spark, small_examples
):
    label = F.when(is_held_out(), "Irrelevant").otherwise(F.col("label"))
    perturbed_df = small_examples.withColumns(
        {"label": label, "text": F.upper("text")}
    ).repartition(3)
    original_predictions, perturbed_predictions = (
        experiments.held_out_predictions(
            experiments.tfidf_inputs(examples), train_word_svm
        ).drop("label")
        for examples in (small_examples, perturbed_df)
    )
    assert_rows_equal(original_predictions, perturbed_predictions)


@pytest.mark.parametrize("trainer", [train_svm, train_mlp, train_softmax_head])
def test_trainers_handle_classes_missing_from_training_set(
    spark, awkward, small_examples, trainer
):
    two_class_df = small_examples.filter(F.col("label").isin(*CLASSES[:2]))
    inputs = experiments.encode_examples(
        two_class_df, Study(spark, awkward.folder).model()
    )
    result = experiments.held_out_predictions(inputs, trainer).collect()
    assert accuracy(result) > 0.8
    assert {len(row.probabilities) for row in result} == {len(CLASSES)}


def test_empty_training_set_raises(spark, awkward, small_examples):
    inputs = experiments.encode_examples(
        small_examples.limit(0), Study(spark, awkward.folder).model()
    )
    with pytest.raises(ValueError, match="no labelled examples"):
        train_svm(inputs)
