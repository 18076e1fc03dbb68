"""Five-class MLlib trainers over examples with ``example_id``, ``label`` and a ``features`` vector."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, nullcontext
from threading import BoundedSemaphore
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.classes import CLASSES
from notesieve.models.features import nominal_metadata
from notesieve.operators.partitioning import (
    repartition_deterministically,
    training_task_count,
)
from notesieve.sources.scratch import materialize

Item = TypeVar("Item")
Result = TypeVar("Result")
Trainer = Callable[[DataFrame], PipelineModel]

# Minimum and maximum examples per task. Every iteration is a Spark job, so tiny tasks only add overhead.
_LINEAR_ROWS_PER_TASK = (10_000, 200_000)
_NETWORK_ROWS_PER_TASK = (1_000, 50_000)

# Each MLlib fit caches its own copy of the examples and reads it in every iteration. Fits on more rows than
# this run two at a time, which keeps the cores busy without evicting each other's cached data.
_LARGE_FIT_ROWS = 200_000
_LARGE_FIT_SEMAPHORE = BoundedSemaphore(2)


def train_svm(
    examples: DataFrame,
    regularization: float = 0.01,
    iterations: int = 20,
    standardize: bool = True,
) -> PipelineModel:
    """Train a one-vs-rest linear SVM for each class.

    MLlib's ``OneVsRest`` is not used because its Python model scores row by row in Python.
    """
    training, fit_limiter = _prepare_training_set(examples, _LINEAR_ROWS_PER_TASK)

    def fit_class(class_index: int) -> LinearSVCModel:
        target = (
            (F.col("label") == CLASSES[class_index])
            .cast("double")
            .alias("target", metadata=nominal_metadata(2))
        )
        estimator = LinearSVC(
            labelCol="target",
            rawPredictionCol=f"_raw_{class_index}",
            predictionCol="",
            regParam=regularization,
            maxIter=iterations,
            standardization=standardize,
        )
        with fit_limiter:
            return estimator.fit(training.select("features", target))

    return PipelineModel(
        fit_concurrently(examples.sparkSession, fit_class, range(len(CLASSES)))
    )


def train_word_svm(examples: DataFrame) -> PipelineModel:
    """Run :func:`train_svm` on TF-IDF vectors, skipping standardization because it would let rare words dominate."""
    return train_svm(examples, regularization=0.0003, iterations=30, standardize=False)


def train_mlp(
    examples: DataFrame, hidden: tuple[int, ...] = (200,), iterations: int = 30
) -> PipelineModel:
    """Train a multilayer perceptron on standardized features, with the given ``hidden`` layer sizes."""
    training, fit_limiter = _prepare_training_set(examples, _NETWORK_ROWS_PER_TASK)
    network = MultilayerPerceptronClassifier(
        featuresCol="_scaled",
        labelCol="target",
        rawPredictionCol="_raw",
        probabilityCol="",
        predictionCol="",
        layers=[len(training.first().features), *hidden, len(CLASSES)],
        maxIter=iterations,
        seed=1,
    )
    scaler = StandardScaler(inputCol="features", outputCol="_scaled", withMean=True)
    with fit_limiter:
        return Pipeline(stages=[scaler, network]).fit(
            training.select("features", _class_index())
        )


def train_softmax_head(
    examples: DataFrame, regularization: float = 0.001, iterations: int = 40
) -> PipelineModel:
    """Train a sequence classification head: a single linear layer with cross-entropy loss."""
    training, fit_limiter = _prepare_training_set(examples, _LINEAR_ROWS_PER_TASK)
    head = LogisticRegression(
        labelCol="target",
        rawPredictionCol="_raw",
        probabilityCol="",
        predictionCol="",
        family="multinomial",
        regParam=regularization,
        maxIter=iterations,
    )
    with fit_limiter:
        return PipelineModel([head.fit(training.select("features", _class_index()))])


def with_logits(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a trained model's raw predictions as ``logits`` in class order; for an SVM these are its margins."""
    svm_models = [stage for stage in model.stages if isinstance(stage, LinearSVCModel)]
    margins = [vector_to_array(svm.getRawPredictionCol())[1] for svm in svm_models]
    logits = (
        F.array(*margins)
        if svm_models
        else vector_to_array(model.stages[-1].getRawPredictionCol())
    )
    return model.transform(df).select(*df.columns, logits.alias("logits"))


def fit_concurrently(
    spark: SparkSession, fit: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent fits concurrently, since a single fit leaves cores idle between iterations."""
    items = list(items)
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), item) for item in items
        ]
        return [future.result() for future in futures]


def _prepare_training_set(
    examples: DataFrame, rows_per_task: tuple[int, int]
) -> tuple[DataFrame, AbstractContextManager]:
    """Return the training set and a context manager that limits the concurrency of large fits.

    The examples are partitioned deterministically and materialized, so executor loss cannot change their layout.
    """
    n_examples = examples.count()
    if not n_examples:
        raise ValueError("there are no labelled examples to train on")
    n_tasks = training_task_count(n_examples, *rows_per_task)
    training = materialize(
        repartition_deterministically(
            examples.select("example_id", "label", "features"), "example_id", n_tasks
        )
    )
    return training, (
        _LARGE_FIT_SEMAPHORE if n_examples > _LARGE_FIT_ROWS else nullcontext()
    )


def _class_index() -> Column:
    index = F.array_position(F.lit(list(CLASSES)), F.col("label")) - 1
    return index.cast("double").alias("target", metadata=nominal_metadata(len(CLASSES)))
