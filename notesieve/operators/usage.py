"""Aggregate classified instances into note-, patient- and population-level usage status.

``labelled`` has one row per instance with ``doc_id``, ``sent_num`` and ``prediction``, plus
``patient_id``, ``note_time`` and ``template_type`` where required. No function moves all of a patient's
rows to one partition, because a catch-all chart can hold a large share of all notes and cause skew.
Predictions outside the five usage classes raise an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from notesieve.classes import (
    ACTIVE_USER,
    FORMER_USER,
    IRRELEVANT,
    NON_USER,
    USAGE_UNKNOWN,
)
from notesieve.functions.expressions import safe_divide
from notesieve.operators.partitioning import with_row_number

# Classes that establish e-cigarette usage status, and all classes in descending order of precedence.
DEFINITE_CLASSES = (ACTIVE_USER, FORMER_USER, NON_USER)
PRECEDENCE = (*DEFINITE_CLASSES, USAGE_UNKNOWN, IRRELEVANT)

PATIENT_HISTORY = (
    "patient_id bigint, note_time timestamp_ntz, doc_id bigint, sent_num int, status string,"
    " n_instances bigint, ever_used boolean"
)

_SECONDS_PER_DAY = 86_400


def note_status(labelled: DataFrame) -> DataFrame:
    """Return each note's highest-precedence class and flag notes with conflicting predictions."""
    has_label = {label: F.bool_or(F.col("prediction") == label) for label in PRECEDENCE}
    return (
        _validate_predictions(labelled)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_instances"),
            F.coalesce(
                *(F.when(has_label[label], label) for label in PRECEDENCE)
            ).alias("status"),
            (sum(has_label[label].cast("int") for label in DEFINITE_CLASSES) > 1).alias(
                "conflicting"
            ),
        )
    )


def patient_history(labelled: DataFrame) -> DataFrame:
    """Aggregate each patient's definite instances into the latest instance, a count and an ``ever_used`` flag."""
    instances = _filter_definite_predictions(labelled).select(
        "patient_id",
        "note_time",
        "doc_id",
        "sent_num",
        F.col("prediction").alias("status"),
        F.lit(1).alias("n_instances"),
        F.col("prediction").isin(ACTIVE_USER, FORMER_USER).alias("ever_used"),
    )
    return combine_histories(instances)


def combine_histories(histories: DataFrame) -> DataFrame:
    """Merge patient histories built from disjoint sets of instances. The merge is order-independent."""
    combined = histories.groupBy("patient_id").agg(
        F.max(F.struct("note_time", "doc_id", "sent_num", "status")).alias("latest"),
        F.sum("n_instances").alias("n_instances"),
        F.bool_or("ever_used").alias("ever_used"),
    )
    return combined.select("patient_id", "latest.*", "n_instances", "ever_used")


def patient_status(history: DataFrame) -> DataFrame:
    """Return each patient's latest documented status, with its source note and date."""
    status_date = F.col("note_time").cast("date").alias("status_date")
    return history.select(
        "patient_id", "status", status_date, "doc_id", "n_instances", "ever_used"
    )


def usage_transitions(labelled: DataFrame) -> DataFrame:
    """Count status transitions between each patient's consecutive notes, with the mean interval in days.

    Uses a self-join on consecutive global row numbers, because a window partitioned by patient
    would process an entire chart in one task.
    """
    last_status = F.max_by("prediction", "sent_num").alias("from_status")
    order_by = ["patient_id", "note_time", "doc_id"]
    notes = with_row_number(
        _filter_definite_predictions(labelled).groupBy(order_by).agg(last_status),
        order_by,
        "position",
    )
    next_notes = notes.select(
        "patient_id",
        (F.col("position") - 1).alias("position"),
        F.col("from_status").alias("to_status"),
        F.col("note_time").alias("next_time"),
    )
    elapsed_seconds = (
        (F.col("next_time") - F.col("note_time")).cast("decimal(24, 6)").cast("double")
    )
    return (
        notes.join(next_notes, ["patient_id", "position"])
        .groupBy("from_status", "to_status")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_distinct("patient_id").alias("n_patients"),
            (F.avg(elapsed_seconds) / _SECONDS_PER_DAY).alias("mean_days"),
        )
    )


def yearly_prevalence(
    labelled: DataFrame, notes: DataFrame, patients: DataFrame
) -> DataFrame:
    """Compute yearly active-use prevalence by age decade and sex, among patients with a note in that year."""
    patient_notes = notes.select(
        "patient_id", "note_time", F.lit(False).alias("active")
    )
    is_active = (F.col("prediction") == ACTIVE_USER).alias("active")
    active_flags = _validate_predictions(labelled).select(
        "patient_id", "note_time", is_active
    )
    patient_years = (
        patient_notes.unionByName(active_flags)
        .filter(F.col("patient_id").isNotNull() & F.col("note_time").isNotNull())
        .groupBy("patient_id", F.year("note_time").alias("note_year"))
        .agg(F.bool_or("active").alias("active"))
    )
    age = F.col("note_year").cast("long") - F.col("birth_year")
    decade = (F.floor(age / 10) * 10).try_cast("int").alias("age_decade")
    groups = patient_years.join(patients, "patient_id", "left").groupBy(
        "note_year", decade, "sex"
    )
    counts = groups.agg(
        F.count("*").alias("n_patients"), F.count_if("active").alias("n_active")
    )
    return counts.withColumn("prevalence", safe_divide("n_active", "n_patients"))


def class_by_template(labelled: DataFrame) -> DataFrame:
    """Count instances and notes by template type and class, with each class's share of the template's instances."""
    counts = (
        _validate_predictions(labelled)
        .groupBy("template_type", "prediction")
        .agg(
            F.count("*").alias("n_instances"),
            F.count_distinct("doc_id").alias("n_notes"),
        )
    )
    template_total = F.sum("n_instances").over(Window.partitionBy("template_type"))
    return counts.withColumn("share", safe_divide("n_instances", template_total))


def _filter_definite_predictions(labelled: DataFrame) -> DataFrame:
    has_patient_and_time = (
        F.col("patient_id").isNotNull() & F.col("note_time").isNotNull()
    )
    return _validate_predictions(labelled).filter(
        has_patient_and_time & F.col("prediction").isin(*DEFINITE_CLASSES)
    )


def _validate_predictions(labelled: DataFrame) -> DataFrame:
    prediction = F.col("prediction")
    error = F.raise_error(F.concat(F.lit("not a usage class: "), prediction))
    return labelled.withColumn(
        "prediction", F.when(~prediction.isin(*PRECEDENCE), error).otherwise(prediction)
    )
