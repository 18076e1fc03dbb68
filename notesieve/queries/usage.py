"""Usage status queries at the note, patient and population level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.operators import usage
from notesieve.queries.study import Study


def note_usage_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one usage status per note, flagging notes with conflicting predictions."""
    return usage.note_status(Study(spark, sf_dir).labelled_instances())


def patient_usage_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each patient's latest documented status and its source note."""
    labelled = Study(spark, sf_dir).labelled_instances("patient_id", "note_time")
    return usage.patient_status(usage.patient_history(labelled))


def usage_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute patient status transitions between consecutive notes: starting, quitting and relapsing."""
    return usage.usage_transitions(
        Study(spark, sf_dir).labelled_instances("patient_id", "note_time")
    )


def yearly_prevalence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the proportion of patients with documented active use, by year, age and sex."""
    study = Study(spark, sf_dir)
    labelled = study.labelled_instances("patient_id", "note_time")
    return usage.yearly_prevalence(
        labelled, study.table("notes"), study.table("patients")
    )


def class_by_template(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the class distribution per template, to distinguish boilerplate from real documentation of use."""
    return usage.class_by_template(
        Study(spark, sf_dir).labelled_instances("template_type")
    )
