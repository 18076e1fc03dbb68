"""Streaming jobs that run over the study's files until all available data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from notesieve.operators.usage import patient_status
from notesieve.queries.study import Study
from notesieve.sources.frames import has_few_splits
from notesieve.sources.scratch import new_scratch_path
from notesieve.streaming import jobs
from notesieve.streaming.micro_batches import TriggerConfig


def stream_regex_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run steps 1 and 2 on the note stream, appending each candidate exactly once."""
    args = _build_note_stream_args(
        Study(spark, sf_dir), "search_terms", "lexicon_rules"
    )
    return jobs.stream_candidates(spark, *args).result()


def stream_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run steps 3 and 4 on the note stream, appending each prediction exactly once."""
    args = _build_note_stream_args(Study(spark, sf_dir), "lexicon_rules", "model_vocab")
    return jobs.stream_predictions(spark, *args).result()


def stream_daily_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain daily counts of all notes and those passing each filter, including late-arriving notes."""
    args = _build_note_stream_args(
        Study(spark, sf_dir), "search_terms", "lexicon_rules"
    )
    return jobs.stream_daily_funnel(spark, *args).result()


def stream_patient_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each patient's latest usage status as notes arrive out of order."""
    args = _build_note_stream_args(Study(spark, sf_dir), "lexicon_rules", "model_vocab")
    return patient_status(jobs.stream_patient_history(spark, *args).result())


def stream_edit_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply a stream of note updates and deletes to the candidates table."""
    study = Study(spark, sf_dir)
    input_paths = (
        study.path("notes"),
        study.stream_path("note_edits"),
        study.path("lexicon_rules"),
    )
    return jobs.stream_edited_candidates(
        spark, *input_paths, *_new_table_and_checkpoint_paths(spark)
    ).result()


def _build_note_stream_args(study: Study, *static_tables: str) -> tuple:
    trigger = TriggerConfig(spread=has_few_splits(study.table("notes")))
    return (
        study.stream_path("notes"),
        *map(study.path, static_tables),
        *_new_table_and_checkpoint_paths(study.spark),
        trigger,
    )


def _new_table_and_checkpoint_paths(spark: SparkSession) -> tuple[str, str]:
    base_path = new_scratch_path(spark, "stream")
    return f"{base_path}/table", f"{base_path}/checkpoint"
