"""Funnel batch jobs and their pre-run and post-run checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.classes import CLASSES, class_column
from notesieve.operators import batches, cohort, funnel
from notesieve.plans import amendments, database
from notesieve.plans import funnel as funnel_jobs
from notesieve.queries.study import Study
from notesieve.sources.jdbc import Database
from notesieve.sources.ledger import import_ledger, open_ledger
from notesieve.sources.scratch import new_scratch_path

# Spark config keys that point the database queries at an external database.
DATABASE_URL_KEY = "spark.notesieve.database.url"
DATABASE_TABLE_KEY = "spark.notesieve.database.table.{}"


def keyword_search_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run step 1: build a numbered work list of notes containing a smoking or vaping keyword."""
    study = Study(spark, sf_dir)
    output_path = new_scratch_path(spark, "work-list")
    return funnel_jobs.keyword_search_job(
        spark, study.path("notes"), study.path("search_terms"), output_path
    )


def regex_filter_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run step 2 from an empty ledger: keep the cohort rows whose note matches the lexicon."""
    return _run_filter_job(Study(spark, sf_dir), new_scratch_path(spark, "ledger"))


def regex_filter_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume step 2, skipping ranges marked complete in the study's batch log."""
    study = Study(spark, sf_dir)
    return _run_filter_job(study, _create_working_ledger(study))


def record_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run step 2 in full and return its ledger, including ranges with no matches."""
    ledger = new_scratch_path(spark, "ledger")
    _run_filter_job(Study(spark, sf_dir), ledger)
    return open_ledger(spark, ledger).read()


def prediction_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run steps 3 and 4 from an empty ledger: classify every instance for each cohort row."""
    return _run_prediction_job(Study(spark, sf_dir), new_scratch_path(spark, "ledger"))


def prediction_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resume steps 3 and 4, skipping ranges marked complete in the study's batch log."""
    study = Study(spark, sf_dir)
    return _run_prediction_job(study, _create_working_ledger(study))


def classify_mentions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the funnel end to end on all notes and return the classified instances."""
    input_paths = map(
        Study(spark, sf_dir).path,
        ("notes", "search_terms", "lexicon_rules", "model_vocab"),
    )
    return funnel_jobs.classify_mentions(
        spark, *input_paths, new_scratch_path(spark, "predictions")
    ).predictions


def prediction_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write predictions for all notes, then rescore only the edited notes and upsert the results."""
    study = Study(spark, sf_dir)
    output_path = new_scratch_path(spark, "predictions")
    lexicon_path = study.path("lexicon_rules")
    model_path = study.path("model_vocab")
    funnel_jobs.classify_notes(
        spark, study.path("notes"), lexicon_path, model_path, output_path
    )
    updated = amendments.apply_edits(
        spark, study.path("note_edits"), lexicon_path, model_path, output_path
    )
    score = F.greatest(*(class_column("prob", label) for label in CLASSES))
    return updated.select("doc_id", "sent_num", "prediction", score.alias("score"))


def lexicon_backfill_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write predictions for all notes, then switch to the draft lexicon, scoring only the instances it adds."""
    output_path = new_scratch_path(spark, "predictions")
    notes, old_lexicon, new_lexicon, model = map(
        Study(spark, sf_dir).path,
        ("notes", "lexicon_rules", "lexicon_draft", "model_vocab"),
    )
    funnel_jobs.classify_notes(spark, notes, old_lexicon, model, output_path)
    updated = amendments.adopt_lexicon(
        spark, notes, old_lexicon, new_lexicon, model, output_path
    )
    return updated.select("doc_id", "sent_num", "term", "prediction", "change")


def database_range_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the cohort's notes over JDBC in parallel, partitioned by row-id range.

    If no database URL is configured, the study's tables are first loaded into an embedded database.
    """
    if url := spark.conf.get(DATABASE_URL_KEY, None):
        table_names = (
            spark.conf.get(DATABASE_TABLE_KEY.format(name), name)
            for name in ("cohort", "notes")
        )
        return database.range_scan(*map(Database(spark, url).table, table_names))
    study = Study(spark, sf_dir)
    return database.embedded_range_scan(spark, study.table("cohort"), study.notes())


def cohort_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cohort row with the reason, if any, that a run would drop it or process its note twice."""
    study = Study(spark, sf_dir)
    return cohort.validate_cohort(study.table("cohort"), study.table("notes"))


def assign_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each distinct cohort row to the row-id range that tracks it in the ledger."""
    return batches.assign_batches(
        cohort.distinct_listings(Study(spark, sf_dir).table("cohort"))
    )


def pending_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the unprocessed row-id ranges for each stage."""
    study = Study(spark, sf_dir)
    return batches.pending_batches(study.table("cohort"), study.table("batch_log"))


def batch_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the batch log entries, flagging malformed, misaligned, unused or duplicate ranges."""
    study = Study(spark, sf_dir)
    return batches.audit_ledger(study.table("batch_log"), study.table("cohort"))


def batch_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cohort rows, matching notes and instances per row-id range."""
    study = Study(spark, sf_dir)
    return batches.batch_counts(study.table("cohort"), study.notes(), study.lexicon())


def funnel_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the notes and patients remaining after each step."""
    study = Study(spark, sf_dir)
    return funnel.funnel_counts(
        study.notes("patient_id"), study.keywords(), study.lexicon()
    )


def sampled_funnel_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the size of a run by applying both filters to a 10% sample of the notes."""
    study = Study(spark, sf_dir)
    return funnel.estimate_funnel(
        study.table("notes"), study.keywords(), study.lexicon()
    )


def _create_working_ledger(study: Study) -> str:
    ledger = new_scratch_path(study.spark, "ledger")
    import_ledger(study.spark, study.path("batch_log"), ledger)
    return ledger


def _run_filter_job(study: Study, ledger: str) -> DataFrame:
    input_paths = map(study.path, ("cohort", "notes", "lexicon_rules"))
    return funnel_jobs.filter_job(
        study.spark, *input_paths, new_scratch_path(study.spark, "candidates"), ledger
    )


def _run_prediction_job(study: Study, ledger: str) -> DataFrame:
    input_paths = map(study.path, ("cohort", "notes", "lexicon_rules", "model_vocab"))
    return funnel_jobs.prediction_job(
        study.spark, *input_paths, new_scratch_path(study.spark, "predictions"), ledger
    )
