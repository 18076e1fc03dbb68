"""Test that streaming matches batch results regardless of input order, micro-batching, duplicates or restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from notesieve.operators.usage import patient_status
from notesieve.queries import streams
from notesieve.sources.versioned import VersionedTable
from notesieve.streaming import jobs
from notesieve.streaming.micro_batches import TriggerConfig
from tests.awkward_study import write_table
from tests.brute_force import ReferenceStudy, group_by
from tests.helpers import assert_rows_equal


def candidates(study):
    return [
        (note.doc_id, note.patient_id)
        for note in study.notes
        if note.phrases and note.matches
    ]


def predictions(study):
    return [instance.prediction_row for instance in study.instances]


def daily_counts(study):
    def get_note_counts(note):
        is_late = note.loaded_at - note.note_time > timedelta(hours=24)
        return 1, bool(note.phrases), bool(note.phrases and note.matches), is_late

    notes_by_day = group_by(
        (note for note in study.notes if note.note_time),
        lambda note: note.note_time.date(),
    )
    return [
        (day, *map(sum, zip(*map(get_note_counts, notes))))
        for day, notes in notes_by_day.items()
    ]


def edited_candidates(study):
    match_counts = [
        (note.doc_id, note.edit_id, len(study.find(note.text)))
        for note in study.current_notes
    ]
    return [row for row in match_counts if row[-1]]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_regex_filter, candidates),
        (streams.stream_predictions, predictions),
        (streams.stream_daily_funnel, daily_counts),
        (streams.stream_patient_status, ReferenceStudy.patient_statuses),
        (streams.stream_edit_upsert, edited_candidates),
    ],
)
def test_stream_over_backlog_matches_batch_result(spark, given, query, expected):
    assert_rows_equal(query(spark, given.folder), expected(given))


@pytest.mark.parametrize(
    ("job", "inputs", "streamed", "expected"),
    [
        (
            jobs.stream_candidates,
            "notes search_terms lexicon_rules",
            "notes",
            candidates,
        ),
        (
            jobs.stream_predictions,
            "notes lexicon_rules model_vocab",
            "notes",
            predictions,
        ),
        (
            jobs.stream_daily_funnel,
            "notes search_terms lexicon_rules",
            "notes",
            daily_counts,
        ),
        (
            jobs.stream_patient_history,
            "notes lexicon_rules model_vocab",
            "notes",
            ReferenceStudy.patient_statuses,
        ),
        (
            jobs.stream_edited_candidates,
            "notes note_edits lexicon_rules",
            "note_edits",
            edited_candidates,
        ),
    ],
)
def test_restart_recovers_from_failure_after_commit(
    spark, awkward, tmp_path, monkeypatch, job, inputs, streamed, expected
):
    rows = [tuple(vars(row).values()) for row in awkward.rows(streamed)]
    random.Random(3).shuffle(rows)
    source_dir = tmp_path / "inbox"
    paths = [
        str(source_dir) if name == streamed else awkward.path(name)
        for name in inputs.split()
    ]
    original_commit = VersionedTable._commit

    def run_job():
        return job(
            spark,
            *paths,
            f"{tmp_path}/table",
            f"{tmp_path}/checkpoint",
            TriggerConfig(files_per_batch=1),
        ).result()

    def commit_then_fail(table, changes, kind, tag):
        original_commit(table, changes, kind, tag)
        if tag:
            raise RuntimeError("stopped")

    write_table(source_dir / "0.parquet", streamed, rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "_commit", commit_then_fail)
        run_job()
    write_table(source_dir / "1.parquet", streamed, rows[1::3])
    write_table(source_dir / "2.parquet", streamed, rows[2::3] + rows[0::6])
    result_df = run_job()
    assert_rows_equal(
        patient_status(result_df) if job is jobs.stream_patient_history else result_df,
        expected(awkward),
    )


@pytest.mark.parametrize("job", [jobs.stream_predictions, jobs.stream_patient_history])
def test_state_store_contains_no_text(spark, awkward, tmp_path, job):
    input_paths = map(awkward.path, ("notes", "lexicon_rules", "model_vocab"))
    job(spark, *input_paths, f"{tmp_path}/table", f"{tmp_path}/checkpoint").result()
    state_df = spark.read.format("statestore").load(f"{tmp_path}/checkpoint")
    assert "string" not in state_df.schema.simpleString()
    state_keys = set(state_df.select("key.doc_id", "key.sent_num").collect())
    assert state_keys and state_keys <= {instance.key for instance in awkward.instances}
