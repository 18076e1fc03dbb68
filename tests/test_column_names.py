"""Tests that required columns are validated before any write and that column aliases are supported."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from notesieve.plans import training
from notesieve.sources import schemas
from notesieve.sources.schemas import MissingColumnsError
from notesieve.sources.tables import read_table, with_aliases
from notesieve.streaming import jobs as streams
from tests.helpers import assert_rows_equal
from tests.test_cli import run

ALIASES = {"doc_id": "documentsid", "row_id": "rowid", "text": "Text"}


@pytest.fixture(scope="module")
def renamed(awkward, tmp_path_factory):
    """Return a function mapping a table name to its path; a `*` prefix selects a copy with renamed columns."""
    folder = tmp_path_factory.mktemp("renamed")
    for name in "notes", "cohort", "note_edits", "train_examples":
        table = pq.read_table(awkward.path(name))
        pq.write_to_dataset(
            table.rename_columns(
                [ALIASES.get(column, column) for column in table.column_names]
            ),
            folder / name,
        )
    return lambda name: (
        str(folder / name[1:]) if name.startswith("*") else awkward.path(name)
    )


@pytest.mark.parametrize(
    ("job", "inputs", "n_outputs"),
    [
        (training.feature_set_comparison_job, "*train_examples model_vocab", 1),
        (streams.stream_candidates, "*notes search_terms lexicon_rules", 2),
        (streams.stream_predictions, "*notes lexicon_rules model_vocab", 2),
        (streams.stream_daily_funnel, "*notes search_terms lexicon_rules", 2),
        (streams.stream_patient_history, "*notes lexicon_rules model_vocab", 2),
        (streams.stream_edited_candidates, "notes *note_edits lexicon_rules", 2),
    ],
)
def test_missing_column_fails_job_before_writing(
    spark, renamed, tmp_path, job, inputs, n_outputs
):
    with pytest.raises(MissingColumnsError):
        job(
            spark,
            *map(renamed, inputs.split()),
            *(f"{tmp_path}/{i}" for i in range(n_outputs)),
        )
    assert not list(tmp_path.iterdir())


def test_stream_supports_aliases_and_fails_on_later_file_with_missing_columns(
    spark, awkward, renamed, tmp_path
):
    def start_stream(notes_path, name):
        args = (
            renamed("search_terms"),
            renamed("lexicon_rules"),
            f"{tmp_path}/{name}",
            f"{tmp_path}/{name}-checkpoint",
        )
        return streams.stream_candidates(spark, notes_path, *args)

    expected = [
        (note.doc_id, note.patient_id)
        for note in awkward.notes
        if note.phrases and note.matches
    ]
    assert_rows_equal(
        start_stream(with_aliases(renamed("*notes"), ALIASES), "aliased").result(),
        expected,
    )
    (tmp_path / "inbox").mkdir()
    for i, name in enumerate(["notes", "*notes", "notes"]):
        pq.write_table(
            pq.read_table(renamed(name)), tmp_path / "inbox" / f"{i}.parquet"
        )
    with pytest.raises(StreamingQueryException, match="has no doc_id"):
        start_stream(f"{tmp_path}/inbox", "mixed").result()


def test_schema_validation_accepts_partition_columns_and_missing_optional_columns(
    spark, tmp_path
):
    spark.sql("SELECT 7L AS doc_id, 'a' AS text").write.partitionBy("doc_id").parquet(
        f"{tmp_path}/notes"
    )
    schema = schemas.project_schema(schemas.NOTES, "text", "patient_id", "doc_id")
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/notes", schema, optional=["patient_id"]),
        [("a", None, 7)],
    )
