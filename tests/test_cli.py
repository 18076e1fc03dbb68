"""End-to-end tests that run jobs through the CLI."""

import json

import pytest

from notesieve.cli import COMMANDS, main
from notesieve.sources.jdbc import embedded_database
from notesieve.sources.tables import read_table
from tests.helpers import assert_rows_equal


def run(*args, **options):
    main(
        [
            *map(str, args),
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert f"notesieve {command}" in capsys.readouterr().out


def test_each_step_reads_previous_step_output(spark, awkward, tmp_path):
    cohort_path, candidates_path, predictions_path = (
        tmp_path / name for name in ("listed", "candidates", "predictions")
    )
    common_options = dict(
        notes=awkward.path("notes"),
        lexicon=awkward.path("lexicon_rules"),
        ledger=tmp_path / "ledger",
    )
    run(
        "search",
        notes=awkward.path("notes"),
        keywords=awkward.path("search_terms"),
        output=cohort_path,
    )
    run(
        "filter",
        cohort=cohort_path,
        output=candidates_path,
        range_size=20,
        **common_options,
    )
    run(
        "predict",
        cohort=candidates_path,
        model=awkward.path("model_vocab"),
        output=predictions_path,
        **common_options,
    )
    expected = [
        i.prediction_row for i in awkward.instances if i.note.phrases and i.note.matches
    ]
    assert_rows_equal(read_table(spark, str(predictions_path)).drop("row_id"), expected)
    with embedded_database(spark) as database:
        config_path = tmp_path / "database.json"
        config_path.write_text(json.dumps({"url": database.url, "connections": 2}))
        run(
            "--database",
            config_path,
            "deliver-predictions",
            source=predictions_path,
            output="db:predictions",
        )
        assert_rows_equal(database.table("predictions").read().drop("row_id"), expected)


def test_stream_stops_after_processing_available_data(spark, awkward, tmp_path):
    inputs = dict(
        notes=awkward.path("notes"),
        keywords=awkward.path("search_terms"),
        lexicon="bundled:e-cigarette",
    )
    run(
        "stream-candidates",
        **inputs,
        output=tmp_path / "table",
        checkpoint=tmp_path / "checkpoint",
    )
    assert not read_table(spark, f"{tmp_path}/table").isEmpty()
    assert not spark.streams.active


def test_writes_and_compacts_report(spark, awkward, tmp_path, caplog):
    run("report", "rule_hit_stats", study=awkward.folder, output=tmp_path)
    run("compact", table=tmp_path)
    assert caplog.text.count("no longer needed") == 1
    assert read_table(spark, str(tmp_path)).count() == len(awkward.rules)


def test_rejects_table_missing_required_columns(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns text"):
        run(
            "search",
            notes=awkward.path("cohort"),
            keywords=awkward.path("search_terms"),
            output=tmp_path,
        )
