"""Command-line interface: one subcommand per job, with options derived from the job function's signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from notesieve.functions.scores import ACTIVATIONS
from notesieve.functions.sentences import CLINICAL, PLAIN
from notesieve.models.pretrained import load_model_splitter
from notesieve.models.saved import ModelChoice
from notesieve.operators.batches import STAGES, RangeGrid
from notesieve.operators.instances import ContextConfig
from notesieve.plans import amendments, database, funnel, maintenance, training
from notesieve.plans.resumable import Batching
from notesieve.queries import catalog
from notesieve.session import build_session
from notesieve.sources.jdbc import Database
from notesieve.sources.ledger import import_ledger
from notesieve.sources.rules import BUNDLED_LEXICON
from notesieve.sources.tables import Location, with_aliases
from notesieve.streaming import jobs as streams
from notesieve.streaming.micro_batches import TriggerConfig

COMMANDS: dict[str, Callable] = {
    "search": funnel.keyword_search_job,
    "filter": funnel.filter_job,
    "predict": funnel.prediction_job,
    "classify": funnel.classify_mentions,
    "classify-notes": funnel.classify_notes,
    "apply-edits": amendments.apply_edits,
    "adopt-lexicon": amendments.adopt_lexicon,
    "finish-run": database.finish_run,
    "import-ledger": import_ledger,
    "deliver-candidates": database.deliver_candidates,
    "deliver-predictions": database.deliver_predictions,
    "train": training.train_classifier_job,
    "finetune": training.finetune_job,
    "compare-models": training.model_comparison_job,
    "compare-features": training.feature_set_comparison_job,
    "cross-validate": training.cross_validation_job,
    "stream-candidates": streams.stream_candidates,
    "stream-predictions": streams.stream_predictions,
    "stream-daily-funnel": streams.stream_daily_funnel,
    "stream-patients": streams.stream_patient_history,
    "stream-edits": streams.stream_edited_candidates,
    "compact": maintenance.compact_table,
    "report": catalog.report_job,
}

DATABASE_PREFIX = "db:"

_HELP = {
    "notes": "the notes",
    "cohort": "the work list",
    "edits": "later versions of notes",
    "examples": "the hand-labelled contexts",
    "keywords": "key terms: a text file with one per line, or a Parquet table",
    "lexicon": f"a file of pattern,category lines, a Parquet table of rules, or {BUNDLED_LEXICON}",
    "old_lexicon": "the lexicon under which the output was written",
    "candidates": "the database table of the listings that pass the filter",
    "model": "the classifier: an ONNX folder, a folder saved by train or finetune, or a vocabulary table",
    "encoder": "the encoder: an ONNX folder or a vocabulary table",
    "pretrained": "the model to start from: an ONNX folder or a vocabulary table",
    "source": "the output of the filter or predict command",
    "output": "where the result is written",
    "ledger": "the folder that records finished ranges",
    "log": "the log of an earlier run",
    "checkpoint": "the folder in which the stream keeps its progress",
    "table": "the output folder of another command",
    "study": "a folder of <table>.parquet files",
}

_SOURCE_TABLES = ("notes", "cohort", "edits", "examples")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job to completion."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("notesieve").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = COMMANDS[args.command]
    result = job(
        spark,
        *(
            _resolve_argument(spark, parameter, args)
            for parameter in _get_job_parameters(job)
        ),
    )
    if isinstance(result, streams.RunningStream):
        result.query.awaitTermination()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "notesieve", description="Find and classify term mentions in notes."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--database",
        type=Path,
        help=f"a JSON file with the url, properties and connections for tables named {DATABASE_PREFIX}<table>",
    )
    parser.add_argument(
        "--column",
        action="append",
        default=[],
        type=_parse_alias,
        metavar="USUAL=OWN",
        help="what the source tables call a column, as in doc_id=note_key; may be given several times",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        for parameter in _get_job_parameters(job):
            _add_options(subparser, parameter.name)
    return parser


def _add_options(subparser: argparse.ArgumentParser, parameter_name: str) -> None:
    add = subparser.add_argument
    match parameter_name:
        case "batching":
            add(
                "--range-size",
                type=int,
                default=RangeGrid.size,
                help="row ids per ledger range",
            )
            add("--listings-per-commit", type=int, default=Batching.listings_per_commit)
            add("--max-commits", type=int, help="stop after this many commits")
            add(
                "--commits-per-scan",
                type=int,
                help="scan the notes anew after this many commits",
            )
        case "shape":
            add(
                "--before",
                type=int,
                default=ContextConfig.before,
                help="context sentences before a mention",
            )
            add(
                "--after",
                type=int,
                default=ContextConfig.after,
                help="context sentences after a mention",
            )
            add(
                "--sentences",
                default="plain",
                help="plain, clinical, or the path of an ONNX sentence model",
            )
        case "pace":
            add("--files-per-batch", type=int, default=TriggerConfig.files_per_batch)
            add(
                "--interval",
                help='keep running and look for files this often, as in "5 minutes"',
            )
            add(
                "--spread",
                action="store_true",
                help="shuffle micro-batches of few files over all cores",
            )
        case "model":
            add("--model", required=True, help=_HELP[parameter_name])
            add(
                "--labels",
                type=lambda text: text.split(","),
                help="the class of each logit, parted by commas",
            )
            add("--activation", choices=ACTIVATIONS, help="overrides the model's own")
            add(
                "--batch-size",
                type=int,
                default=ModelChoice.batch_size,
                help="texts per run of a transformer",
            )
        case "stage":
            add(
                "--stage",
                choices=STAGES,
                help="read the log as this stage's tab-separated text file",
            )
        case "name":
            add(
                "name",
                choices=sorted(catalog.available_reports()),
                metavar="name",
                help="one of %(choices)s",
            )
        case _:
            add(
                f"--{parameter_name.replace('_', '-')}",
                required=True,
                help=_HELP[parameter_name],
            )


def _resolve_argument(
    spark: SparkSession, parameter: inspect.Parameter, args: argparse.Namespace
):
    match parameter.name:
        case "batching":
            grid = RangeGrid(args.range_size)
            return Batching(
                grid, args.listings_per_commit, args.max_commits, args.commits_per_scan
            )
        case "shape":
            rule_splitter = {"plain": PLAIN, "clinical": CLINICAL}.get(args.sentences)
            return ContextConfig(
                args.before,
                args.after,
                rule_splitter or load_model_splitter(spark, args.sentences),
            )
        case "pace":
            return TriggerConfig(args.files_per_batch, args.interval, args.spread)
        case "model":
            return ModelChoice(
                args.model, args.labels, args.activation, args.batch_size
            )
        case name if parameter.annotation in (str, str | None):
            return getattr(args, name)
        case name:
            table = _resolve_location(spark, getattr(args, name), args.database)
            if not isinstance(table, parameter.annotation):
                expected = (
                    f"a database table, as in {DATABASE_PREFIX}<table>"
                    if isinstance(table, str)
                    else "a path"
                )
                raise SystemExit(f"--{name} must be {expected}")
            return (
                with_aliases(table, dict(args.column))
                if name in _SOURCE_TABLES
                else table
            )


def _parse_alias(text: str) -> tuple[str, str]:
    canonical_name, source_name = text.split("=", 1)
    return canonical_name, source_name


def _resolve_location(
    spark: SparkSession, text: str, db_config_path: Path | None
) -> Location:
    if not text.startswith(DATABASE_PREFIX):
        return text
    if db_config_path is None:
        raise SystemExit(f"{text} needs the --database option")
    return Database(spark, **json.loads(db_config_path.read_text())).table(
        text.removeprefix(DATABASE_PREFIX)
    )
