"""Run one corpus operator from Parquet to Parquet: ``python -m notesieve.llm <command> <input> <output> ...``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from notesieve.llm import (
    decontamination,
    language_id,
    near_dedup,
    personal_data,
    piece_codec,
    secret_scan,
)
from notesieve.llm.corpus import repartition_if_small
from notesieve.llm.html_extraction import extract_main_text
from notesieve.llm.quality import clean_lines
from notesieve.llm.substring_dedup import remove_repeated_passages
from notesieve.llm.token_files import write_token_files
from notesieve.session import build_session


def extract(pages: DataFrame, output: str) -> None:
    """Extract the main text of each web page, using page_id as doc_id."""
    extract_main_text(pages).withColumnRenamed("page_id", "doc_id").write.parquet(
        output
    )


def clean(docs: DataFrame, output: str) -> None:
    """Remove low-quality lines, and drop documents that are too short, too repetitive or lose too much text."""
    clean_lines(docs).filter("kept").write.parquet(output)


def identify(docs: DataFrame, output: str) -> None:
    """Train a language classifier on the rows with a lang label, and predict the language of every document."""
    language_id.identify_languages(
        docs, language_id.train_language_model(docs)
    ).write.parquet(output)


def deduplicate(docs: DataFrame, output: str) -> None:
    """Keep one document from each cluster of exact and near duplicates."""
    near_dedup.drop_near_duplicates(docs).write.parquet(output)


def cut(docs: DataFrame, output: str) -> None:
    """Remove passages that occur more than once."""
    remove_repeated_passages(docs).write.parquet(output)


def decontaminate(docs: DataFrame, output: str, benchmark: str) -> None:
    """Drop documents that contain a passage from a benchmark table."""
    decontamination.drop_contaminated(
        docs, docs.sparkSession.read.parquet(benchmark)
    ).write.parquet(output)


def sanitize(docs: DataFrame, output: str) -> None:
    """Replace personal data and the terms that reveal it."""
    personal_data.sanitize(docs).write.parquet(output)


def redact(docs: DataFrame, output: str) -> None:
    """Redact credentials."""
    secret_scan.redact_secrets(docs).write.parquet(output)


def pieces(docs: DataFrame, output: str, model: str) -> None:
    """Encode the documents with a SentencePiece model file."""
    piece_codec.encode_pieces(
        docs, piece_codec.load_piece_model(docs.sparkSession, model)
    ).write.parquet(output)


def tokens(docs: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write token files using a tokenizer JSON file, appending end_id to each document."""
    write_token_files(docs, output, tokenizer, end_id)


COMMANDS = (
    extract,
    clean,
    identify,
    deduplicate,
    cut,
    decontaminate,
    sanitize,
    redact,
    pieces,
    tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one command. The output directory must not already exist."""
    parser = argparse.ArgumentParser(
        "notesieve.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input")
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[1:]:
            subparser.add_argument(parameter.name, type=parameter.annotation)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    input_path = options.pop("input")
    job(repartition_if_small(build_session().read.parquet(input_path)), **options)
