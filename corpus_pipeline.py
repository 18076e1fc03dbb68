"""Convert raw documents to training token ids: identify language, deduplicate, decontaminate, redact, tokenize.

Each stage reads the full output of the previous stage. All stages except the last preserve the input schema.
Run it with ``spark-submit corpus_pipeline.py <corpus folder> <output folder>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.llm.corpus import (
    PIECE_MODEL_FILE,
    read_benchmark,
    repartition_if_small,
    tokenizer_path,
)
from notesieve.llm.decontamination import drop_contaminated
from notesieve.llm.language_id import filter_by_language_score, train_language_model
from notesieve.llm.near_dedup import drop_near_duplicates
from notesieve.llm.piece_codec import encode_pieces, load_piece_model
from notesieve.llm.secret_scan import redact_secrets
from notesieve.session import build_session
from notesieve.sources.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop null, empty and unknown-language texts."""
    docs = repartition_if_small(docs)
    return filter_by_language_score(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id in each group."""
    return drop_near_duplicates(repartition_if_small(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``. Texts with no words are kept."""
    return drop_contaminated(repartition_if_small(docs), read_benchmark(spark, sf_dir))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if the column exists. No rows are dropped."""
    redacted = redact_secrets(repartition_if_small(docs))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids and verify the round trip. Null text produces no ids."""
    return encode_pieces(
        repartition_if_small(docs),
        load_piece_model(spark, tokenizer_path(PIECE_MODEL_FILE)),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into token ids for training."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
