"""User-supplied ONNX models, run on the executors over Arrow batches."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from posixpath import basename

import pyarrow as pa
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notesieve.classes import CLASSES, normalize_labels
from notesieve.functions.scores import default_activation, named_activation
from notesieve.functions.sentences import Splitter
from notesieve.functions.text import ASCII_WHITE_SPACE
from notesieve.models import onnx_batches
from notesieve.operators.documents import get_passthrough_columns
from notesieve.operators.partitioning import task_count
from notesieve.sources import files
from notesieve.sources.scratch import materialize, new_scratch_path

cloudpickle.register_pickle_by_value(onnx_batches)

MODEL_FILE = "model.onnx"
MAX_BROADCAST_BYTES = 64 << 20
BATCH_SIZE = 32

# Minimum and maximum contexts per task. A full-sized transformer scores about ten per second per core.
CONTEXTS_PER_TASK = (50, 2_000)

# Default label names that exporters assign when a model's classes are unnamed.
_PLACEHOLDER_LABEL = re.compile(r"LABEL_\d+")

# Tokenizer configs use a very large maximum length as a sentinel for "no limit".
_NO_LENGTH_LIMIT = 1_000_000

# Sentence delimiter passed from the model to the JVM; it cannot occur in lower-cased text.
_SENTENCE_END_MARKER = "E"


class TransformerModel:
    """A transformer exported to ONNX, used as a classifier or an encoder.

    The folder contains ``model.onnx``, ``config.json``, either ``tokenizer.json`` or a WordPiece ``vocab.txt``,
    and optionally ``tokenizer_config.json``. The graph takes ``input_ids``, ``attention_mask`` and optionally
    ``token_type_ids``. A classifier's first output is its logits. ``labels`` names them by position and
    ``activation`` converts them to scores; both override the model config when provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        batch_size: int = BATCH_SIZE,
        activation: str | None = None,
        labels: Sequence[str] | None = None,
    ):
        if batch_size < 1:
            raise ValueError("a batch must hold at least one text")
        self._spark = spark
        self._folder = folder
        self._batch_size = batch_size
        self._given_labels = labels
        self._config, tokenizer_config = self._settings("config.json"), self._settings(
            "tokenizer_config.json"
        )
        self._activation = None if activation is None else named_activation(activation)
        self._tokenizer = self._read_tokenizer(tokenizer_config)
        limits = tokenizer_config.get("model_max_length"), self._config.get(
            "max_position_embeddings"
        )
        self.max_length = min(
            (int(n) for n in limits if n and 0 < n < _NO_LENGTH_LIMIT), default=None
        )

    @cached_property
    def labels(self) -> tuple[str, ...]:
        """The label of each logit, defaulting to the usage classes in ``CLASSES`` order."""
        id2label = self._config.get("id2label") or {}
        names = (
            self._given_labels
            or [id2label[key] for key in sorted(id2label, key=int)]
            or CLASSES
        )
        if not self._given_labels and any(map(_PLACEHOLDER_LABEL.fullmatch, names)):
            raise ValueError(
                f"the model in {self._folder} does not name its classes; give their labels by position"
            )
        return normalize_labels(names)

    def activation(self) -> Column:
        """Return the name of the activation function that converts logits to scores."""
        if self._activation is not None:
            return self._activation
        problem_type, configured = (
            F.lit(self._config.get(name))
            for name in ("problem_type", "function_to_apply")
        )
        return default_activation(problem_type, F.lit(len(self.labels)), configured)

    def tokenize(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with its subword ``token_ids`` and a ``truncated`` flag."""
        tokenizer_json = self._tokenizer
        max_length = self.max_length

        @F.arrow_udf("struct<token_ids: array<bigint>, truncated: boolean>")
        def tokenize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = onnx_batches.load_tokenizer(tokenizer_json, max_length)
            for texts in batches:
                encodings = [tokenizer.encode(text or "") for text in texts.to_pylist()]
                ids = pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.int64())
                )
                truncated = pa.array(
                    [bool(encoding.overflowing) for encoding in encodings], pa.bool_()
                )
                yield pa.StructArray.from_arrays(
                    [ids, truncated], ["token_ids", "truncated"]
                )

        return self._apply(tokenize_batches, contexts)

    def score_contexts(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``logits`` in the order of :attr:`labels`."""
        scored = self._infer(contexts, onnx_batches.classify, "logits").drop("n_tokens")
        mismatch_error = F.raise_error(
            f"the model does not give one logit for each of its {len(self.labels)} labels"
        )
        return scored.withColumn(
            "logits",
            F.when(F.size("logits") == len(self.labels), F.col("logits")).otherwise(
                mismatch_error
            ),
        )

    def encode(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with ``n_tokens`` and ``features``, the mean-pooled hidden states."""
        return self._infer(contexts, onnx_batches.embed, "features")

    def _infer(
        self, contexts: DataFrame, infer_fn: Callable, output_col: str
    ) -> DataFrame:
        fetch_model = self._fetch_model
        tokenizer_json = self._tokenizer
        max_length = self.max_length
        batch_size = self._batch_size
        pad_id = self._config.get("pad_token_id") or 0

        @F.arrow_udf(f"struct<n_tokens: int, {output_col}: array<double>>")
        def run_inference(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            session = onnx_batches.load_session(fetch_model())
            tokenizer = onnx_batches.load_tokenizer(tokenizer_json, max_length)
            for texts in batches:
                # Templated text repeats across many notes, so deduplicate each batch before inference.
                distinct = texts.fill_null("").dictionary_encode()
                encodings = [
                    tokenizer.encode(text) for text in distinct.dictionary.to_pylist()
                ]
                lengths = pa.array(
                    [len(encoding) for encoding in encodings], pa.int32()
                )
                vectors = pa.array(
                    infer_fn(session, encodings, batch_size, pad_id),
                    pa.list_(pa.float64()),
                )
                yield pa.StructArray.from_arrays(
                    [lengths, vectors], ["n_tokens", output_col]
                ).take(distinct.indices)

        return self._apply(run_inference, contexts)

    def _apply(self, udf: Callable[[str], Column], contexts: DataFrame) -> DataFrame:
        """Deduplicate the contexts and replace ``text`` with the fields of the struct that ``udf`` returns.

        Contexts are small but slow to process, so they are repartitioned by row count into tasks of a few
        minutes at most. This limits the work recomputed after an executor is lost.
        """
        keys = get_passthrough_columns(contexts)
        materialized = materialize(contexts)
        n_tasks = task_count(self._spark, materialized.count(), *CONTEXTS_PER_TASK)
        repartitioned = materialized.repartition(
            n_tasks, *materialized.columns
        ).distinct()
        return repartitioned.select(*keys, udf("text").alias("_output")).select(
            *keys, "_output.*"
        )

    def _read_tokenizer(self, tokenizer_config: dict) -> str:
        if files.exists(self._spark, f"{self._folder}/tokenizer.json"):
            return files.read_text(self._spark, f"{self._folder}/tokenizer.json")
        lines = (
            files.read_text(self._spark, f"{self._folder}/vocab.txt")
            .removesuffix("\n")
            .split("\n")
        )
        return onnx_batches.word_piece_definition(
            [line.removesuffix("\r") for line in lines], tokenizer_config
        )

    @cached_property
    def _fetch_model(self) -> Callable[[], bytes | str]:
        return distribute_model(self._spark, f"{self._folder}/{MODEL_FILE}")

    def _settings(self, filename: str) -> dict:
        path = f"{self._folder}/{filename}"
        return (
            json.loads(files.read_text(self._spark, path))
            if files.exists(self._spark, path)
            else {}
        )


def load_model_splitter(
    spark: SparkSession, path: str, threshold: float = 0.5, candidates: str = ".!?\n"
) -> Splitter:
    """Load a splitter that uses an ONNX model to predict which ``candidates`` characters end a sentence.

    The model takes an int64 matrix with one row per candidate: the code points of a fixed, odd-width
    window centred on it, zero-padded at the note's edges. It returns the probability of a sentence
    boundary for each row. Sentences are the spans between boundaries, trimmed of whitespace.
    """
    fetch_model = distribute_model(spark, path)
    marker = _SENTENCE_END_MARKER

    @F.arrow_udf("string")
    def mark_boundaries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        session = onnx_batches.load_session(fetch_model())
        for batch in batches:
            texts = [text or "" for text in batch.to_pylist()]
            yield pa.array(
                onnx_batches.mark_sentence_ends(
                    session, texts, candidates, threshold, marker
                ),
                batch.type,
            )

    def split_text(text: Column) -> Column:
        segments = F.regexp_extract_all(
            mark_boundaries(text),
            F.lit(rf"\G[\s{marker}]*+[^{marker}]*[^\s{marker}]"),
            0,
        )
        return F.transform(
            segments, lambda segment: F.replace(segment, F.lit(marker), F.lit(""))
        )

    return Splitter(split_text, ASCII_WHITE_SPACE)


def distribute_model(
    spark: SparkSession, path: str, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> Callable[[], bytes | str]:
    """Distribute a model file to the executors and return a function that tasks call for its bytes or local path.

    A small model is broadcast. A large one is downloaded to each executor's disk under a unique name,
    because Spark identifies added files by file name alone.
    """
    if files.size_in_bytes(spark, path) <= max_broadcast_bytes:
        broadcast_model = spark.sparkContext.broadcast(files.read_bytes(spark, path))
        return lambda: broadcast_model.value
    staged_path = f"{new_scratch_path(spark, 'model')}.onnx"
    files.copy(spark, path, staged_path)
    spark.sparkContext.addFile(staged_path)
    return lambda: SparkFiles.get(basename(staged_path))
