"""Word2Vec embeddings for encoding contexts and finding words similar to lexicon terms."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from notesieve.lexicon import Lexicon
from notesieve.models.features import with_words
from notesieve.models.skip_gram import count_cooccurrences, train_skip_gram
from notesieve.operators.documents import get_passthrough_columns
from notesieve.operators.partitioning import lookup_join, with_row_number
from notesieve.sources.scratch import materialize, materialize_as_parquet

MIN_WORD_COUNT = 5

# Training keeps two floats per word and dimension in one process and broadcasts them for every epoch.
MAX_MODEL_BYTES = 2 << 30
_BYTES_PER_WEIGHT = 8

# MLlib's Word2Vec is deterministic only in a single task, which is capped at this many words. Convergence
# depends on the number of words processed, so a small corpus gets more epochs to reach _WORDS_TO_CONVERGE.
_WORDS_PER_TASK = 5_000_000
_WORDS_TO_CONVERGE = 800_000
_MAX_EPOCHS = 10
_STEP_SIZE = 0.05

# Maximum number of seed words sent to the tasks in one pass.
SEEDS_PER_PASS = 2_000


@dataclass(frozen=True, eq=False)
class WordVectors:
    """An embedding ``matrix`` with one row for each of the ``words`` that meet the minimum count; may be empty."""

    spark: SparkSession
    words: pa.ChunkedArray
    matrix: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        key: str,
        size: int = 100,
        window: int = 5,
        min_count: int = MIN_WORD_COUNT,
        max_model_bytes: int = MAX_MODEL_BYTES,
    ) -> WordVectors:
        """Train on the distinct (``key``, ``text``) rows, with training settings derived only from the data.

        The vocabulary is counted first, raising ``ValueError`` if the model would exceed ``max_model_bytes``.
        MLlib is used for up to five million words. It performs one update per occurrence, so larger corpora
        are trained on co-occurrence counts instead. Neither result depends on the cluster size.
        """
        spark = texts.sparkSession
        texts = texts.select(key, "text")
        cooccurrences = materialize_as_parquet(
            count_cooccurrences(with_words(texts.repartition(key).distinct()), window),
            "neighbours",
        )
        counts = cooccurrences.filter(F.col("neighbour").isNull()).select(
            "word", "weight"
        )
        is_frequent = F.col("weight") >= min_count
        n_words, n_frequent = counts.agg(
            F.sum("weight"), F.count_if(is_frequent)
        ).first()
        if n_frequent * size * _BYTES_PER_WEIGHT > max_model_bytes:
            raise ValueError(
                f"vectors for {n_frequent:,} words exceed {max_model_bytes:,} bytes; raise min_count"
            )
        words, frequencies = (
            counts.filter(is_frequent).toArrow().sort_by("word").columns
        )
        if not n_frequent:
            matrix = np.zeros((0, size), np.float32)
        elif n_words <= _WORDS_PER_TASK:
            matrix = _train_mllib_word2vec(texts, key, size, window, min_count, n_words)
        else:
            matrix = train_skip_gram(
                cooccurrences, _places(spark, words), frequencies.to_numpy(), size
            )
        return cls(spark, words, matrix)

    def table(self) -> DataFrame:
        """Return a DataFrame of each ``word`` and its ``vector`` as an array."""
        offsets = np.arange(len(self.words) + 1) * self.matrix.shape[1]
        vectors = pa.ListArray.from_arrays(
            offsets, self.matrix.ravel().astype(np.float64)
        )
        return self.spark.createDataFrame(
            pa.table({"word": self.words, "vector": vectors})
        )

    def encode(self, contexts: DataFrame) -> DataFrame:
        """Replace ``text`` with the count (``n_tokens``) and mean vector (``features``) of its in-vocabulary words.

        A text with no such words gets a zero vector.
        """
        broadcast_dims = self.spark.sparkContext.broadcast(
            np.ascontiguousarray(self.matrix.T)
        )

        @F.arrow_udf("array<double>")
        def mean_pool(word_ids: pa.Array) -> pa.Array:
            lengths = word_ids.value_lengths().to_numpy()
            flat_ids = word_ids.flatten().to_numpy().astype(np.intp)
            row_ids = np.repeat(np.arange(len(word_ids)), lengths)
            sums = np.column_stack(
                [
                    np.bincount(row_ids, dim[flat_ids], len(word_ids))
                    for dim in broadcast_dims.value
                ]
            )
            means = sums * (1 / np.maximum(lengths, 1))[:, None]
            return pa.ListArray.from_arrays(
                np.arange(len(word_ids) + 1) * means.shape[1], means.ravel()
            )

        keys = get_passthrough_columns(contexts)
        occurrences = with_words(contexts).select(
            *keys, F.explode_outer("words").alias("word")
        )
        indexed = lookup_join(
            occurrences,
            _places(self.spark, self.words).toDF("word", "_place"),
            "word",
            "left",
        )
        grouped = indexed.groupBy(keys).agg(
            F.sort_array(F.collect_list("_place")).alias("_places")
        )
        return grouped.select(
            *keys,
            F.size("_places").alias("n_tokens"),
            mean_pool("_places").alias("features"),
        )


def _places(spark: SparkSession, words: pa.ChunkedArray) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"word": words, "place": np.arange(len(words), dtype=np.int32)})
    )


def _train_mllib_word2vec(
    texts: DataFrame, key: str, size: int, window: int, min_count: int, n_words: int
) -> np.ndarray:
    """Train MLlib's Word2Vec on a small corpus and return the vectors sorted by word."""
    estimator = Word2Vec(
        inputCol="words",
        outputCol="features",
        vectorSize=size,
        windowSize=window,
        minCount=min_count,
        maxIter=min(math.ceil(_WORDS_TO_CONVERGE / n_words), _MAX_EPOCHS),
        stepSize=_STEP_SIZE,
        seed=1,
    )
    # MLlib repartitions sentences round-robin, which is safe to retry after executor loss only on materialized input.
    corpus = materialize(
        with_words(texts.repartition(1, key).distinct().sortWithinPartitions(key))
    )
    table = (
        estimator.fit(corpus)
        .getVectors()
        .withColumn("vector", vector_to_array("vector", "float32"))
        .toArrow()
    )
    return (
        table.sort_by("word")["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, size)
    )


def find_similar_terms(
    notes: DataFrame, lexicon: Lexicon, k: int = 10, size: int = 32, window: int = 2
) -> DataFrame:
    """Train word vectors on all notes and return the ``k`` nearest neighbours of each word the lexicon matches.

    The narrow window favours interchangeable words over topically related ones.
    """
    vectors = WordVectors.fit(
        notes.dropna(subset="text"), "doc_id", size, window
    ).table()
    return find_nearest_words(
        vectors.withColumn("in_lexicon", lexicon.matches("word")), k
    )


def find_nearest_words(
    vectors: DataFrame, k: int, seeds_per_pass: int = SEEDS_PER_PASS
) -> DataFrame:
    """Find the exact top ``k`` other words by cosine similarity for each seed word flagged ``in_lexicon``.

    Each task multiplies its word vectors by a bounded block of seed vectors and emits only its top
    candidates per seed. Each block of seeds takes one pass over the vectors.
    """
    vectors = materialize(vectors)
    seeds = with_row_number(vectors.filter("in_lexicon"), ["word"], "place", start=0)
    blocks = (
        seeds.filter(
            F.col("place").between(offset, offset + seeds_per_pass - 1)
        ).toArrow()
        for offset in range(0, max(seeds.count(), 1), seeds_per_pass)
    )
    candidates = reduce(
        DataFrame.union, (_top_k_per_batch(vectors, block, k + 1) for block in blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("seed").orderBy(F.desc("similarity"), "word")
    )
    ranked = candidates.filter(F.col("seed") != F.col("word")).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= k).select(
        "seed", "rank", "word", "similarity", "in_lexicon"
    )


def _top_k_per_batch(vectors: DataFrame, seeds: pa.Table, k: int) -> DataFrame:
    """Return the ``k`` most similar words for each seed within each Arrow batch of ``vectors``."""

    def l2_normalize(table: pa.Table) -> np.ndarray:
        matrix = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        return matrix / np.where(norms > 0, norms, 1)

    def select_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not (len(batch) and len(seeds)):
                continue
            table = pa.Table.from_batches([batch]).sort_by("word")
            cosines = np.clip(l2_normalize(seeds) @ l2_normalize(table).T, -1, 1)
            top_indices = np.argsort(-cosines, axis=1, kind="stable")[:, :k]
            seed_indices = np.repeat(np.arange(len(seeds)), top_indices.shape[1])
            word_indices = top_indices.ravel()
            matches = table.select(["word", "in_lexicon"]).take(word_indices)
            matches = matches.append_column("seed", seeds["word"].take(seed_indices))
            yield from matches.append_column(
                "similarity", pa.array(cosines[seed_indices, word_indices])
            ).to_batches()

    return vectors.mapInArrow(
        select_top_k, "word string, in_lexicon boolean, seed string, similarity double"
    )
