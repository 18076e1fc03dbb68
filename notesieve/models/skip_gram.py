"""Word2Vec's skip-gram model with negative sampling, trained on word co-occurrence counts.

The loss depends on the corpus only through its co-occurrence counts, so the texts are read once and
the cost of an epoch scales with the number of distinct pairs rather than the number of occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from notesieve.operators.partitioning import lookup_join, training_task_count
from notesieve.sources.scratch import materialize

# Approximate number of words a task buffers before emitting partial pair counts.
WORDS_PER_BATCH = 4_000_000

_PAIRS_PER_TASK = (100_000, 4_000_000)

# Each word's neighbours are packed into rows of this length, so one batched matrix product covers many words.
_BLOCK_SIZE = 32

_NUM_EPOCHS = 50
_STEP_SIZE = 0.1
_MEAN_DECAY, _SQUARE_DECAY = 0.8, 0.95

# Each occurrence has one negative term, averaged over this many samples that are shared within an epoch.
_NUM_NEGATIVE_SAMPLES = 512


def count_cooccurrences(
    texts: DataFrame, window: int, words_per_batch: int = WORDS_PER_BATCH
) -> DataFrame:
    """Compute the co-occurrence ``weight`` of each ``word`` and each ``neighbour`` that follows it in ``words``.

    An adjacent pair has weight ``window``, decreasing by one per additional position, which matches
    Word2Vec's dynamic window in expectation. Rows with a null neighbour hold the word's own frequency.
    """

    def count_pairs(arrays: list[pa.ListArray]) -> Iterator[pa.RecordBatch]:
        lengths = np.concatenate([array.value_lengths().to_numpy() for array in arrays])
        encoded = pa.concat_arrays(
            [array.flatten() for array in arrays]
        ).dictionary_encode()
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        text_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        names = ["word", "neighbour", "weight"]
        yield pa.record_batch(
            [words, pa.nulls(len(words), words.type), np.bincount(word_ids)], names
        )
        for offset in range(1, window + 1):
            pairs = (word_ids[:-offset] * len(words) + word_ids[offset:])[
                text_ids[:-offset] == text_ids[offset:]
            ]
            pairs, counts = np.unique(pairs, return_counts=True)
            first, second = np.divmod(pairs, len(words))
            yield pa.record_batch(
                [words.take(first), words.take(second), counts * (window + 1 - offset)],
                names,
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_words = [], 0
        for batch in batches:
            if n_batch_words := len(batch["words"].flatten()):
                buffer.append(batch["words"])
                n_words += n_batch_words
            if n_words >= words_per_batch:
                yield from count_pairs(buffer)
                buffer, n_words = [], 0
        if buffer:
            yield from count_pairs(buffer)

    partials = texts.select("words").mapInArrow(
        count_partition, "word string, neighbour string, weight long"
    )
    return (
        partials.repartition("word", "neighbour")
        .groupBy("word", "neighbour")
        .agg(F.sum("weight").alias("weight"))
    )


def train_skip_gram(
    cooccurrences: DataFrame, word_index: DataFrame, counts: np.ndarray, size: int
) -> np.ndarray:
    """Train an embedding matrix with one row per ``word`` in ``word_index``, indexed by ``place`` like ``counts``.

    In each epoch, the tasks compute partial gradients covering all pairs, and Adam applies their sum in one step.
    """
    blocks = _build_pair_blocks(cooccurrences, word_index)
    rng = np.random.default_rng(1)
    unigram_cdf = np.cumsum(counts) / counts.sum()
    # Each word has an input (centre) embedding and an output (neighbour) embedding.
    model = (rng.random((2, len(counts), size), np.float32) - 0.5) / size**0.5
    first_moment = np.zeros_like(model)
    second_moment = np.zeros_like(model[..., :1])
    for epoch in range(1, _NUM_EPOCHS + 1):
        negative_ids = np.searchsorted(
            unigram_cdf,
            (np.arange(_NUM_NEGATIVE_SAMPLES) + rng.random(_NUM_NEGATIVE_SAMPLES))
            / _NUM_NEGATIVE_SAMPLES,
        )
        gradient = _compute_gradient(blocks, model, negative_ids)
        first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (
            np.square(gradient).mean(axis=2, keepdims=True) - second_moment
        )
        step_size = (
            _STEP_SIZE * (1 - (epoch - 1) / _NUM_EPOCHS) / (1 - _MEAN_DECAY**epoch)
        )
        model += first_moment * (
            step_size / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**epoch)) + 1e-8)
        )
    return model[0].copy()


def _build_pair_blocks(cooccurrences: DataFrame, word_index: DataFrame) -> RDD[Row]:
    """Pack in-vocabulary pairs, in both directions, into rows that share a word, padded with zero weights."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, neighbour, weight = (column.to_numpy() for column in batch.columns)
            column = (np.arange(len(word)) - np.searchsorted(word, word)) % _BLOCK_SIZE
            word_ids, row = word[column == 0], np.cumsum(column == 0) - 1
            neighbour_ids, weights = (
                np.zeros((len(word_ids), _BLOCK_SIZE), dtype)
                for dtype in (np.int32, np.float32)
            )
            neighbour_ids[row, column], weights[row, column] = neighbour, weight
            packed = {"owners": word_ids, "others": neighbour_ids, "weights": weights}
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in packed.items()}
            )

    pairs = cooccurrences.dropna(subset="neighbour")
    for key in "word", "neighbour":
        pairs = lookup_join(
            pairs,
            word_index.withColumnsRenamed({"word": key, "place": f"{key}_place"}),
            key,
        )
    pair_ids = F.array("word_place", "neighbour_place")
    pairs = pairs.select(
        F.inline(F.arrays_zip(pair_ids, F.reverse(pair_ids))).alias(
            "word", "neighbour"
        ),
        "weight",
    )
    n_tasks = training_task_count(2 * cooccurrences.count(), *_PAIRS_PER_TASK)
    sorted_pairs = pairs.repartition(n_tasks, "word").sortWithinPartitions(
        *pairs.columns
    )
    return materialize(
        sorted_pairs.mapInArrow(
            pack_blocks, "owners binary, others binary, weights binary"
        )
    ).rdd


def _compute_gradient(
    blocks: RDD[Row], model: np.ndarray, negative_ids: np.ndarray
) -> np.ndarray:
    """Compute the log-likelihood gradient. Pairs are symmetric, so each block covers only its ``owners`` words."""
    broadcast_model = blocks.context.broadcast(model)

    def sigmoid(scores: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh(0.5 * scores)

    def compute_block_gradient(block: Row) -> tuple[np.ndarray, np.ndarray]:
        word_ids = np.frombuffer(block.owners, np.int32)
        neighbour_ids = np.frombuffer(block.others, np.int32).reshape(-1, _BLOCK_SIZE)
        weights = np.frombuffer(block.weights, np.float32).reshape(neighbour_ids.shape)
        unique_ids, offsets = np.unique(word_ids, return_index=True)
        negative_weights = np.add.reduceat(weights.sum(axis=1), offsets)[:, None] / len(
            negative_ids
        )
        grads = []
        for word_emb, neighbour_emb in (
            broadcast_model.value,
            broadcast_model.value[::-1],
        ):
            positives = neighbour_emb.take(neighbour_ids, axis=0)
            negatives = neighbour_emb[negative_ids]
            errors = weights * sigmoid(
                -(positives @ word_emb[word_ids, :, None])[..., 0]
            )
            positive_grad = np.add.reduceat(
                (errors[:, None] @ positives)[:, 0], offsets
            )
            grads.append(
                positive_grad
                - negative_weights
                * (sigmoid(word_emb[unique_ids] @ negatives.T) @ negatives)
            )
        return unique_ids, np.stack(grads)

    gradient = np.zeros_like(model)
    for unique_ids, block_gradient in blocks.map(compute_block_gradient).collect():
        gradient[:, unique_ids] += block_gradient
    broadcast_model.destroy()
    return gradient
