"""Identify languages with a calibrated logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled rows, and inference runs map-side without a shuffle.
Only the regression is fitted on a sample, whose size is configurable.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from notesieve.llm.blocks import blocks, to_list_array
from notesieve.llm.char_ngrams import N_FEATURES, count_ngrams
from notesieve.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from notesieve.llm.rows import text_or_empty
from notesieve.sources.frames import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_SAMPLE_ROWS = 3_000
MIN_SCORE = 0.5

_BLOCK_BYTES = 256 << 10
_CALIBRATION_FOLDS = 5
_PHRASE_WORDS = (1, 3, 9)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. ``weights`` has one row per language."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: list[str]) -> pa.StructArray:
        """Return the most probable language (``lang_pred``) and its ``score`` for each text."""
        counts = count_ngrams(texts)
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            values = counts.tfidf(self.idf)
            logits = np.column_stack(
                [counts.sums(values * row[counts.features]) for row in self.weights]
            )
            probs = softmax(logits[counts.has_letter].astype(float) / self.temperature)
            label_indices[counts.has_letter], scores[counts.has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def prediction(self, text: Column) -> Column:
        """Apply :meth:`predict` to a text column and return a struct column."""

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_udf(texts: pa.Array) -> pa.Array:
            text_blocks = blocks([pa.record_batch({"text": texts})], _BLOCK_BYTES)
            return pa.concat_arrays(
                [self.predict(block["text"].to_pylist()) for block in text_blocks]
            )

        return predict_udf(text)


def train_language_model(
    docs: DataFrame, max_sample_rows: int = MAX_SAMPLE_ROWS, optimizer: Ftrl = Ftrl()
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    The sample holds at most ``max_sample_rows`` distinct texts, balanced across languages. Each text is
    augmented with a few short phrases so that the model also handles short inputs. A fifth of the sample is
    held out for temperature scaling. The model is independent of row order and partitioning.
    """
    labelled = docs.select(text_or_empty().alias("text"), F.col("lang").cast("string"))
    labelled = labelled.filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    language_stats = labelled.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    counts = collect_bounded(language_stats, MAX_LANGUAGES, "languages")
    distinct_counts = {lang: n_texts for lang, _, n_texts in counts}
    n_labelled = sum(n_rows for _, n_rows, _ in counts)
    languages = tuple(sorted(distinct_counts))
    idf = (1 + np.log((1 + n_labelled) / (1 + _document_frequencies(labelled)))).astype(
        np.float32
    )

    train_set, calibration_set = (
        _build_examples(
            _stratified_sample(labelled, distinct_counts, max_sample_rows),
            idf,
            languages,
        )
        if distinct_counts
        else ([], [])
    )
    weights = optimizer.fit(train_set, N_FEATURES, len(languages))
    logits = np.array(
        [values @ weights[features] for features, values, _ in calibration_set]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )
    return LanguageModel(languages, idf, np.ascontiguousarray(weights.T), temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each ``doc_id`` with ``lang_pred`` and its calibrated probability, ``score``.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model was trained
    without labels. Ties go to the first language in sorted order. Every row is returned, regardless of its id.
    """
    return docs.select(
        "doc_id", model.prediction(text_or_empty()).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score`` for one of the model's languages, preserving all columns.

    If the model was trained without labels, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(_has_letter(text_or_empty()))
    prediction = model.prediction(text_or_empty())
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(N_FEATURES, np.int64)
        for block in blocks(batches, _BLOCK_BYTES):
            doc_counts += np.bincount(
                count_ngrams(block["text"].to_pylist()).features, minlength=N_FEATURES
            )
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "n_texts": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_features, "feature long, n_texts long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    frequencies = np.zeros(N_FEATURES)
    frequencies[totals["feature"].to_numpy()] = totals["n_texts"].to_numpy()
    return frequencies


def _stratified_sample(
    labelled: DataFrame, distinct_counts: dict[str, int], max_rows: int
) -> DataFrame:
    """Sample deterministically by text hash, scaled to approximate each text's rank within its language.

    Duplicates share a hash, so ``distinct_counts`` must count distinct texts per language rather than rows.
    """
    count_by_lang = F.create_map(
        *(F.lit(value) for entry in distinct_counts.items() for value in entry)
    )
    rank = (
        F.shiftrightunsigned(F.xxhash64("text"), 11)
        / float(1 << 53)
        * count_by_lang[F.col("lang")]
    )
    candidates = (
        labelled.filter(rank < max_rows / len(distinct_counts))
        .distinct()
        .withColumn("digest", F.xxhash64("text"))
    )
    sampled_keys = (
        candidates.orderBy(rank, "digest", "lang")
        .select("digest", "lang")
        .limit(max_rows)
    )
    return candidates.join(F.broadcast(sampled_keys), ["digest", "lang"], "left_semi")


def _build_examples(
    sample: DataFrame, idf: np.ndarray, languages: tuple[str, ...]
) -> tuple[list[Example], list[Example]]:
    """Vectorize the sample and split it by text into training and calibration sets. No language is calibration-only."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, _BLOCK_BYTES):
            rows = zip(block["text"].to_pylist(), block["digest"].to_pylist())
            for variant, texts in enumerate(
                zip(*(_augment_with_phrases(text, digest) for text, digest in rows))
            ):
                counts = count_ngrams(list(texts))
                vectors = to_list_array(counts.features, counts.offsets), to_list_array(
                    counts.tfidf(idf), counts.offsets
                )
                columns = [
                    block["lang"],
                    block["digest"],
                    np.full(len(block), variant),
                    *vectors,
                ]
                yield pa.record_batch(
                    columns, ["lang", "digest", "variant", "features", "values"]
                )

    schema = "lang string, digest long, variant long, features array<int>, values array<float>"
    table = sample.mapInArrow(vectorize, schema).toArrow()
    table = table.sort_by(
        [(name, "ascending") for name in ("lang", "digest", "variant")]
    )
    train_set = []
    calibration_set = []
    text_counts = dict.fromkeys(languages, 0)
    for lang, variant, features, values in zip(
        table["lang"].to_pylist(),
        table["variant"].to_pylist(),
        table["features"],
        table["values"],
    ):
        text_counts[lang] += variant == 0
        example = Example(
            features.values.to_numpy(), values.values.to_numpy(), languages.index(lang)
        )
        (
            train_set if text_counts[lang] % _CALIBRATION_FOLDS else calibration_set
        ).append(example)
    return train_set, calibration_set


def _augment_with_phrases(text: str, seed: int) -> list[str]:
    """Return the full text followed by short phrases sampled from random positions in it."""
    words = _WORD.findall(text) or [text]
    starts = np.random.default_rng(seed % (1 << 64)).integers(
        len(words), size=len(_PHRASE_WORDS)
    )
    return [
        text,
        *(
            " ".join(words[start : start + size])
            for start, size in zip(starts, _PHRASE_WORDS)
        ),
    ]
