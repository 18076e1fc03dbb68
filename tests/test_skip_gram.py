"""Test word vector training on co-occurrence counts, used for large corpora. All texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.ml.feature import Word2Vec

from notesieve.models import word_vectors
from notesieve.models.features import with_words
from notesieve.models.skip_gram import count_cooccurrences
from notesieve.models.word_vectors import WordVectors, find_nearest_words
from tests.brute_force import words
from tests.helpers import assert_rows_equal, create_notes_df


@pytest.mark.parametrize("words_per_tally", [1, 1_000])
def test_counts_all_cooccurrences_within_each_text(spark, words_per_tally):
    texts = [
        "Quit vape, quit É 2 vape",
        "",
        None,
        "vape",
        "vape vape",
        "?",
        "quit vape",
    ]
    expected = Counter()
    for tokens in map(words, filter(None, texts)):
        expected.update((word, None) for word in tokens)
        for window_size in 1, 2, 3:
            expected.update(
                pair
                for offset in range(1, window_size + 1)
                for pair in zip(tokens, tokens[offset:])
            )
    counts_df = count_cooccurrences(
        with_words(create_notes_df(spark, *texts).repartition(2)), 3, words_per_tally
    )
    assert {
        (word, neighbour): weight for word, neighbour, weight in counts_df.collect()
    } == expected


def test_large_corpus_trains_on_cooccurrence_counts(spark, monkeypatch):
    monkeypatch.setattr(word_vectors, "_WORDS_PER_TASK", 1_000)
    monkeypatch.setattr(
        Word2Vec, "fit", lambda *_: pytest.fail("trained on every occurrence")
    )
    randrange = random.Random(0).randrange
    texts = [
        f"a{group} kind{group}x{randrange(3)} b{group} filler{randrange(40)}"
        for group in range(4)
        for _ in range(300)
    ]
    notes_df = create_notes_df(spark, *texts, "rare")
    vectors_df, duplicated_input_vectors_df = (
        WordVectors.fit(df, "doc_id", size=8, window=2).table()
        for df in (notes_df, notes_df.union(notes_df).repartition(3))
    )
    assert sorted(vectors_df.collect()) == sorted(duplicated_input_vectors_df.collect())
    assert {row.word for row in vectors_df.collect()} == set(" ".join(texts).split())
    nearest = find_nearest_words(
        vectors_df.withColumn("in_lexicon", vectors_df.word.startswith("kind")), 2
    ).collect()
    assert len(nearest) == 24 and all(row.word[:5] == row.seed[:5] for row in nearest)
