"""Tests that hash-based substring deduplication removes the same words as exact n-gram counting."""

import random
from collections import Counter

import numpy as np

from notesieve.llm import queries
from notesieve.llm.substring_dedup import remove_repeated_passages
from notesieve.llm.window_counts import rabin_karp
from tests.helpers import assert_rows_equal
from tests.llm.brute_force import WORD, find_repeated_positions, sha256, get_ngrams
from tests.llm.corpora import create_docs_df


def brute_force_substring_dedup(texts, window_size):
    """Yield each document's ID, original words and words remaining after deduplication."""
    tokenized_docs = [(doc_id, WORD.findall(text)) for doc_id, text in texts]
    ngram_counts = Counter(
        ngram for _, words in tokenized_docs for ngram in get_ngrams(words, window_size)
    )
    for doc_id, words in tokenized_docs:
        repeated_positions = find_repeated_positions(words, window_size, ngram_counts)
        yield doc_id, words, [
            word
            for position, word in enumerate(words)
            if position not in repeated_positions
        ]


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(words),
            len(words) - len(remaining_words),
            sha256(" ".join(remaining_words)),
        )
        for doc_id, words, remaining_words in brute_force_substring_dedup(
            corpus.texts, 35
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus.folder), expected)


def test_removes_duplicates_within_and_across_partitions(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices("abcdefgh", k=rng.randint(0, 60))) for _ in range(400)
    ]
    texts[::3] = [f"{text} h o t l i n e" for text in texts[::3]]
    result = remove_repeated_passages(
        create_docs_df(spark, *texts).repartition(13), window=5
    ).collect()
    expected = [
        (doc_id, remaining_words)
        for doc_id, _, remaining_words in brute_force_substring_dedup(
            enumerate(texts), 5
        )
    ]
    assert_rows_equal([(row.doc_id, row.text.split()) for row in result], expected)


def test_merges_removed_intervals_and_preserves_remaining_whitespace(spark):
    result = remove_repeated_passages(
        create_docs_df(spark, " é\n\na b  c d e f\tz\n", "a b c", "y d e f"), window=3
    )
    expected = [
        (0, " é\n\nz\n", 8, [(1, 7)], 6),
        (1, "", 3, [(0, 3)], 3),
        (2, "y ", 4, [(1, 4)], 3),
    ]
    assert_rows_equal(result, expected)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs = spark.sql("SELECT 1L AS doc_id, string(X'61FF2062') AS text")
    assert_rows_equal(
        remove_repeated_passages(docs).select("text", "n_words"), [("a� b", 2)]
    )


def test_rolling_hash_is_independent_of_window_position():
    values = np.array([7, 8, 9, 1, 7, 8, 9, 8, 7], np.uint64)
    starts = np.array([0, 4, 6])
    first_hash, duplicate_hash, reversed_hash = rabin_karp(
        values, starts, starts + 3, 1_000_003
    )
    assert first_hash == duplicate_hash != reversed_hash
