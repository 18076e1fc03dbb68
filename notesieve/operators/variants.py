"""Find misspellings of lexicon words in the corpus."""

from __future__ import annotations

from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from notesieve.functions.text import words
from notesieve.lexicon import Lexicon
from notesieve.operators.documents import distinct_documents
from notesieve.sources.scratch import materialize

# Blocking keys for longer words are hashed so their total size does not grow quadratically with word length.
_MAX_UNHASHED_KEY_LENGTH = 64


def find_spelling_variants(
    notes: DataFrame, lexicon: Lexicon, min_length: int = 5
) -> DataFrame:
    """Find all words reachable from a lexicon match through a chain of single-character edits.

    Returns each ``word`` with its nearest ``seed``, the ``hops`` from that seed and its note count.
    Runs a breadth-first search until no new words are found. Neighbours are joined on shared
    wildcard blocking keys, which avoids enumerating word pairs.
    """
    vocabulary = materialize(
        _vocabulary(notes, min_length).withColumn("is_seed", lexicon.matches("word"))
    )
    word_keys = materialize(_get_shared_blocking_keys(vocabulary))
    seeds = vocabulary.filter("is_seed").select(
        "word", F.col("word").alias("seed"), "n_notes"
    )
    layers = [seeds]
    while not (layer := materialize(_expand_frontier(layers, word_keys))).isEmpty():
        layers.append(layer)
    layers_with_hops = (
        layer.withColumn("hops", F.lit(hops)) for hops, layer in enumerate(layers)
    )
    return reduce(DataFrame.unionByName, layers_with_hops).select(
        "word", "seed", "hops", "n_notes"
    )


def _vocabulary(notes: DataFrame, min_length: int) -> DataFrame:
    documents = distinct_documents(notes.select("doc_id", "text"))
    note_words = documents.select(
        F.explode(F.array_distinct(words("text", min_length))).alias("word")
    )
    return note_words.groupBy("word").agg(F.count("*").alias("n_notes"))


def _get_shared_blocking_keys(vocabulary: DataFrame) -> DataFrame:
    """Return each word with the blocking keys it shares with at least one other word.

    A key is the word with one wildcard substituted or inserted. Two words share a key if and only if
    their edit distance is 1, and the number of words per key is at most the alphabet size plus one.
    """
    word, position = F.col("word"), F.col("place")

    def build_key(n_replaced: int) -> Column:
        key = F.concat(
            F.left(word, position),
            F.lit("?"),
            F.substr(word, position + 1 + n_replaced),
        )
        return F.when(
            F.length(word) - n_replaced < _MAX_UNHASHED_KEY_LENGTH, key
        ).otherwise(F.sha2(key, 256))

    candidates = vocabulary.filter(F.length(word).isin(_reachable_lengths(vocabulary)))
    positions = candidates.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.length(word)))
    )
    keys = positions.select(
        "word",
        "n_notes",
        F.explode(F.array_distinct(F.array(build_key(0), build_key(1)))).alias("key"),
    )
    words_per_key = F.count("*").over(Window.partitionBy("key"))
    return (
        keys.withColumn("sharers", words_per_key)
        .filter(F.col("sharers") > 1)
        .drop("sharers")
    )


def _reachable_lengths(vocabulary: DataFrame) -> list[int]:
    """Return the word lengths reachable from a seed, which excludes outliers such as long pasted strings.

    An edit changes the length by at most one, so a chain of edits stays within a run of consecutive lengths.
    """
    length_stats = vocabulary.groupBy(F.length("word").alias("length")).agg(
        F.count("*").alias("n_words"), F.bool_or("is_seed").alias("has_seed")
    )
    reachable = []
    for _, group in groupby(
        enumerate(sorted(length_stats.collect())), lambda item: item[1].length - item[0]
    ):
        run = [row for _, row in group]
        if any(row.has_seed for row in run) and sum(row.n_words for row in run) > 1:
            reachable += [row.length for row in run]
    return reachable


def _expand_frontier(layers: list[DataFrame], word_keys: DataFrame) -> DataFrame:
    """Return unvisited words one edit from the frontier. Visited neighbours can only be in the last two layers."""
    frontier = layers[-1].select("word", "seed")
    visited = reduce(DataFrame.union, (layer.select("word") for layer in layers[-2:]))
    nearest_seed = F.min("seed").alias("seed")
    keys = (
        word_keys.select("word", "key")
        .join(frontier, "word")
        .groupBy("key")
        .agg(nearest_seed)
    )
    return (
        word_keys.join(keys, "key")
        .join(visited, "word", "left_anti")
        .groupBy("word", "n_notes")
        .agg(nearest_seed)
    )
