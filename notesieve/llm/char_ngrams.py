"""TF-IDF vectors of hashed character n-grams, computed one block of texts at a time."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np

from notesieve.llm.blocks import code_points, run_starts

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
N_FEATURES = 1 << FEATURE_BITS

# The text index and feature index are packed into one 32-bit sort key, whose maximum value is reserved as a sentinel.
MAX_TEXTS = (1 << 32 - FEATURE_BITS) - 1

_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _NOT_AN_NGRAM = ord(" "), 0xFFFFFFFF


@dataclass(frozen=True)
class NgramCounts:
    """A CSR sparse matrix: text ``i`` has the ``features`` and ``counts`` from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    has_letter: np.ndarray

    def tfidf(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear term frequency times ``idf``, L2-normalised per text."""
        values = (1 + np.log(self.counts, dtype=np.float32)) * idf[self.features]
        return values / np.repeat(
            np.sqrt(self.sums(values * values)), np.diff(self.offsets)
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text, given one value per stored entry."""
        return np.add.reduceat(values, self.offsets[:-1])


def count_ngrams(texts: list[str]) -> NgramCounts:
    """Count character 1- to 3-grams after lower-casing, padding and collapsing non-word characters to one space."""
    if not 0 < len(texts) <= MAX_TEXTS:
        raise ValueError(f"expected 1 to {MAX_TEXTS} texts")
    characters = code_points("".join(f" {text} " for text in texts))
    text_ends = np.cumsum([len(text) + 2 for text in texts])
    text_starts = np.append(0, text_ends[:-1])
    char_map, is_letter = _build_character_tables(characters)
    has_letter = np.logical_or.reduceat(is_letter[characters], text_starts)

    normalised = char_map[characters]
    keep_mask = np.append(
        True, (normalised[1:] != _SPACE) | (normalised[:-1] != _SPACE)
    )
    keep_mask[text_starts] = True
    lengths = np.add.reduceat(keep_mask, text_starts)
    normalised = normalised[keep_mask]
    text_ends = np.cumsum(lengths)
    text_index_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )

    keys = np.empty((MAX_NGRAM_LENGTH, len(normalised)), np.uint32)
    hashes = np.zeros(len(normalised), np.uint32)
    for shift in range(MAX_NGRAM_LENGTH):
        hashes = (hashes + np.roll(normalised, -shift)) * _MULTIPLIER
        keys[shift] = text_index_bits | hashes >> 32 - FEATURE_BITS
        for offset_from_end in range(1, shift + 1):
            keys[shift, np.maximum(text_ends - offset_from_end, 0)] = _NOT_AN_NGRAM
    keys = keys.ravel()
    keys.sort()
    keys = keys[: np.searchsorted(keys, np.uint32(_NOT_AN_NGRAM))]
    key_starts = run_starts(keys)
    distinct_keys = keys[key_starts]
    offsets = np.searchsorted(
        distinct_keys >> FEATURE_BITS, np.arange(len(texts) + 1, dtype=np.uint32)
    )
    features = (distinct_keys & N_FEATURES - 1).astype(np.int32)
    return NgramCounts(
        offsets, features, np.diff(key_starts, append=len(keys)), has_letter
    )


def _build_character_tables(characters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a code point map (letters and marks to lower case, all else to a space) and an is-letter mask."""
    char_counts = np.bincount(characters)
    char_map = np.full(len(char_counts), _SPACE, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code in np.flatnonzero(char_counts):
        if (category := unicodedata.category(chr(code))[0]) in "LM":
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    return char_map, is_letter
