"""Cache tokenization per distinct word, since a few frequent words make up most of a corpus."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from notesieve.llm.blocks import (
    to_list_array,
    concat_ranges,
    from_utf8_buffers,
    to_utf8_buffers,
)

MAX_CACHE_BYTES = 24 << 20

_BYTE_MIXERS = np.random.default_rng(1).integers(1 << 63, size=256) | 1


class WordCache:
    """Encode texts word by word, caching each word's token IDs until the cache is full.

    ``cuts[a, b]`` is true if a text can be split between bytes ``a`` and ``b`` without changing its
    tokens. ``encode_words`` maps distinct non-empty words to lists of token IDs of type ``id_type``.
    """

    def __init__(
        self,
        cuts: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
        id_type: pa.DataType = pa.int32(),
    ):
        self._cuts = cuts.ravel()
        self._encode_words = encode_words
        # The empty word is a sentinel with the maximum hash, so binary search always returns a valid index.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], pa.list_(id_type))
        self._hashes = np.array([np.iinfo(np.int64).max])
        self._places = np.zeros(1, np.int32)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each text."""
        data, text_offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_utf8_buffers(data, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return to_list_array(
            ids.values,
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word, encoding any cache misses.

        Hash lookups are verified by string comparison, so collisions only affect performance.
        """
        hashes = _word_hashes(words)
        order = np.argsort(hashes)
        slots = np.empty_like(order)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = self._places[slots]
        is_miss = pc.not_equal(self._words.take(cache_indices), words).to_numpy(
            zero_copy_only=False
        )
        misses, ids = order[is_miss[order]], self._ids
        if len(misses):
            cache_indices[misses] = len(ids) + np.arange(len(misses))
            new_words = words.take(misses)
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
            if ids.nbytes + self._words.nbytes + new_words.nbytes <= MAX_CACHE_BYTES:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
                self._hashes = np.insert(self._hashes, slots[misses], hashes[misses])
                self._places = np.insert(
                    self._places, slots[misses], cache_indices[misses]
                )
        return ids.take(cache_indices)


def _word_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_buffers(words)
    positions_in_word = concat_ranges(np.zeros(len(words), np.int64), np.diff(offsets))
    return np.add.reduceat(
        data * _BYTE_MIXERS[positions_in_word.astype(np.uint8)], offsets[:-1]
    )
