"""Byte-level BPE encoding with the ``tokenizers`` library, called only for words missing from a per-task cache."""

from __future__ import annotations

import json
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, decoders, pre_tokenizers

from notesieve.llm.blocks import (
    to_list_array,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)
from notesieve.llm.word_cache import WordCache

_WORDS_PER_CALL = 64

# A plain word is a space followed by Latin letters, which the pre-tokenizer regex never splits.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_PLAIN_WORD = f"^ [{_LETTERS}]+$"
_CROSS_WORD_TOKEN = re.compile(f"[{_LETTERS}\N{REPLACEMENT CHARACTER}] ")

# The character that represents a space in a byte-level vocabulary.
_SPACE = "Ġ"


class TextEncoder:
    """Encodes texts to the same token ids as the tokenizer in ``tokenizer_json``, without adding special tokens.

    A standard byte-level tokenizer is run word by word with caching. Any other tokenizer encodes whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = _find_safe_split_pairs(json.loads(tokenizer_json))
        if self._cuts is not None:
            self._token_bytes = _token_lengths(self._tokenizer)
            self._plain_tokenizer = _without_split_pattern(self._tokenizer)
            self._cache = WordCache(self._cuts, self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cuts is None:
            return pa.array(
                (_ids(self._tokenizer, text) for text in texts.to_pylist()),
                pa.list_(pa.int32()),
            )
        return self._cache.encode(texts)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Plain words skip the pre-tokenizer regex, which takes half of the library's runtime."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_rows = np.flatnonzero(is_plain)
        other_rows = np.flatnonzero(~is_plain)
        plain_ids = self._encode_runs(self._plain_tokenizer, words.take(plain_rows))
        other_ids = self._encode_runs(self._tokenizer, words.take(other_rows))
        return pa.concat_arrays([plain_ids, other_ids]).take(
            np.argsort(np.concatenate([plain_rows, other_rows]))
        )

    def _encode_runs(self, tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
        """Encode each run of independent words in one call, then split the ids per word by byte length."""
        data, offsets = to_utf8_buffers(words)
        is_run_start = np.ones(len(offsets), bool)
        is_run_start[1:-1] = ~self._cuts[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_run_start[::_WORDS_PER_CALL] = True
        runs = from_utf8_buffers(data, offsets[is_run_start]).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(_ids(tokenizer, run) for run in runs), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def _ids(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _without_split_pattern(tokenizer: Tokenizer) -> Tokenizer:
    """Return a regex-free tokenizer for runs of plain words, or the original if that could change the ids."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    space_tokens = [
        decoders.ByteLevel().decode([token])
        for token in tokenizer.get_vocab()
        if _SPACE in token[1:]
    ]
    if any(map(_CROSS_WORD_TOKEN.search, space_tokens)) or any(
        " " in token or token.isalpha() for token in added_tokens
    ):
        return tokenizer
    plain_tokenizer = Tokenizer(tokenizer.model)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    return plain_tokenizer


def _find_safe_split_pairs(config: dict) -> np.ndarray | None:
    """Return a mask of the byte pairs that the byte-level regex always splits, or None for unsupported tokenizers."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        return None
    can_split = np.zeros((256, 256), bool)
    can_split[
        np.ix_(list(string.ascii_letters.encode()), list(string.punctuation.encode()))
    ] = True
    can_split[0x21:0x7F, list(b" \n")] = True
    # Split between a multi-byte character and a space only if its last byte rules out Unicode whitespace.
    whitespace_last_bytes = {
        chr(code).encode()[-1] for code in range(0x80, 0x3001) if chr(code).isspace()
    }
    can_split[
        [byte for byte in range(0x80, 0xC0) if byte not in whitespace_last_bytes],
        ord(" "),
    ] = True
    for token in added_tokens:
        token_bytes = list(token["content"].encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's length in bytes, indexed by id. A byte-level token has one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths
