"""Segment words into SentencePiece pieces with a vectorized Viterbi search.

Words are batched by length and processed one character per step. At each step, the rolling hashes of all
substrings ending at that character are looked up in the sorted piece keys, and the best-scoring candidate is
stored as the backpointer for each word.

For a unigram model, the best path is the one with the highest total score. BPE scores are merge ranks, so their
sum is meaningless. However, the BPE encoding is the only path on which every pair of adjacent pieces, encoded
in isolation, yields the same two pieces. The same search finds it once all other transitions are pruned.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from notesieve.llm.blocks import run_starts

NO_PIECE = -1

_BASE = 0x9E3779B97F4A7C15
_SLOT_BITS = 20


class PieceTable:
    """A model's vocabulary stored as arrays. ``pieces`` maps each piece string to its id and score.

    Every array indexed by id has a trailing sentinel entry for :data:`NO_PIECE`.
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        unknown_id: int,
        unknown_score: float,
        is_bpe: bool,
    ):
        merges = (
            {piece: _merge_steps(piece, pieces) for piece in pieces} if is_bpe else {}
        )
        reachable = {
            piece: entry for piece, entry in pieces.items() if merges.get(piece, True)
        }
        ids = np.array([piece_id for piece_id, _ in reachable.values()])
        size = max(ids.max(), unknown_id) + 2
        self.unknown_id = unknown_id
        self.is_bpe = is_bpe
        self.longest = max(map(len, reachable))

        self.scores = np.full(size, -np.inf, np.float32)
        self.scores[ids], self.scores[unknown_id] = [
            score for _, score in reachable.values()
        ], unknown_score
        self.lengths = np.ones(size, np.int32)
        self.lengths[ids] = [len(piece) for piece in reachable]
        self.hashes = np.zeros(size, np.uint64)
        self.hashes[ids] = np.fromiter(map(_hash, reachable), np.uint64)
        self.shifts = np.uint64(_BASE) ** self.lengths.astype(np.uint64)
        self.key_ids = ids[np.argsort(self.hashes[ids])].astype(np.int32)
        self.keys = self.hashes[self.key_ids]

        # The BPE merge stages of all pieces, stored contiguously. Stage 0 is reserved for unknown characters.
        stages = [(unknown_id, unknown_id, -np.inf)]
        self.first_stage = np.zeros(size, np.int32)
        for piece, (piece_id, _) in reachable.items() if is_bpe else ():
            self.first_stage[piece_id] = len(stages)
            stages += merges[piece]
        self.left_ends, self.right_ends, self.next_merges = (
            np.array(column, dtype)
            for column, dtype in zip(zip(*stages), (np.int32, np.int32, np.float32))
        )


class Segmenter:
    """Per-task Viterbi segmenter that caches which adjacent pieces BPE leaves unmerged."""

    def __init__(self, table: PieceTable):
        self._table = table
        self._has_key = np.zeros(1 << _SLOT_BITS, bool)
        self._has_key[_hash_slots(table.keys)] = True
        self._known_pairs = np.full(1 << _SLOT_BITS, -1, np.int64)
        self._known_apart = np.zeros(1 << _SLOT_BITS, bool)

    def segment(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the id of the piece ending at each character of the concatenated words, or :data:`NO_PIECE`."""
        ids_by_end = np.full(len(characters), NO_PIECE, np.int32)
        lengths = np.diff(offsets)
        order = np.argsort(lengths, kind="stable")
        for start, stop in pairwise([*run_starts(lengths[order]), len(order)]):
            positions = (
                offsets[order[start:stop]] + np.arange(lengths[order[start]])[:, None]
            )
            backpointers = self._search(characters[positions])
            word_indices = np.arange(stop - start)
            ends = np.full(stop - start, len(positions))
            while len(word_indices):
                ids_by_end[positions[ends - 1, word_indices]] = piece_ids = (
                    backpointers[ends, word_indices]
                )
                ends = ends - self._table.lengths[piece_ids]
                word_indices = word_indices[ends > 0]
                ends = ends[ends > 0]
        return ids_by_end

    def _search(self, words: np.ndarray) -> np.ndarray:
        """Return the last piece on the best path for each word prefix. Each column of ``words`` is one word."""
        table = self._table
        columns = np.arange(words.shape[1])
        best_scores = np.zeros((len(words) + 1, len(columns)), np.float32)
        backpointers = np.full(best_scores.shape, table.unknown_id, np.int32)
        # One row per substring ending at the current position, longest first.
        hashes = np.zeros((0, len(columns)), np.uint64)
        zero_row = np.zeros((1, len(columns)), np.uint64)
        for end, character in enumerate(words, start=1):
            hashes = (
                np.concatenate([hashes, zero_row])[-table.longest :] + (character + 1)
            ) * np.uint64(_BASE)
            starts = slice(end - len(hashes), end)
            piece_ids = self._probe(hashes)
            piece_ids[-1, piece_ids[-1] == NO_PIECE] = table.unknown_id
            if table.is_bpe:
                candidates = np.flatnonzero(piece_ids != NO_PIECE)
                unmerged = self._stay_apart(
                    backpointers[starts].take(candidates), piece_ids.take(candidates)
                )
                piece_ids.put(candidates[~unmerged], NO_PIECE)
            path_scores = best_scores[starts] + table.scores[piece_ids]
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_rows, columns],
                piece_ids[best_rows, columns],
            )
        return backpointers

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the piece id for each hash. A bitmap prefilter skips the binary search for most misses."""
        table = self._table
        piece_ids = np.full(hashes.shape, NO_PIECE, np.int32)
        candidates = np.flatnonzero(self._has_key[_hash_slots(hashes)])
        lookup_keys = hashes.take(candidates)
        positions = np.searchsorted(table.keys[:-1], lookup_keys)
        piece_ids.put(
            candidates,
            np.where(
                table.keys[positions] == lookup_keys, table.key_ids[positions], NO_PIECE
            ),
        )
        return piece_ids

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) << 32 | right_ids
        slots = _hash_slots(pair_keys.view(np.uint64) * np.uint64(_BASE))
        unmerged = self._known_apart[slots]
        misses = np.flatnonzero(self._known_pairs[slots] != pair_keys)
        if len(misses):
            unmerged[misses] = self._replay_merges(left_ids[misses], right_ids[misses])
            self._known_pairs[slots[misses]], self._known_apart[slots[misses]] = (
                pair_keys[misses],
                unmerged[misses],
            )
        return unmerged

    def _replay_merges(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Replay each pair's merges in priority order, returning True where no merge crosses the boundary."""
        table = self._table
        unmerged = np.ones(len(left_ids), bool)
        active_pairs = np.flatnonzero(
            (left_ids != table.unknown_id) & (right_ids != table.unknown_id)
        )
        left = table.first_stage[left_ids[active_pairs]]
        right = table.first_stage[right_ids[active_pairs]]
        while len(active_pairs):
            before = table.right_ends[left]
            after = table.left_ends[right]
            cross_score = table.scores[
                self._probe(
                    table.hashes[before] * table.shifts[after] + table.hashes[after]
                )
            ]
            left_score = table.next_merges[left]
            right_score = table.next_merges[right]
            merges_across = (cross_score > left_score) & (cross_score >= right_score)
            unmerged[active_pairs[merges_across]] = False
            pending = ~merges_across & np.isfinite(np.maximum(left_score, right_score))
            active_pairs = active_pairs[pending]
            left = (left + (left_score >= right_score))[pending]
            right = (right + (left_score < right_score))[pending]
        return unmerged


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _SLOT_BITS).view(np.int64)


def _hash(piece: str) -> int:
    value = 0
    for character in piece:
        value = (value + ord(character) + 1) * _BASE % (1 << 64)
    return value


def _merge_steps(
    piece: str, pieces: Mapping[str, tuple[int, float]]
) -> list[tuple[int, int, float]]:
    """Return the BPE merge stages of a piece as (first part id, last part id, next merge score) tuples.

    Returns an empty list if BPE cannot produce the piece.
    """
    if not all(character in pieces for character in piece):
        raise ValueError(f"the piece {piece!r} has a character that is no piece itself")
    parts, stages = list(piece), []
    while len(parts) > 1:
        scores = [
            pieces.get(left + right, (None, -np.inf))[1]
            for left, right in pairwise(parts)
        ]
        if max(scores) == -np.inf:
            return []
        stages.append((pieces[parts[0]][0], pieces[parts[-1]][0], max(scores)))
        merge_index = scores.index(max(scores))
        parts[merge_index : merge_index + 2] = [
            parts[merge_index] + parts[merge_index + 1]
        ]
    return [*stages, (pieces[piece][0], pieces[piece][0], -np.inf)]
