"""Improved consistent weighted sampling (Ioffe, 2010), and the weighted Jaccard similarity it estimates."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from notesieve.llm.blocks import lengths_to_offsets

_TABLE_BITS = 12
_ELEMENTS_PER_BATCH = 256


@dataclass(frozen=True)
class WeightedMinHash:
    """Weighted MinHash LSH with signatures of ``bands * rows`` samples.

    Two vectors match on each sample with probability equal to their weighted Jaccard similarity. With the
    defaults, a pair collides in at least one band with probability 0.9998 at similarity 0.8, and 0.008 at 0.3.
    """

    bands: int = 36
    rows: int = 7
    seed: int = 1

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of 48-bit element hashes with positive weights.

        Each sample encodes the selected element and its quantization level as one integer.
        """
        steps, log_scales, phases = self._draws
        columns = np.arange(self.bands * self.rows)
        min_log_ranks = np.full(len(columns), np.inf, np.float32)
        signature = np.zeros(len(columns), np.int64)
        for start in range(0, len(elements), _ELEMENTS_PER_BATCH):
            batch = slice(start, start + _ELEMENTS_PER_BATCH)
            step, log_scale, phase = (
                table[elements[batch] >> (i * _TABLE_BITS) & (len(table) - 1)]
                for i, table in enumerate((steps, log_scales, phases))
            )
            levels = np.floor(
                np.log(weights[batch, None], dtype=np.float32) / step + phase
            )
            log_ranks = log_scale - step * (levels - phase + 1)
            min_rows = log_ranks.argmin(axis=0)
            is_new_min = log_ranks[min_rows, columns] < min_log_ranks
            min_log_ranks[is_new_min] = log_ranks[min_rows, columns][is_new_min]
            signature[is_new_min] = (
                elements[batch][min_rows]
                ^ levels[min_rows, columns].astype(np.int64) << 48
            )[is_new_min]
        return signature

    def buckets(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket ID per band."""
        return (
            self.samples(elements, weights).reshape(self.bands, self.rows)
            * self._mixers
        ).sum(axis=1)

    @cached_property
    def _draws(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lookup tables for the three random variates needed per element and sample.

        Each table is indexed by a different bit range of the element's hash. This gives 2**36 combinations
        and is much cheaper than generating new random values for every element.
        """
        rng = np.random.default_rng(self.seed)
        shape = (1 << _TABLE_BITS, self.bands * self.rows)
        steps, scales = (rng.standard_gamma(2, shape, np.float32) for _ in range(2))
        return steps, np.log(scales), rng.random(shape, np.float32)

    @cached_property
    def _mixers(self) -> np.ndarray:
        return (
            np.random.default_rng([self.seed, 1]).integers(
                1 << 63, size=(self.bands, self.rows)
            )
            | 1
        )


def pack_vector(elements: np.ndarray, weights: np.ndarray) -> bytes:
    """Serialize a sparse vector to bytes. ``elements`` must be non-empty and sorted in ascending order."""
    return elements.astype("<i8").tobytes() + weights.astype("<f4").tobytes()


def weighted_intersection(left: bytes, right: bytes) -> float:
    """Sum the element-wise minimum weights of two packed vectors (the weighted Jaccard numerator)."""
    (left_elements, left_weights), (right_elements, right_weights) = _unpack_vector(
        left
    ), _unpack_vector(right)
    indices = np.searchsorted(right_elements[:-1], left_elements)
    return float(
        np.minimum(left_weights, right_weights[indices]).sum(
            where=right_elements[indices] == left_elements, dtype=float
        )
    )


class VectorBlock:
    """A block of sparse vectors in CSR layout for vectorized one-to-all comparison."""

    def __init__(self, vectors: Sequence[bytes]):
        elements, weights = zip(*map(_unpack_vector, vectors))
        unique_elements, self._codes = np.unique(
            np.concatenate(elements), return_inverse=True
        )
        self._weights = np.concatenate(weights)
        self._offsets = lengths_to_offsets([len(row) for row in elements])
        self._n_elements = len(unique_elements)

    def overlaps(self, index: int) -> np.ndarray:
        """Return the :func:`weighted_intersection` of the vector at ``index`` with every vector in the block."""
        row_slice = slice(*self._offsets[index : index + 2])
        dense = np.zeros(self._n_elements, np.float32)
        dense[self._codes[row_slice]] = self._weights[row_slice]
        return np.add.reduceat(
            np.minimum(dense[self._codes], self._weights),
            self._offsets[:-1],
            dtype=float,
        )


def _unpack_vector(vector: bytes) -> tuple[np.ndarray, np.ndarray]:
    size = len(vector) // 12
    return np.frombuffer(vector, "<i8", size), np.frombuffer(
        vector, "<f4", size, 8 * size
    )
