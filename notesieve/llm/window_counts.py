"""Count the word windows (n-grams) in a corpus and find each text's windows that occur more than once.

Emitting one row per window would shuffle many times the size of the corpus. Instead:

1. Each block of texts hashes and pre-aggregates its windows, sending every *distinct* hash and its local count
   to that hash's bucket. Even a passage found in a third of all texts therefore costs one entry per block.
2. Each bucket sums the counts and responds only for hashes that occur more than once.
3. Each block collects its responses and propagates them to every occurrence in the block.

The bucket count scales with the input size, so memory use stays bounded. Entries with the same block and bucket
are packed into one row and take under ten bytes each. At terabyte scale each row holds few entries, and the cost
approaches that of one row per distinct window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from notesieve.llm.blocks import (
    blocks,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    to_utf8_buffers,
)

TEXT_BYTES_PER_BUCKET = 6 << 20

# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 50_000

# Odd bases for two independent hashes: one fingerprints a window, the other assigns its bucket.
_FINGERPRINT_HASH_BASE = 0x9E3779B97F4A7C15
_PARTITION_HASH_BASE = 0xD1342543DE82EF95

# A message carries either ``entries`` for a bucket or a block's metadata: the ``keys`` and ``sizes`` of its texts.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "block": pa.int64(),
        "entries": pa.binary(),
        "keys": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
    }
)
_PLACE_BYTES = 4
_LOCAL_COUNT_BYTES = 4
_COUNT_BYTES = 6


@dataclass(frozen=True)
class RepeatedWindows:
    """The position and corpus-wide count of each repeated window in a block of texts, in text order."""

    keys: np.ndarray
    n_windows: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray


def rabin_karp(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each ``values[start:stop]`` in constant time per window."""
    powers = np.cumprod(np.full(len(values), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(values), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    hashes = (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
    return hashes ^ (hashes >> 32)


@dataclass(frozen=True)
class WindowCounter:
    """Counts sliding windows of ``width`` words, splitting on ASCII whitespace.

    With ``as_shingles``, matching is case-insensitive, a text shorter than ``width`` forms one window, each
    window counts once per text, and results include 48-bit hashes. Otherwise every occurrence counts, windows
    are compared by 64-bit hash, and the returned hashes are 0. In both modes, the independent bucket hash
    further reduces collisions.
    """

    width: int
    as_shingles: bool = False

    def find_repeats(
        self,
        texts: DataFrame,
        finalize_block: Callable[[RepeatedWindows], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count windows across all (``key``, ``text``) rows and apply ``finalize_block`` to each block's repeats."""
        if self.width < 1:
            raise ValueError("a window needs at least one word")
        n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_buckets = max(shuffle_partitions, math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET))
        n_tasks = min(n_buckets, max(shuffle_partitions, MAX_TASKS))
        message_schema = from_arrow_schema(_MESSAGE_SCHEMA)
        # Sort so that a task retried after executor loss produces identical blocks.
        sorted_texts = texts.select("key", "text").sortWithinPartitions("key")
        requests = sorted_texts.mapInArrow(
            lambda batches: self._send(batches, n_buckets), message_schema
        )
        by_bucket = requests.repartitionById(n_tasks, "bucket").groupBy("bucket")
        responses = by_bucket.applyInArrow(
            lambda bucket: self._answer(bucket), message_schema
        )
        by_block = responses.repartition(n_tasks, "block").groupBy("block")
        return by_block.applyInArrow(
            lambda block: finalize_block(self._gather(block)), schema
        )

    @property
    def _question_bytes(self) -> tuple[int, int]:
        return _LOCAL_COUNT_BYTES, 6 if self.as_shingles else 8

    @property
    def _answer_bytes(self) -> tuple[int, int]:
        return _COUNT_BYTES, 6 if self.as_shingles else 0

    def _hash_windows(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the fingerprint and partition hash of every window, and the window count of each text."""
        encoded = (
            (pc.utf8_lower(texts) if self.as_shingles else texts)
            .cast(pa.large_binary())
            .to_pylist()
        )
        hashes_per_text = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
            for text in encoded
        ]
        word_hashes = np.concatenate(hashes_per_text)
        n_words = np.array([len(hashes) for hashes in hashes_per_text])
        widths = np.clip(n_words, 1 if self.as_shingles else self.width, self.width)
        sizes = np.maximum(n_words - widths + 1, 0)
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], sizes)
        stops = starts + np.repeat(widths, sizes)
        return (
            rabin_karp(word_hashes, starts, stops, _FINGERPRINT_HASH_BASE),
            rabin_karp(word_hashes, starts, stops, _PARTITION_HASH_BASE),
            sizes,
        )

    def _send(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for block_index, block in enumerate(blocks(batches)):
            hashes, partition_hashes, sizes = self._hash_windows(block["text"])
            codes = _codes(hashes)
            is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
            first_positions = np.flatnonzero(is_first)
            duplicate_positions = np.flatnonzero(~is_first)
            counted_positions = (
                _first_occurrences_per_text(
                    duplicate_positions, codes, first_positions, sizes
                )
                if self.as_shingles
                else duplicate_positions
            )
            counts = 1 + np.bincount(
                codes[counted_positions], minlength=len(first_positions)
            )

            buckets = (partition_hashes[first_positions] % n_buckets).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            starts = run_starts(buckets[order])
            positions = first_positions[order]
            block_ids = np.full(len(starts) + 1, partition_id << 32 | block_index)
            requests = _pack_messages(
                starts,
                positions,
                [counts[order], hashes[positions]],
                self._question_bytes,
            )
            yield _build_message_batch(
                bucket=buckets[order[starts]], block=block_ids[1:], entries=requests
            )
            yield _build_message_batch(
                bucket=[(partition_id + block_index) % n_buckets],
                block=block_ids[:1],
                entries=_pack_messages(
                    np.array([0]),
                    duplicate_positions,
                    [first_positions[codes[duplicate_positions]]],
                    [_PLACE_BYTES],
                ),
                keys=[block["key"].to_numpy()],
                sizes=[sizes],
            )

    def _answer(self, messages: pa.Table) -> pa.Table:
        block_metadata, requests = _split_key_messages(messages)
        block_ids, (positions, counts, hashes) = _unpack_messages(
            requests, self._question_bytes
        )
        codes = _codes(hashes)
        totals = np.bincount(codes, counts).astype(np.int64)[codes]
        repeated = np.flatnonzero(totals > 1)
        starts = run_starts(block_ids[repeated])
        entries = _pack_messages(
            starts,
            positions[repeated],
            [totals[repeated], hashes[repeated]],
            self._answer_bytes,
        )
        responses = _build_message_batch(
            block=block_ids[repeated[starts]], entries=entries
        )
        return pa.Table.from_batches(
            [*block_metadata.cast(_MESSAGE_SCHEMA).to_batches(), responses]
        )

    def _gather(self, messages: pa.Table) -> RepeatedWindows:
        block_metadata, responses = _split_key_messages(messages)
        keys, sizes = (
            block_metadata[name][0].values.to_numpy() for name in ("keys", "sizes")
        )
        offsets = lengths_to_offsets(sizes)
        _, (response_positions, *values) = _unpack_messages(
            responses, self._answer_bytes
        )
        _, (duplicate_positions, first_positions) = _unpack_messages(
            block_metadata, [_PLACE_BYTES]
        )
        counts_and_hashes = np.zeros((2, offsets[-1]), np.int64)
        counts_and_hashes[:, response_positions] = values
        counts_and_hashes[:, duplicate_positions] = counts_and_hashes[
            :, first_positions
        ]
        positions = np.flatnonzero(counts_and_hashes[0])
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        return RepeatedWindows(
            keys,
            sizes,
            text_indices,
            positions - offsets[text_indices],
            *counts_and_hashes[:, positions],
        )


def _codes(hashes: np.ndarray) -> np.ndarray:
    """Dictionary-encode the hashes, assigning codes in order of first appearance."""
    return pa.array(hashes).dictionary_encode().indices.to_numpy()


def _first_occurrences_per_text(
    duplicate_positions: np.ndarray,
    codes: np.ndarray,
    first_positions: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the ``duplicate_positions`` that are a window's first occurrence within their own text."""
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    cross_text_positions = duplicate_positions[
        text_indices[duplicate_positions]
        != text_indices[first_positions[codes[duplicate_positions]]]
    ]
    return cross_text_positions[
        np.unique(
            text_indices[cross_text_positions] << 32 | codes[cross_text_positions],
            return_index=True,
        )[1]
    ]


def _split_key_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    return messages.filter(messages["keys"].is_valid()), messages.filter(
        messages["keys"].is_null()
    )


def _build_message_batch(**columns: Sequence) -> pa.RecordBatch:
    null_columns = {
        field.name: pa.nulls(len(columns["block"]), field.type)
        for field in _MESSAGE_SCHEMA
    }
    return pa.record_batch(null_columns | columns, _MESSAGE_SCHEMA)


def _pack_messages(
    starts: np.ndarray,
    positions: np.ndarray,
    columns: Sequence[np.ndarray],
    widths: Sequence[int],
) -> pa.Array:
    """Serialize entries into one binary message per offset in ``starts``.

    Positions ascend within each message and are delta-encoded. Each column is truncated to the number of
    low-order bytes given in ``widths``.
    """
    offsets = np.append(starts, len(positions))
    widths = [_PLACE_BYTES, *widths]
    deltas = np.diff(positions, prepend=0)
    valid_starts = starts[starts < len(positions)]
    deltas[valid_starts] = positions[valid_starts]
    data = np.empty(len(positions) * sum(widths), np.uint8)
    plane_indices = _byte_plane_indices(offsets, sum(widths))
    for values, width in zip([deltas, *columns], widths):
        for plane in values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]:
            data[next(plane_indices)] = plane
    buffers = [
        None,
        pa.py_buffer((offsets * sum(widths)).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_messages(
    messages: pa.Table, widths: Sequence[int]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Deserialize messages into ``(block_ids, [positions, *columns])``, with one value per entry in message order."""
    widths = [_PLACE_BYTES, *widths]
    data, byte_offsets = to_utf8_buffers(messages["entries"].combine_chunks())
    offsets = byte_offsets // sum(widths)
    fields = np.zeros((len(widths), offsets[-1]), "<i8")
    plane_indices = _byte_plane_indices(offsets, sum(widths))
    for values, width in zip(fields, widths):
        for plane in values.view(np.uint8).reshape(-1, 8).T[:width]:
            plane[:] = data[next(plane_indices)]
    sizes = np.diff(offsets)
    cumulative_deltas = lengths_to_offsets(fields[0])
    fields[0] = cumulative_deltas[1:] - np.repeat(
        cumulative_deltas[offsets[:-1]], sizes
    )
    return np.repeat(messages["block"].to_numpy(), sizes), list(fields)


def _byte_plane_indices(offsets: np.ndarray, entry_bytes: int) -> Iterator[np.ndarray]:
    """Yield the buffer indices of each byte plane. A message stores byte 0 of every entry, then byte 1, and so on.

    This byte-stream-split layout turns the high bytes of small values into long runs of zeros, which
    compress well in the shuffle.
    """
    sizes = np.diff(offsets)
    base_indices = concat_ranges(offsets[:-1] * entry_bytes, sizes)
    strides = np.repeat(sizes, sizes)
    return (base_indices + byte * strides for byte in range(entry_bytes))
