"""Encode texts as SentencePiece token ids and decode them map-side, without a shuffle."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from notesieve.llm.blocks import (
    blocks,
    code_points,
    to_list_array,
    lengths_to_offsets,
    to_utf8_buffers,
)
from notesieve.llm.piece_viterbi import NO_PIECE, PieceTable, Segmenter
from notesieve.llm.rows import select_texts
from notesieve.llm.word_cache import WordCache
from notesieve.sources import files

# SentencePiece's whitespace marker, and the penalty subtracted from the lowest piece score for unknown characters.
_SPACE_SIGN = "▁"
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model in the form that tasks need; see :func:`parse_piece_model`."""

    table: PieceTable
    # The decoded bytes for each token id, and the token id for each byte if byte fallback is enabled.
    surfaces: pa.Array
    byte_ids: np.ndarray | None
    # Mask of adjacent byte pairs at which a text can be split into independently encoded words.
    cuts: np.ndarray
    adds_space: bool
    # The serialized model, set only if normalization involves more than adding a leading space.
    normalizer: bytes | None

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that encodes texts as token ids. It caches encoded words, so create one per task."""
        segmenter = Segmenter(self.table)
        cache = WordCache(self.cuts, lambda words: self._encode_words(words, segmenter))
        processor = self.normalizer and SentencePieceProcessor(
            model_proto=self.normalizer
        )
        return lambda texts: cache.encode(self._normalize(texts, processor))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to UTF-8 bytes. Out-of-vocabulary ids decode as the unknown token."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.surfaces)),
            flat_ids,
            self.table.unknown_id,
        )
        surfaces = to_list_array(
            self.surfaces.take(valid_ids),
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        decoded = pc.binary_join(surfaces, pa.scalar(b"", pa.large_binary()))
        if self.adds_space:
            decoded = pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, b""),
                decoded,
            )
        return decoded

    def _normalize(
        self, texts: pa.Array, processor: SentencePieceProcessor | None
    ) -> pa.Array:
        if processor:
            texts = pa.array(map(processor.normalize, texts.to_pylist()), texts.type)
        elif self.adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, _SPACE_SIGN, " ")

    def _encode_words(self, words: pa.Array, segmenter: Segmenter) -> pa.ListArray:
        data, offsets = to_utf8_buffers(words)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        ids_by_end_char = segmenter.segment(
            code_points(data.tobytes().decode()), np.searchsorted(char_starts, offsets)
        )
        ids_by_offset = np.full(len(data), NO_PIECE, np.int32)
        ids_by_offset[char_starts] = ids_by_end_char
        if self.byte_ids is not None:
            is_unknown = np.repeat(
                ids_by_end_char == self.table.unknown_id,
                np.diff(char_starts, append=len(data)),
            )
            ids_by_offset[is_unknown] = self.byte_ids[data[is_unknown]]
        token_positions = np.flatnonzero(ids_by_offset != NO_PIECE)
        return to_list_array(
            ids_by_offset[token_positions], np.searchsorted(token_positions, offsets)
        )


def parse_piece_model(model_bytes: bytes) -> PieceModel:
    """Parse the contents of a SentencePiece ``.model`` file. User-defined pieces are not supported."""
    model = ModelProto.FromString(model_bytes)
    piece_types = ModelProto.SentencePiece
    spec = model.trainer_spec
    normalizer = model.normalizer_spec
    if (
        spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
        or spec.treat_whitespace_as_suffix
        or any(
            piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for piece in model.pieces
        )
    ):
        raise ValueError("expected a plain unigram or BPE model")

    pieces = {}
    surfaces = []
    byte_ids = np.full(256, NO_PIECE, np.int32)
    for piece_id, piece in enumerate(model.pieces):
        if piece.type == piece_types.NORMAL:
            piece_text = piece.piece.replace(_SPACE_SIGN, " ")
            pieces[piece_text] = piece_id, piece.score
            surfaces.append(piece_text.encode())
        elif piece.type == piece_types.BYTE:
            surfaces.append(bytes.fromhex(re.fullmatch("<0x(..)>", piece.piece)[1]))
            byte_ids[ord(surfaces[-1])] = piece_id
        else:
            surfaces.append(
                spec.unk_surface.encode() if piece.type == piece_types.UNKNOWN else b""
            )

    # It is safe to split between two characters that are never adjacent within a piece.
    boundaries = np.ones((256, 256), bool)
    boundaries[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        boundaries[pair] = False

    unknown_score = min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
    return PieceModel(
        table=PieceTable(
            pieces, spec.unk_id, unknown_score, spec.model_type == TrainerSpec.BPE
        ),
        surfaces=pa.array(surfaces, pa.large_binary()),
        byte_ids=byte_ids if spec.byte_fallback else None,
        cuts=boundaries,
        adds_space=normalizer.add_dummy_prefix,
        normalizer=(
            model_bytes
            if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
            else None
        ),
    )


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a ``.model`` file from any filesystem accessible to the Spark session."""
    return parse_piece_model(files.read_bytes(spark, path))


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``doc_id`` with its ``token_ids``, ``n_tokens`` and whether the ids decode to the original text.

    The ids match the SentencePiece library's output, except that a model without byte fallback emits one
    unknown id per unknown character. Null and empty texts have no tokens. ``round_trip`` is false when encoding
    is lossy, e.g. for a literal ``▁``, which decodes to a space. Every row is returned, regardless of
    its id, and no shuffle is required.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.encoder()
        for block in blocks(batches):
            ids = encoder(block["text"])
            round_trip = pc.equal(
                model.decode(ids), block["text"].cast(pa.large_binary())
            )
            columns = [
                block["doc_id"],
                ids,
                ids.value_lengths().cast(pa.int64()),
                round_trip,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "token_ids", "n_tokens", "round_trip"]
            )

    return select_texts(docs).mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Return each ``doc_id`` with the ``text`` decoded from its ``token_ids``.

    A null list decodes to an empty string. Control pieces are dropped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return model.decode(ids).cast(pa.binary())

    return encoded.select(
        "doc_id",
        F.make_valid_utf8(decode_udf("token_ids").cast("string")).alias("text"),
    )
