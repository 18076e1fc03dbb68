"""Tests that Viterbi encoding matches the SentencePiece library's token IDs and that decoding restores the text."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from notesieve.llm import queries
from notesieve.llm.corpus import PIECE_MODEL_FILE, tokenizer_path
from notesieve.llm.piece_codec import decode_pieces, encode_pieces, parse_piece_model
from notesieve.sources.frames import create_small_dataframe
from tests.helpers import assert_rows_equal

PIECES = [
    *"aeht é1.=-*ﬁＡ漢🙂▁\n\r\x00",
    "   ",
    " " * 17,
    "the",
    "tion",
    "ing",
    "====",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(tokenizer_path(PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return parse_piece_model(content)


@pytest.fixture(scope="module", params=["bpe", "unigram", "tidy spaces"])
def variant(request, content):
    """Return our encoder and the reference tokenizer for the original model or a variant with one setting changed."""
    proto = ModelProto.FromString(content)
    proto.normalizer_spec.remove_extra_whitespaces = request.param == "tidy spaces"
    if request.param == "unigram":
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -4 - piece_id / 4_096
    model_bytes = proto.SerializeToString()
    return parse_piece_model(model_bytes).encoder(), SentencePieceProcessor(
        model_proto=model_bytes
    )


def test_query_matches_sentencepiece(spark, corpus, content):
    reference = SentencePieceProcessor(model_proto=content)
    expected = [
        (doc_id, len(ids), str(ids), True)
        for doc_id, text in corpus.texts
        for ids in [reference.encode(text)]
    ]
    result = queries.piece_ids(spark, corpus.folder).collect()
    assert_rows_equal(
        [
            (row.doc_id, row.n_tokens, str(row.token_ids), row.round_trip)
            for row in result
        ],
        expected,
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_sentencepiece_on_arbitrary_text(variant, texts):
    encode, reference = variant
    assert encode(pa.array(texts)).to_pylist() == [
        reference.encode(text) for text in texts
    ]


def test_decoding_restores_every_text(spark, odd, model):
    encoded_df = encode_pieces(
        spark.read.parquet(f"{odd.folder}/documents.parquet"), model
    )
    assert_rows_equal(decode_pieces(encoded_df, model), odd.texts)


def test_decoding_handles_null_control_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 264, 2], [264, -5, 99_999, None], [264, 3 + 0xFF]]
    decoded_df = decode_pieces(
        create_small_dataframe(
            spark, enumerate(id_lists), "doc_id long, token_ids array<int>"
        ),
        model,
    )
    assert_rows_equal(decoded_df, enumerate(["", "", "a", "a ⁇  ⁇  ⁇ ", "a�"]))


def test_flags_lossy_round_trip(spark, model):
    assert (
        not encode_pieces(
            create_small_dataframe(spark, [(1, "a▁b")], "doc_id long, text string"),
            model,
        )
        .first()
        .round_trip
    )


def test_rejects_unsupported_model_type(content):
    proto = ModelProto.FromString(content)
    proto.trainer_spec.model_type = TrainerSpec.WORD
    with pytest.raises(ValueError, match="unigram or BPE"):
        parse_piece_model(proto.SerializeToString())
