"""Tests that token files match full-text tokenization, are sorted by document ID and support selective reads."""

import json
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from notesieve.llm import queries, word_cache
from notesieve.llm.byte_bpe import TextEncoder
from notesieve.llm.corpus import BYTE_BPE_FILE, tokenizer_path
from notesieve.llm.token_files import Layout, read_token_files, write_token_files
from tests.helpers import assert_rows_equal, get_physical_plan
from tests.llm.corpora import create_docs_df, generate_text

PIECES = [
    *"ab é1.,'!漢🙂\n\t\r\x1c\x85\xa0 　",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(tokenizer_path(BYTE_BPE_FILE)).read_text()


@pytest.fixture(scope="module")
def library(definition) -> Tokenizer:
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def encoder(definition) -> TextEncoder:
    return TextEncoder(definition)


def test_query_matches_reference_tokenizer(spark, corpus, library):
    result = sorted(
        queries.token_files(spark, corpus.folder).collect(), key=lambda row: row.start
    )
    expected = []
    for doc_id, text in corpus.texts:
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        expected.append(
            (doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
    assert_rows_equal(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in result], expected
    )
    assert result == sorted(
        result, key=lambda row: (row.doc_id is None, row.doc_id or 0)
    )
    assert [row.start for row in result] == [
        0,
        *(row.start + row.n_tokens for row in result),
    ][:-1]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(PIECES), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_full_cache_does_not_affect_encoding(definition, library, monkeypatch):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", 2_000)
    encoder = TextEncoder(definition)
    for text in generate_text(1, 20), generate_text(2, 2_000), generate_text(1, 40):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text).ids
        ]


def test_word_hash_collisions_do_not_affect_encoding(definition, library, monkeypatch):
    monkeypatch.setattr(word_cache, "_BYTE_MIXERS", np.zeros(256, np.int64))
    encoder = TextEncoder(definition)
    for text in generate_text(1, 50), generate_text(2, 50), generate_text(1, 50):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            library.encode(text).ids
        ]


def test_bpe_merges_do_not_cross_word_boundaries(definition):
    config = json.loads(definition)
    model = config["model"]
    config["added_tokens"], model["vocab"]["qĠ"] = [], len(model["vocab"])
    model["merges"].insert(
        0, "q Ġ" if isinstance(model["merges"][0], str) else ["q", "Ġ"]
    )
    config, text = json.dumps(config), " aq bq cq"
    assert TextEncoder(config).encode(pa.array([text])).to_pylist() == [
        Tokenizer.from_str(config).encode(text).ids
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    texts = ["Hello,  World", ""]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        TextEncoder(Path(path).read_text()).encode(pa.array(texts)).to_pylist()
        == expected
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout(spark, tmp_path, library, encoding, stored_as):
    docs = create_docs_df(spark, *(generate_text(seed, 200) for seed in range(600)))
    layout = Layout(
        encoding, shard_text_bytes=400_000, row_group_bytes=40_000, page_rows=16
    )
    write_token_files(docs, str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 50256, layout)

    shards = [
        pq.read_metadata(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    row_groups = [
        shard.row_group(i) for shard in shards for i in range(shard.num_row_groups)
    ]
    assert len(row_groups) > len(shards) > 1
    bounds = [
        bound
        for group in row_groups
        for bound in (group.column(0).statistics.min, group.column(0).statistics.max)
    ]
    assert bounds == sorted(bounds)
    for group in row_groups:
        assert stored_as in group.column(3).encodings
        assert group.column(0).has_column_index and group.column(3).has_offset_index

    tokens_df = read_token_files(spark, str(tmp_path))
    single_doc_df = tokens_df.filter("doc_id = 321").select("token_ids")
    assert "EqualTo(doc_id,321)" in get_physical_plan(single_doc_df)
    assert single_doc_df.first()[0] == [
        *library.encode(generate_text(321, 200)).ids,
        50256,
    ]
    assert "token_ids" not in get_physical_plan(tokens_df.select("doc_id", "start"))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, str(tmp_path), tokenizer_path(BYTE_BPE_FILE), 0)
