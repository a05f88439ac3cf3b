"""Tests for vectorised BPE, checked against the sentencepiece library."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lotledger.llm.arrays import lengths_to_offsets
from lotledger.llm.jobs import PIECE_MODEL
from lotledger.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from lotledger.llm.tokenizing import tokenizer_file
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support.frames import create_df


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_file(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.parse(model_file.read_bytes())


def assert_encoding_matches_library(model, library, texts):
    ids, offsets = model.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in np.split(ids, offsets[1:])[:-1]] == [
        library.encode(text or "") for text in texts
    ]


@given(
    texts=st.lists(
        st.text(st.sampled_from("  ▁\n\tthein=-.") | st.characters(codec="utf-8"))
    )
)
@settings(deadline=None, max_examples=300)
def test_encode_matches_library_for_arbitrary_text(model, library, texts):
    assert_encoding_matches_library(model, library, texts)


def test_ties_and_long_words_merge_leftmost_first(model, library):
    char_runs = [
        character * count + "x"
        for character in " =a."
        for count in (*range(1, 40), 127, 128, 129, 5000)
    ]
    long_words = [
        "".join(generate_words(0, 20_000)),
        "".join(random.Random(0).choices("aeinst", k=50_000)),
    ]
    assert_encoding_matches_library(model, library, char_runs + long_words)


def test_encode_matches_library_for_vocabulary_and_sample_corpus(
    model, library, sample_corpus
):
    pieces = [library.id_to_piece(piece_id) for piece_id in range(library.vocab_size())]
    texts = pq.read_table(f"{sample_corpus}/documents.parquet")["text"].to_pylist()
    assert_encoding_matches_library(model, library, pieces + texts)


@given(
    rows=st.lists(
        st.lists(
            st.integers(0, 3)
            | st.integers(125, 265)
            | st.integers(0, 31_999)
            | st.just(28_705)
        )
    )
)
@settings(deadline=None, max_examples=300)
def test_decode_matches_library_for_arbitrary_ids(model, library, rows):
    ids = np.array([piece_id for row in rows for piece_id in row], np.uint32)
    assert model.decode(ids, lengths_to_offsets(list(map(len, rows)))).to_pylist() == [
        library.decode(row) for row in rows
    ]


def test_rejects_model_with_normalization(model_file):
    # The normalizer flags are at the end of the serialized model; this enables extra whitespace removal.
    patched_bytes = model_file.read_bytes().replace(
        b"\x18\x01\x20\x002\x00", b"\x18\x01\x20\x012\x00"
    )
    with pytest.raises(ValueError, match="without normalization"):
        PieceModel.parse(patched_bytes)


def test_edge_case_rows_round_trip_on_spark(spark, model_file, library):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "no id", None, None)]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    actual = decode_pieces(encode_pieces(docs_df, model_file), model_file).collect()
    expected = [
        (row[0], library.encode(row[1] or "", add_bos=True, add_eos=True))
        for row in rows
    ]
    assert [(row.doc_id, unpack_token_ids(row.ids)) for row in actual] == expected
    assert [row.text for row in actual] == [library.decode(ids) for _, ids in expected]
    assert decode_pieces(
        encode_pieces(docs_df.limit(0), model_file), model_file
    ).isEmpty()
    assert (
        decode_pieces(
            create_df(spark, [(1, None)], "doc_id bigint, ids binary"), model_file
        )
        .first()
        .text
        == ""
    )
