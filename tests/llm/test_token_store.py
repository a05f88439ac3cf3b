"""Tests for writing and reading token IDs compressed with a shared dictionary."""

import hashlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from lotledger.llm.token_store import Codec, StoreSettings, TokenStore
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import get_explain_plan
from tests.support.frames import create_df
from tests.support.settings import CLUSTER_LIKE_SETTINGS, session_settings

EOS_TOKEN_ID = 2
TEXTS = [*EDGE_CASE_TEXTS, *(" ".join(generate_words(seed, 30)) for seed in range(600))]


@pytest.fixture(scope="module")
def store(spark, word_tokenizer, tmp_path_factory):
    docs_df = with_conflicting_columns(documents(spark, TEXTS)).repartition(3)
    settings = StoreSettings(
        dictionary_bytes=8000, sample_documents=400, block_bytes=2000
    )
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        return TokenStore.write(
            docs_df,
            str(tmp_path_factory.mktemp("store")),
            word_tokenizer,
            EOS_TOKEN_ID,
            settings,
        )


def stored(df) -> list[tuple]:
    return [
        (row.doc_id, row.start, row.n_tokens, unpack_token_ids(row.ids))
        for row in df.orderBy("start").collect()
    ]


def test_read_returns_all_documents_with_offsets_in_doc_id_order(store, library_ids):
    expected_ids = [library_ids(text) + [EOS_TOKEN_ID] for text in TEXTS]
    offsets = accumulate(map(len, expected_ids), initial=0)
    assert stored(store.read()) == [
        (doc_id, next(offsets), len(ids), ids)
        for doc_id, ids in enumerate(expected_ids)
    ]
    assert store.blocks().select("part").distinct().count() > 1


def test_fetch_by_doc_id_uses_predicate_pushdown(store):
    fetched_df = store.fetch([500, 3, 99_999])
    assert "LessThanOrEqual(first_doc_id,500)" in get_explain_plan(fetched_df)
    assert stored(fetched_df) == stored(store.read().where("doc_id IN (3, 500)"))
    assert store.fetch([]).isEmpty()


def test_dictionary_is_sufficient_to_decompress_frames_and_reduces_size(
    store, library_ids
):
    [dictionary] = pq.read_table(f"{store.location}/dictionary")[
        "dictionary"
    ].to_pylist()
    block = (
        pq.read_table(f"{store.location}/blocks")
        .sort_by("first_doc_id")
        .to_pylist()[-2]
    )
    assert block["dictionary_sha256"] == hashlib.sha256(dictionary).hexdigest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    payloads = [
        decompressor.decompress(block["frames"][start:end])
        for start, end in pairwise(block["byte_offsets"])
    ]
    expected = [
        library_ids(TEXTS[doc_id]) + [EOS_TOKEN_ID] for doc_id in block["doc_ids"]
    ]
    assert [np.frombuffer(payload, "<u2").tolist() for payload in payloads] == expected
    assert len(block["frames"]) < sum(
        len(zstandard.compress(payload)) for payload in payloads
    )


def test_read_rejects_mismatched_dictionary(spark, store):
    mismatched_store = TokenStore(spark, store.location)
    mismatched_store.codec = Codec(bytes(100), 2)
    with pytest.raises(PythonException, match="needs the dictionary"):
        mismatched_store.read().collect()


def test_write_fails_if_store_exists(spark, store, word_tokenizer):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        TokenStore.write(
            documents(spark, ["a"]), store.location, word_tokenizer, EOS_TOKEN_ID
        )


def test_stores_null_and_duplicate_doc_ids_and_token_ids_above_uint16(
    spark, word_tokenizer, library_ids, tmp_path
):
    rows = [(5, "b"), (5, "a"), (5, "a"), (None, None), (-1, "c")]
    docs_df = create_df(spark, [(*row, None, None) for row in rows], DOCUMENT_SCHEMA)
    actual = stored(
        TokenStore.write(docs_df, str(tmp_path), word_tokenizer, 70_000).read()
    )
    sorted_rows = [rows[i] for i in (3, 4, 1, 2, 0)]
    assert [(row[0], row[3]) for row in actual] == [
        (doc_id, [*library_ids(text), 70_000]) for doc_id, text in sorted_rows
    ]


def test_empty_input_produces_empty_store(spark, word_tokenizer, tmp_path):
    assert (
        TokenStore.write(
            documents(spark, []), str(tmp_path), word_tokenizer, EOS_TOKEN_ID
        )
        .read()
        .isEmpty()
    )
