"""Tests for job output digests, checked against the tokenizer libraries and Python reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lotledger.llm import jobs
from lotledger.llm.__main__ import main
from lotledger.llm.corpus import is_held_out
from lotledger.llm.tokenizing import tokenizer_file
from tests.llm.test_simhash import fingerprint_by_hand
from tests.support.compare import to_multiset


@pytest.fixture(scope="module")
def texts(sample_corpus) -> dict[int, str]:
    table = pq.read_table(f"{sample_corpus}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_stored_token_ids_have_expected_offsets_and_checksums(
    spark, sample_corpus, texts, library_ids
):
    ids_by_doc = {doc_id: library_ids(text) + [2] for doc_id, text in texts.items()}
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, ids in ids_by_doc.items()
    ]
    assert to_multiset(jobs.stored_token_ids(spark, sample_corpus)) == to_multiset(
        expected
    )


def test_packed_pieces_have_expected_checksums(
    spark, sample_corpus, texts, library_ids
):
    ids_by_doc = {doc_id: library_ids(text) + [0] for doc_id, text in texts.items()}
    pieces = [
        (doc_id, start, ids[start : start + 2048])
        for doc_id, ids in ids_by_doc.items()
        for start in range(0, len(ids), 2048)
    ]
    expected = [
        (doc_id, start // 2048, start, len(ids), zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, ids in pieces
    ]
    assert to_multiset(
        jobs.packed_pieces(spark, sample_corpus).drop("sequence_id", "offset")
    ) == to_multiset(expected)


def test_fingerprints_are_16_digit_hex_strings(spark, sample_corpus, texts):
    fingerprints_df = jobs.near_duplicate_documents(spark, sample_corpus).select(
        "doc_id", "fingerprint"
    )
    assert dict(fingerprints_df.collect()) == {
        doc_id: f"{fingerprint_by_hand(text):016x}" for doc_id, text in texts.items()
    }


def test_piece_round_trip_runs_from_cli(spark, sample_corpus, texts, tmp_path):
    main(["piece_round_trip", sample_corpus, f"{tmp_path}/result"])
    processor = SentencePieceProcessor(model_file=str(tokenizer_file(jobs.PIECE_MODEL)))
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(ids), processor.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert to_multiset(spark.read.parquet(f"{tmp_path}/result")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, sample_corpus, tmp_path, job
):
    docs_df, labels_df = (
        spark.read.parquet(f"{sample_corpus}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs_df.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    held_out_mask = is_held_out(F.col("doc_id")).cast("int")
    flipped_df = labels_df.withColumns(
        {name: F.col(name).bitwiseXOR(held_out_mask) for name in ("toxic", "quality")}
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    scores = job(spark, sample_corpus).collect()
    assert to_multiset(job(spark, str(tmp_path))) == to_multiset(scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
