"""End-to-end tests for the corpus pipeline. The texts and the toxic term are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support.frames import create_df

CLEAN_DOCS = {
    doc_id: " ".join(generate_words(doc_id, 60 + doc_id)) for doc_id in range(120)
} | {120: " ".join(generate_words(120, 9000))}
TOXIC_DOCS = {
    doc_id: " ".join([*generate_words(doc_id, 80), "grobnix"])
    for doc_id in range(200, 240)
}
LOW_QUALITY_DOCS = {300: CLEAN_DOCS[0].replace(" ", "$$ ")} | dict(
    enumerate(EDGE_CASE_TEXTS, 301)
)
DUPLICATE_DOCS = {400: CLEAN_DOCS[1], 401: CLEAN_DOCS[120] + " postscript"}
UNIQUE_TEXT = " ".join(generate_words(500, 300))
PARTIAL_DUPLICATE_DOCS = {500: f"{CLEAN_DOCS[2]} {UNIQUE_TEXT}"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | PARTIAL_DUPLICATE_DOCS
    )
    rows = [
        (doc_id, text, "en" if doc_id % 9 else None, "web", None)
        for doc_id, text in texts.items()
    ]
    docs_df = create_df(
        spark, [*rows, rows[5], (None,) * 5], f"{DOCUMENT_SCHEMA}, n_chars bigint"
    )
    with_conflicting_columns(docs_df).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS
    ]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_stages_drop_expected_documents_and_remainder_is_packed(
    spark, corpus, library_ids, tmp_path
):
    pieces = (
        corpus_pipeline.run(spark, corpus, location=str(tmp_path))
        .orderBy("doc_id", "piece")
        .collect()
    )
    expected = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | LOW_QUALITY_DOCS
        | DUPLICATE_DOCS
        | PARTIAL_DUPLICATE_DOCS
    )
    for (stage_name, _), dropped_docs in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, TOXIC_DOCS, DUPLICATE_DOCS, {}],
        strict=False,
    ):
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in dropped_docs
        }
        stage_df = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert (
            stage_df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        )
        assert {row.doc_id for row in stage_df.collect()} == set(expected)

    expected[500] = UNIQUE_TEXT
    assert dict(stage_df.select("doc_id", "n_chars").collect()) == {
        doc_id: len(text) for doc_id, text in expected.items()
    }
    packed_ids = {doc_id: [] for doc_id in expected}
    for piece in pieces:
        packed_ids[piece.doc_id] += unpack_token_ids(piece.ids)
    assert packed_ids == {
        doc_id: library_ids(text) + [0] for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert stage(
        spark, spark.read.parquet(f"{corpus}/documents.parquet").limit(0), corpus
    ).isEmpty()
