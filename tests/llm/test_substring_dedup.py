"""Tests for substring deduplication, checked against a brute-force sliding-window search."""

import random

import duckdb
import pytest

from lotledger.crosscheck import crosscheck_sql
from lotledger.llm.jobs import repeated_passages
from lotledger.llm.substring_dedup import (
    DIFFERENCE_COVERS,
    find_duplicate_spans,
    remove_duplicate_spans,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import to_multiset, get_explain_plan
from tests.support.frames import create_df
from tests.support.settings import session_settings


def brute_force_removed_positions(
    texts: list[str | None], window: int
) -> list[set[int]]:
    seen, removed = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed.append(
            {
                start + i
                for start, ngram in enumerate(ngrams)
                if ngram in seen
                for i in range(window)
            }
        )
        seen.update(ngrams)
    return removed


def assert_equals_brute_force(spark, texts, window, partitions):
    actual = (
        find_duplicate_spans(documents(spark, texts).repartition(partitions), window)
        .orderBy("doc_id")
        .collect()
    )
    for row, text, removed in zip(
        actual, texts, brute_force_removed_positions(texts, window), strict=True
    ):
        assert {
            position for span in row.removed_spans for position in range(*span)
        } == removed
        assert (row.n_words, row.n_removed) == (len(words_of(text)), len(removed))
        assert words_of(row.text) == [
            word
            for position, word in enumerate(words_of(text))
            if position not in removed
        ]
        assert removed or row.text == text


@pytest.mark.parametrize("period, cover", DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_finds_window_length_duplicate_at_every_alignment(spark):
    texts = []
    for case in range(31 * 31):
        offset_a, offset_b = divmod(case, 31)
        texts += [
            " ".join([filler] * count + generate_words(case, 50))
            for filler, count in (("A", offset_a), ("B", offset_b))
        ]
    texts += [
        " ".join(["C", *generate_words(0, 49), "D"]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert_equals_brute_force(spark, texts, 50, partitions=4)


@pytest.mark.parametrize("window, partitions", [(1, 2), (6, 5), (12, 1), (50, 3)])
def test_overlapping_edited_and_frequent_spans_match_brute_force(
    spark, cluster_like, window, partitions
):
    rng = random.Random(window)
    shared_words = generate_words(0, 6 * window + 20)
    texts = []
    for seed in range(1, 120):
        start = rng.randrange(len(shared_words))
        words = (
            generate_words(seed, seed % 9)
            + shared_words[start : start + rng.randrange(4 * window)]
            + ["la"] * seed
        )
        words[rng.randrange(len(words))] = rng.choice(["edit", "change"])
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_equals_brute_force(spark, texts + texts[:1] * 60, window, partitions)


def test_preserves_extra_columns_whitespace_and_edge_case_rows(spark):
    cases = [
        (1, "a b c", "a b c"),
        (2, " x\n\na  b\tc\ny a b c ", " x\n\ny "),
        (3, "a b c", ""),
        (3, "a b c", ""),
        (3, "not the same text a b c", "not the same text "),
        (3, None, None),
        (4, "p q r p q r", "p q r p q r"),
        (4, "p q r p q r", "p q r p q r"),
        (5, None, None),
        (None, "a b c", "a b c"),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(
            create_df(
                spark,
                [(case[0], case[text_index], None, "web") for case in cases],
                DOCUMENT_SCHEMA,
            )
        )
        for text_index in (1, 2)
    )
    deduplicated_df = remove_duplicate_spans(docs_df, window=3)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(expected_df)
    assert remove_duplicate_spans(docs_df.limit(0)).isEmpty()


def test_job_matches_reference_sql_and_reuses_shuffle_exchange(
    spark, sample_corpus, cluster_like
):
    result_df = repeated_passages(spark, sample_corpus)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_corpus}/documents.parquet").create_view("documents")
        assert to_multiset(result_df) == to_multiset(
            conn.sql(crosscheck_sql(repeated_passages)).fetchall()
        )
    all_columns_df = remove_duplicate_spans(
        spark.read.parquet(f"{sample_corpus}/documents.parquet")
    )
    all_columns_df.collect()
    assert "ReusedExchange" in get_explain_plan(
        result_df
    ) and "ReusedExchange" in get_explain_plan(all_columns_df)
