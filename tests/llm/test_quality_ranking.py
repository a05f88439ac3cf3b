"""Tests for learning a quality ranking from pairwise preferences. The low-quality texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm.jobs import quality_scores
from lotledger.llm.quality_ranking import (
    fit_bradley_terry,
    fit_ranker,
    estimate_reject_share,
    preferences_from_labels,
    rank_quality,
    extract_text_features,
    threshold_quality,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.frames import create_df

LABEL_SCHEMA = "doc_id bigint, label int"
STRENGTH_SCHEMA = "doc_id bigint, strength double"


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([1.5, -0.5, 0.0])
    features = rng.normal(size=(500, 3))
    first, second = rng.integers(500, size=(2, 40_000))
    first_wins = rng.random(40_000) < 1 / (
        1 + np.exp((features[second] - features[first]) @ true_weights)
    )
    better = np.where(first_wins, first, second)
    worse = np.where(first_wins, second, first)
    assert fit_bradley_terry(features, better, worse, 1e-6, 30) == pytest.approx(
        true_weights, abs=0.05
    )


def test_text_features_are_independent_of_batching():
    batched = extract_text_features(pa.array(EDGE_CASE_TEXTS * 2))
    unbatched = np.vstack(
        [
            extract_text_features(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS * 2
        ]
    )
    assert np.array_equal(batched, unbatched)
    assert np.isfinite(batched).all()


def test_ranker_trained_on_adjacent_quality_levels_orders_unseen_texts(spark):
    def make_text(doc_id):
        return " ".join(
            word + "$$" * (i % 3 < doc_id % 4)
            for i, word in enumerate(generate_words(doc_id, 120))
        )

    docs_df = documents(spark, map(make_text, range(240)))
    pairs = [(n, n + 1) for n in range(200) if n % 4 < 3] + [(None, 1), (999, 0)]
    ranker = fit_ranker(
        docs_df, create_df(spark, pairs, "better_id bigint, worse_id bigint")
    )
    held_out_rows = (
        rank_quality(docs_df.where("doc_id >= 200"), ranker)
        .orderBy(F.desc("strength"))
        .collect()
    )
    assert [row.doc_id % 4 for row in held_out_rows] == sorted(
        row.doc_id % 4 for row in held_out_rows
    )


def test_preference_pairs_respect_limits_and_prefer_positive_labels(spark):
    labels_df = create_df(
        spark,
        [(n, n % 2) for n in range(400)] + [(None, 1), (500, None), (501, 0), (501, 1)],
        LABEL_SCHEMA,
    )
    pairs = preferences_from_labels(labels_df, max_labelled=50, max_pairs=200).collect()
    assert len(pairs) == 200
    assert len({doc_id for pair in pairs for doc_id in pair}) == 50
    assert all(
        better % 2 == 1 and worse % 2 == 0 and max(better, worse) < 400
        for better, worse in pairs
    )


@pytest.mark.parametrize(
    "share, rejected", [(0, 0), (0.2, 2), (0.4, 2), (0.6, 6), (1, 10)]
)
def test_threshold_uses_quantile_and_keeps_ties(spark, share, rejected):
    strengths_df = create_df(
        spark,
        list(enumerate([-3.0, -1.0, 0.5, 0.5, 0.5, 0.5, 1.0, 2.0, 3.0, 9.0])),
        STRENGTH_SCHEMA,
    )
    predicted = [
        row.predicted for row in threshold_quality(strengths_df, share).collect()
    ]
    assert predicted == [0] * rejected + [1] * (10 - rejected)


def test_reject_share_includes_unlabelled_documents(spark):
    strengths_df = create_df(spark, [(n, float(n)) for n in range(10)], STRENGTH_SCHEMA)
    assert (
        estimate_reject_share(
            strengths_df, create_df(spark, [(1, 0), (6, 1), (8, 1)], LABEL_SCHEMA)
        )
        == 0.4
    )
    assert (
        estimate_reject_share(strengths_df, create_df(spark, [(6, 1)], LABEL_SCHEMA))
        == 0
    )


@pytest.mark.parametrize("labelled", [[], [(0, 0), (1, 0), (5, 1), (10, 0)]])
def test_scores_edge_case_rows_with_or_without_labels(spark, labelled):
    rows = [
        (doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None, "no id", None, None)]
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    labels_df = create_df(spark, labelled, LABEL_SCHEMA)
    ranker = fit_ranker(docs_df, preferences_from_labels(labels_df))
    strengths_df = rank_quality(docs_df, ranker)
    scores = [
        row.score
        for row in threshold_quality(
            strengths_df, estimate_reject_share(strengths_df, labels_df)
        ).collect()
    ]
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert threshold_quality(rank_quality(docs_df.limit(0), ranker), 0.5).isEmpty()


def test_classifies_held_out_documents_accurately(spark, test_data):
    corpus_dir = str(test_data / "sf0.01")
    labels_df = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    predictions_df = (
        quality_scores(spark, corpus_dir).where("held_out").join(labels_df, "doc_id")
    )
    keep_rate_by_label = dict(
        predictions_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert keep_rate_by_label[1] >= 0.97
    assert keep_rate_by_label[0] <= 0.1
