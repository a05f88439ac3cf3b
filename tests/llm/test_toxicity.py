"""Tests for the toxicity classifier. All toxic terms are synthetic nonsense words."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm.jobs import toxicity_scores
from lotledger.llm.toxicity import (
    FtrlOptimizer,
    FtrlSettings,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset
from tests.support.frames import create_df

LABEL_SCHEMA = "doc_id bigint, label int"
# One unigram, one bigram and one skip-gram are toxic. The words of the last two are non-toxic in any other arrangement.
LABELED_PHRASES = [
    ("grobnix", 1),
    ("wuzz flarp", 1),
    ("snib {} jorm", 1),
    ("flarp wuzz", 0),
    ("jorm {} snib", 0),
    ("wuzz {} jorm", 0),
    ("snib flarp", 0),
    ("{}", 0),
]


def example(number: int) -> tuple[str, int]:
    words, (phrase, label) = (
        generate_words(number, 61),
        LABELED_PHRASES[number % len(LABELED_PHRASES)],
    )
    return " ".join([*words[:30], phrase.format(words[30]), *words[31:]]), label


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(*map(example, range(800)), strict=True)
    return documents(spark, texts), create_df(
        spark, list(enumerate(labels)), LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training, FtrlSettings(shard_bytes=200_000))


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts, labels = zip(*map(example, range(1000, 1200)), strict=True)
    assert ((model.probabilities(pa.array(texts)) >= 0.7) == labels).mean() >= 0.99
    assert 0 < len(model.features) < 300


def test_detects_toxic_word_at_end_of_long_text_ignoring_case_and_punctuation(model):
    assert model.probabilities(pa.array(["fine " * 50_000 + "“GROBNIX!”"]))[0] >= 0.7


def test_distinguishes_multiple_stem_variants_from_one_benign_word_with_same_prefix(
    spark,
):
    def make_text_with_variants(number: int) -> str:
        variants = [
            f"grobnix{number}x{suffix}"
            for suffix in ((0, 1) if number % 4 == 0 else (0, 0))
        ]
        return " ".join([*generate_words(number, 40), *variants])

    labels_df = create_df(
        spark, [(number, int(number % 4 == 0)) for number in range(400)], LABEL_SCHEMA
    )
    model = fit_toxicity(
        documents(spark, map(make_text_with_variants, range(400))), labels_df
    )
    scores = model.probabilities(
        pa.array(map(make_text_with_variants, range(400, 500)))
    )
    assert np.flatnonzero(scores >= 0.7).tolist() == list(range(0, 100, 4))


def test_two_ftrl_updates_match_hand_computed_weights():
    optimizer = FtrlOptimizer(2, FtrlSettings(alpha=1, beta=1, l1=0.2, l2=0.5))
    optimizer.learn(np.array([0, 1]), np.array([1.0, 0.2]), 1)
    assert optimizer.weights().tolist() == pytest.approx([0.3 / 2, 0])
    optimizer.learn(np.array([0]), np.array([1.0]), 1)
    gradient = 1 / (1 + math.exp(-0.15)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    z_accumulator = -0.5 + gradient - (gradient_norm - 0.5) * 0.15
    assert optimizer.weights()[0] == pytest.approx(
        (-z_accumulator - 0.2) / (1 + gradient_norm + 0.5)
    )


def test_scores_all_edge_case_rows(spark, model):
    rows = [(n, text, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "grobnix", None, None)
    ] * 2
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    scores = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in scores] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert (
        scores[0].score
        == scores[1].score
        == pytest.approx(1 / (1 + math.exp(-model.bias)))
    )
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(
        docs_df.where("doc_id IS NOT NULL")
    )
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = documents(spark, ["a", None, "b"])
    labels_df = create_df(
        spark, [(0, None), (None, 1), (2, 0), (2, 1), (9, 1)], LABEL_SCHEMA
    )
    assert [
        row.score
        for row in score_toxicity(docs_df, fit_toxicity(docs_df, labels_df)).collect()
    ] == [0.5] * 3


def test_training_handles_null_texts_and_single_class_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, [None, "", "a"]))
    model = fit_toxicity(
        docs_df.union(docs_df), create_df(spark, [(0, 0), (1, 0), (2, 0)], LABEL_SCHEMA)
    )
    assert model.probabilities(pa.array(["anything"]))[0] < 0.5


def test_model_respects_max_weights_and_is_independent_of_partitioning(training):
    settings = replace(FtrlSettings(), max_examples=300, max_weights=5)
    first, second = (
        fit_toxicity(training[0].repartition(num_partitions), training[1], settings)
        for num_partitions in (1, 5)
    )
    assert len(first.features) == 5
    assert (first.features.tolist(), first.weights.tolist()) == (
        second.features.tolist(),
        second.weights.tolist(),
    )


def test_holdout_set_has_high_recall_and_low_false_positive_rate(spark, test_data):
    source_dir = str(test_data / "sf0.1")
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    holdout_df = (
        toxicity_scores(spark, source_dir).where("held_out").join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        holdout_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] >= 0.9
    assert positive_rate_by_label[0] <= 0.01
