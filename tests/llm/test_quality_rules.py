"""Tests for text statistics, robust covariance and quality filtering. The low-quality texts are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from lotledger.llm.quality_rules import drop_low_quality, evaluate_quality
from lotledger.llm.robust_covariance import (
    RobustCovariance,
    chi_squared_cdf,
    chi_squared_quantile,
)
from lotledger.llm.text_statistics import text_statistics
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


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark):
    rng = random.Random(0)
    tokens = ["a ", "b ", "A ", "#é ", "\n", " \n", "\r\n", "🦜 "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        *("".join(rng.choices(tokens, k=n)) for n in range(150)),
    ]
    counts = text_statistics(documents(spark, texts), "doc_id").collect()
    assert [tuple(row[1:6]) for row in counts] == list(map(counted_by_hand, texts))
    assert counted_by_hand("a b c # a b c\n\nx\n\nx") == (9, 9, 1, 1, 6)


def test_chi_squared_matches_reference_values():
    assert chi_squared_quantile(0.975, 5) == pytest.approx(12.8325, abs=1e-4)
    assert chi_squared_cdf(3.841459, 1) == pytest.approx(0.95)


def test_robust_covariance_ignores_outliers_and_minimizes_determinant(
    spark, cluster_like
):
    rng = np.random.default_rng(1)
    covariance = np.array([[1.0, 0.8], [0.8, 2.0]])
    large_group = np.vstack(
        [
            rng.multivariate_normal([3, -1], covariance, 6000),
            rng.normal(30, 1, (300, 2)),
        ]
    )
    small_group = np.vstack([rng.normal(0, 1, (9, 2)), rng.normal(9, 3, (6, 2))])
    rows = [
        (key, point)
        for key, points in (("large", large_group), (None, small_group))
        for point in points.tolist()
    ]
    points_df = create_df(spark, rows, "key string, point array<double>")
    estimates = {
        row.key: row
        for row in RobustCovariance((1e-4, 1e-4), support=0.6)
        .fit(points_df, ["key"])
        .collect()
    }

    assert estimates["large"].center == pytest.approx([3, -1], abs=0.1)
    assert np.linalg.inv(estimates["large"].precision) == pytest.approx(
        covariance, rel=0.2
    )
    best_subset = min(
        combinations(small_group, 9),
        key=lambda subset: np.linalg.det(np.cov(np.transpose(subset))),
    )
    assert estimates[None].center == pytest.approx(np.mean(best_subset, axis=0))


@pytest.fixture(scope="module")
def corpus(spark):
    """Documents with an `expected` column indicating whether each should pass the quality filter."""
    low_quality = {
        "symbols": " ".join(f"{word}$$" for word in generate_words(1, 90)),
        "menu": " ".join(
            word + " |" * (i % 2) for i, word in enumerate(generate_words(4, 90))
        ),
        "shouting": " ".join(generate_words(2, 90)).upper(),
        "run together": " ".join(word * 4 for word in generate_words(3, 90)),
    }
    cases = [
        (" ".join(generate_words(seed, 60 + seed)), "en", "web", True)
        for seed in range(10, 110)
    ]
    cases += [
        (" ".join(generate_words(5, 40_000)), "en", "web", True),
        (" ".join(generate_words(6, 50)), None, None, True),
    ]
    cases += [(" ".join([*generate_words(9, 90), "$5", "&", "10%"]), "en", "web", True)]
    cases += [
        (text, "en", "web", False)
        for text in [
            *low_quality.values(),
            " ".join(generate_words(7, 49)),
            *EDGE_CASE_TEXTS,
        ]
    ]
    cases += [(low_quality["shouting"], "en", "web", False)] * 200 + [
        (low_quality["symbols"], None, None, False)
    ]
    # Symbol-heavy text is typical for this source, so a document without symbols is the outlier.
    cases += [
        (
            " ".join(f"{word}$$" for word in generate_words(seed, seed)),
            "en",
            "prices",
            True,
        )
        for seed in range(200, 270)
    ]
    cases += [(" ".join(generate_words(8, 90)), "en", "prices", False)]
    cases += [
        (" ".join(generate_words(seed, 70 + seed % 90)), "fr", "web", True)
        for seed in range(300, 400)
    ]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    rows += [
        rows[0],
        (0, low_quality["symbols"], "en", "web", False),
        (None, *cases[1]),
        (None, None, None, None, False),
    ]
    return with_conflicting_columns(
        create_df(spark, rows, f"{DOCUMENT_SCHEMA}, expected boolean")
    )


def test_quality_is_evaluated_per_group(corpus):
    result_df = evaluate_quality(corpus)
    assert not re.search("Python|Pandas|Arrow", get_explain_plan(result_df))
    rows = result_df.collect()
    assert to_multiset([(row.doc_id, row.kept) for row in rows]) == to_multiset(
        corpus.select("doc_id", "expected")
    )
    for row in rows:
        assert (
            row.base_failed
            == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
            == (row.distance is None)
        )


def test_drop_low_quality_returns_passing_rows_unchanged(corpus, cluster_like):
    filtered_df = drop_low_quality(corpus)
    assert filtered_df.columns == corpus.columns
    assert to_multiset(filtered_df) == to_multiset(corpus.where("expected"))


def test_rejects_heavy_repetition_but_keeps_moderate_repetition(spark):
    def make_text(n_repeats: int) -> str:
        unique_lines = [
            " ".join(words) for words in np.array_split(generate_words(1, 154), 9)
        ]
        return "\n".join(unique_lines + [" ".join(generate_words(2, 6))] * n_repeats)

    texts = [
        make_text(11),
        make_text(6),
        *(" ".join(generate_words(seed, 60 + seed)) for seed in range(10, 110)),
    ]
    repetitive_row, *other_rows = (
        evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert (
        repetitive_row.n_dup_lines,
        repetitive_row.n_repeat_words,
        repetitive_row.n_words,
    ) == (10, 66, 220)
    assert not repetitive_row.base_failed and not repetitive_row.kept
    assert all(row.kept for row in other_rows)


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([" ".join(generate_words(0, 60)), None], [True, False])]
)
def test_handles_empty_input_and_single_valid_document(spark, texts, kept):
    assert [
        row.kept
        for row in evaluate_quality(documents(spark, texts)).orderBy("doc_id").collect()
    ] == kept
