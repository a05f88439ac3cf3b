"""Tests for embedding deduplication with multi-index search, checked against brute-force comparison."""

import numpy as np
import pytest

from lotledger.llm.embedding_dedup import (
    SearchSettings,
    deduplicate_vectors,
    cluster_embeddings,
    plan_search,
)
from lotledger.llm.multi_index import MultiIndex
from tests.llm.support import label_connected_components, with_conflicting_columns
from tests.support.compare import to_multiset
from tests.support.frames import create_df

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def embeddings(spark, vectors: np.ndarray):
    return create_df(spark, list(enumerate(vectors.tolist())), EMBEDDING_SCHEMA)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    return unit_vectors @ unit_vectors.T >= 0.95


def make_near_threshold_pairs(
    dim: int, n_pairs: int, n_near_duplicates: int
) -> np.ndarray:
    """Generate pairs just above the similarity threshold, followed by one cluster of distinct near-duplicates."""
    rng = np.random.default_rng(3)
    anchors, orthogonal = np.linalg.qr(rng.normal(size=(n_pairs, dim, 2))).Q.transpose(
        2, 0, 1
    )
    neighbors = 0.9501 * anchors + np.sqrt(1 - 0.9501**2) * orthogonal
    cluster = rng.normal(size=dim) + 0.02 * rng.normal(size=(n_near_duplicates, dim))
    return np.vstack([anchors, neighbors, cluster]).astype(np.float32)


@pytest.fixture(scope="module")
def hard_pairs() -> np.ndarray:
    """Vector pairs with cosine similarities close to the threshold on either side."""
    rng = np.random.default_rng(0)
    anchors = rng.normal(size=(1200, 32))
    return np.vstack([anchors, anchors + 0.31 * rng.normal(size=anchors.shape)]).astype(
        np.float32
    )


def test_nearest_cells_are_ordered_by_distance():
    vectors = np.random.default_rng(0).normal(size=(200, 7))
    index = MultiIndex.fit(vectors, 6)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    cells_by_distance = np.argsort(
        ((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1
    )
    for n_cells in (1, 4, 36, 99):
        assert np.array_equal(
            index.nearest_cells(vectors, n_cells), cells_by_distance[:, :n_cells]
        )


def test_near_threshold_search_meets_recall_without_false_positives(spark, hard_pairs):
    embeddings_df = embeddings(spark, hard_pairs)
    settings = SearchSettings(cell_size=16)
    actual = np.array(
        [
            row.n_links
            for row in cluster_embeddings(embeddings_df, settings=settings)
            .orderBy("vec_id")
            .collect()
        ]
    )
    expected = brute_force_adjacency(hard_pairs).sum(axis=1) - 1
    assert 500 < expected.sum() < 2000
    assert (actual <= expected).all()
    assert actual.sum() >= 0.93 * expected.sum()

    plan = plan_search(deduplicate_vectors(embeddings_df), 0.95, settings)
    assert plan.visits < plan.index.cells / 8
    assert plan.measured_recall == pytest.approx(
        actual.sum() / expected.sum(), abs=0.03
    )


@pytest.mark.parametrize(
    "width, near_copies, settings",
    [
        pytest.param(64, 3000, SearchSettings(), id="a third are near copies"),
        pytest.param(64, 54_000, SearchSettings(), id="most are near copies"),
        pytest.param(
            512,
            0,
            SearchSettings(sample_values=100_000),
            id="wide vectors and a capped sample",
        ),
    ],
)
def test_recall_at_threshold_matches_reported_recall(
    spark, width, near_copies, settings
):
    embeddings_df = embeddings(
        spark, make_near_threshold_pairs(width, 3000, near_copies)
    )
    link_counts = (
        cluster_embeddings(embeddings_df, settings=settings)
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    assert (link_counts[:6000] <= 1).all() and (
        link_counts[6000:] == near_copies - 1
    ).all()
    # Target recall minus 2.5 standard errors of a proportion over 3,000 pairs.
    assert link_counts[:6000].mean() >= 0.94
    plan = plan_search(deduplicate_vectors(embeddings_df), 0.95, settings)
    assert plan.visits < plan.index.cells / 2
    assert plan.measured_recall == pytest.approx(link_counts[:6000].mean(), abs=0.025)


def test_skewed_cells_count_each_link_once(spark, cluster_like):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=8) + 0.2 * rng.normal(size=(300, 8))
    angles = np.arange(9) * 0.3
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (6, 0)))
    vectors = rng.permutation(
        np.vstack([cluster, cluster[[0] * 200], chain, rng.normal(size=(200, 8))])
    )
    vectors = vectors.astype(np.float32)
    settings = SearchSettings(
        target_recall=1.0, cell_size=40, block_size=60, recall_queries=1000
    )
    actual = (
        cluster_embeddings(embeddings(spark, vectors), settings=settings)
        .orderBy("vec_id")
        .collect()
    )
    adjacency = brute_force_adjacency(vectors)
    assert [row.n_links for row in actual] == (adjacency.sum(axis=1) - 1).tolist()
    assert [row.component_id for row in actual] == label_connected_components(adjacency)


def test_counts_links_in_large_near_duplicate_cluster_without_pairwise_comparison(
    spark,
):
    rng = np.random.default_rng(2)
    center = rng.normal(size=16)
    other_vectors = np.vstack(
        [center + 0.3 * rng.normal(size=(20, 16)), rng.normal(size=(500, 16))]
    )
    vectors = np.vstack(
        [other_vectors, center + 0.02 * rng.normal(size=(100_000, 16))]
    ).astype(np.float32)
    actual = (
        cluster_embeddings(embeddings(spark, vectors))
        .toArrow()
        .sort_by("vec_id")["n_links"]
        .to_numpy()
    )
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    other_adjacency = unit_vectors[:520] @ unit_vectors.T >= 0.95
    expected = (
        np.append(
            other_adjacency.sum(axis=1), 100_000 + other_adjacency[:, 520:].sum(axis=0)
        )
        - 1
    )
    assert (actual <= expected).all() and (actual[520:] >= 99_999).all()
    assert actual[:520].sum() >= 0.9 * expected[:520].sum()


def test_degenerate_vectors_have_no_links(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    singletons += [[1.0, 2.0, 0.0], [3.0]]
    rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e37, 2e37]),
        (22, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, [*enumerate(singletons), *rows], EMBEDDING_SCHEMA)
    )
    expected = [
        (20, 2, 20, True),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 0, 22, True),
        (None, 0, None, True),
    ]
    assert to_multiset(cluster_embeddings(embeddings_df)) == to_multiset(
        [(n, 0, n, True) for n in range(len(singletons))] + expected
    )
    assert cluster_embeddings(embeddings_df.limit(0)).isEmpty()
