"""Tests for SimHash fingerprinting and clustering, checked against brute-force comparison."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lotledger.llm.simhash import (
    IndexSettings,
    drop_near_duplicates,
    group_fingerprints,
    cluster_by_simhash,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    label_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support.compare import to_multiset
from tests.support.frames import create_df


def fingerprint_by_hand(text: str | None) -> int:
    words = [word.encode().lower() for word in words_of(text)]
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 4]), 42)
        for i in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    return label_connected_components(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def test_fingerprints_and_clusters_match_reference(spark):
    original = generate_words(1, 3000)
    near_duplicates = [
        " ".join(original[:i] + ["edit"] + original[i:]) for i in range(0, 3000, 500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "ONE two three four five",
        "É",
        "é",
        *near_duplicates,
    ]
    actual = (
        cluster_by_simhash(with_conflicting_columns(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    fingerprints = np.array(list(map(fingerprint_by_hand, texts)), np.uint64)
    assert [row.fingerprint for row in actual] == fingerprints.view(np.int64).tolist()
    assert [row.component_id for row in actual] == brute_force_groups(fingerprints, 4)
    assert len({row.component_id for row in actual[-6:]}) == 1


@pytest.mark.parametrize(
    "max_distance, shape",
    [
        (4, IndexSettings()),
        (4, IndexSettings(mean_list_size=1, block_size=8)),
        (4, IndexSettings(mean_list_size=0, block_size=50)),
        (0, IndexSettings(mean_list_size=0)),
        (7, IndexSettings()),
    ],
)
def test_clusters_match_brute_force_across_index_settings(
    spark, cluster_like, max_distance, shape
):
    rng, values = random.Random(0), []

    def make_bit_mask(n_bits):
        return sum(
            1 << 8 * byte_index + rng.randrange(8)
            for byte_index in rng.sample(range(8), n_bits)
        )

    for _ in range(400):
        anchor = rng.getrandbits(64)
        values += [
            anchor,
            anchor ^ make_bit_mask(max_distance),
            anchor ^ make_bit_mask(max_distance + 1),
        ]
    for _ in range(60):
        values.append(values[-1] ^ make_bit_mask(max_distance))
    values += [values[0] ^ make_bit_mask(rng.randrange(4)) for _ in range(300)]
    rng.shuffle(values)
    fingerprints = np.array(values, np.uint64)
    fingerprints_df = create_df(
        spark,
        list(enumerate(fingerprints.view(np.int64).tolist())),
        "doc_id bigint, fingerprint bigint",
    )
    actual = (
        group_fingerprints(fingerprints_df, max_distance, shape)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == brute_force_groups(
        fingerprints, max_distance
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    retained_rows = [(3, "a b c"), (5, None), (7, "twice"), (None, "only unnamed")]
    duplicate_rows = [
        (4, "A  B C"),
        (None, "a b c"),
        (6, ""),
        (7, "twice"),
        (None, "only unnamed"),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(
            create_df(spark, [(*row, "en", None) for row in rows], DOCUMENT_SCHEMA)
        )
        for rows in (duplicate_rows + retained_rows, retained_rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(expected_df)


def test_empty_input_produces_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).isEmpty()
