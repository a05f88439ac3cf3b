"""Tests for planning and packing training sequences."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from lotledger.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_pieces_to_sequences,
)
from lotledger.llm.packing_plan import (
    PieceInventory,
    best_fit_decreasing,
    plan_sequences,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support.compare import to_multiset
from tests.support.frames import create_df

PIECE_SCHEMA = "doc_id bigint, piece int, length bigint"
short_lengths = st.lists(st.integers(1, 30), max_size=40)


def get_bin_token_counts(layouts) -> list[int]:
    return sorted(layout.tokens for layout in layouts for _ in range(layout.copies))


def reference_best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    """Pack pieces one at a time with best-fit decreasing and return the sorted token counts per bin."""
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


@given(
    st.lists(st.integers(1, 12), max_size=12), st.integers(0, 12), st.integers(0, 30)
)
@example([1, 7, 8], 0, 16)
@settings(deadline=None, max_examples=1000)
def test_complement_is_found_iff_inventory_contains_one(lengths, n_removed, gap):
    inventory = PieceInventory(Counter(lengths), 30)
    for length in lengths[:n_removed]:
        inventory.add(length, -1)
    remaining = lengths[n_removed:]
    complement = inventory.complement(gap)
    subset_sizes = [
        size for size in range(4) if gap in map(sum, combinations(remaining, size))
    ]
    assert (complement is None) == (not subset_sizes)
    if subset_sizes:
        assert (sum(complement), len(complement)) == (gap, subset_sizes[0])
        assert Counter(complement) <= Counter(remaining)


@given(short_lengths)
@settings(deadline=None)
def test_plan_assigns_each_piece_once_within_capacity(lengths):
    layouts = plan_sequences(Counter(lengths), 30)
    assigned = [
        length
        for layout in layouts
        for length, count in layout.runs
        for _ in range(count * layout.copies)
    ]
    assert sorted(assigned) == sorted(lengths)
    assert all(layout.tokens <= 30 and layout.copies > 0 for layout in layouts)


@given(short_lengths)
@settings(deadline=None)
def test_best_fit_on_length_histogram_matches_reference(lengths):
    assert get_bin_token_counts(
        best_fit_decreasing(Counter(lengths), 30)
    ) == reference_best_fit_decreasing(lengths, 30)


def test_exact_complements_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    assert get_bin_token_counts(plan_sequences(Counter(lengths), 10)) == [10, 10]
    assert len(reference_best_fit_decreasing(lengths, 10)) == 3


def test_plan_for_billions_of_pieces_is_near_lower_bound():
    rng = random.Random(0)
    sample_counts = Counter(
        min(2048, 1 + int(rng.lognormvariate(6, 1))) for _ in range(50_000)
    )
    counts = {length: count * 100_000 for length, count in sample_counts.items()}
    layouts = plan_sequences(counts, 2048)
    lower_bound = math.ceil(
        sum(length * count for length, count in counts.items()) / 2048
    )
    assert sum(layout.copies for layout in layouts) <= 1.0005 * lower_bound
    assert len(layouts) < 4 * 2048


def test_documents_round_trip_through_packed_sequences(
    spark, word_tokenizer, library_ids, cluster_like
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(seed, seed % 70)) for seed in range(150)),
        *["a " * 127] * 80,
    ]
    rows = [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[4], (None, "no id", None, None)]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA)),
        word_tokenizer,
        0,
        128,
    )
    assigned_df = assign_pieces_to_sequences(pieces_df, 128)
    assignments = assigned_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(assigned_df).collect()
    }

    tokenized_docs = [(row[0], library_ids(row[1]) + [0]) for row in rows]
    expected = [
        (doc_id, start // 128, start, ids[start : start + 128])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 128)
    ]
    unpacked_ids = [
        unpack_token_ids(sequences[row.sequence_id].ids)[
            row.offset : row.offset + row.length
        ]
        for row in assignments
    ]
    assert to_multiset(
        [(*row[:3], ids) for row, ids in zip(assignments, unpacked_ids, strict=True)]
    ) == to_multiset(expected)
    sequence_lengths = [
        len(unpack_token_ids(sequences[sequence_id].ids))
        for sequence_id in range(len(sequences))
    ]
    assert max(sequence_lengths) == 128
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 128) + 1
    assert len({(row.sequence_id, row.offset) for row in assignments}) == len(
        assignments
    )


def test_assignment_preserves_extra_columns_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, 0, 1 + doc_id % 7, "x", "y", 9) for doc_id in range(60)]
    pieces_df = create_df(
        spark, rows, f"{PIECE_SCHEMA}, row string, record string, offset int"
    )
    single_partition_df, multi_partition_df = (
        assign_pieces_to_sequences(pieces_df.repartition(n), 16) for n in (1, 5)
    )
    assert single_partition_df.columns == [
        "doc_id",
        "piece",
        "length",
        "row",
        "record",
        "sequence_id",
        "offset",
    ]
    assert to_multiset(single_partition_df) == to_multiset(multi_partition_df)


def test_empty_input_produces_no_sequences(spark, word_tokenizer):
    assert assign_pieces_to_sequences(
        tokenize_into_pieces(documents(spark, []), word_tokenizer, 0)
    ).isEmpty()


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_out_of_range_length(length):
    with pytest.raises(ValueError, match="between 1 and 16"):
        plan_sequences({length: 1}, 16)
