"""Tests for row numbers, running aggregates and medians against pure Python reference results."""

import random
import statistics

import pytest
from pyspark.sql import functions as F
from lotledger.operators.ordering import OrderedGroups, with_global_row_number
from lotledger.operators.summaries import compute_lower_median
from tests.support.compare import to_multiset
from tests.support.frames import create_df

pytestmark = pytest.mark.usefixtures("cluster_like")

SCHEMA = "grp string, step int, value int"


def make_skewed_rows():
    rng = random.Random(1)
    groups = ["hot"] * 120 + [None] * 50 + ["warm"] * 9 + ["a", "a", "b"]
    rows = [
        (group, step, rng.choice([None, None, *range(-5, 9)]))
        for step, group in enumerate(groups)
    ]
    rows += [("hot", None, 4), *(("unknown", step, None) for step in range(40))]
    return rng.sample(rows, len(rows))


def place(row):
    return -1 if row[1] is None else row[1]


@pytest.mark.parametrize("count", [0, 1, 500])
def test_global_row_numbers_follow_sort_order_across_partitions(spark, count):
    values = random.Random(count).sample(range(10_000), count)
    numbered_df = with_global_row_number(
        create_df(spark, [(value,) for value in values], "value int"), [F.desc("value")]
    )
    assert [(row.position, row.value) for row in numbered_df.collect()] == list(
        enumerate(sorted(values)[::-1], 1)
    )


def test_running_aggregates_span_slices_of_large_groups(spark):
    rows = make_skewed_rows()
    value_col = F.col("value")
    groups = OrderedGroups.of(create_df(spark, rows, SCHEMA), ["grp"], ["step"])
    result_df = (
        groups.before(total=(F.sum, value_col), top=(F.max, value_col))
        .after(low=(F.min, value_col))
        .rows
    )

    def compute_expected_row(row):
        group_rows = [
            other for other in rows if other[0] == row[0] and other[2] is not None
        ]
        preceding = [other[2] for other in group_rows if place(other) < place(row)]
        following = [other[2] for other in group_rows if place(other) > place(row)]
        return (
            *row,
            sum(preceding) if preceding else None,
            max(preceding, default=None),
            min(following, default=None),
        )

    assert to_multiset(result_df) == to_multiset(list(map(compute_expected_row, rows)))


def test_large_groups_are_split_across_window_partitions(spark):
    groups = OrderedGroups.of(
        create_df(spark, make_skewed_rows(), SCHEMA), ["grp"], ["step"]
    )
    assert max(to_multiset(groups.sliced.drop("step", "value")).values()) < 80


def test_lower_median_is_exact(spark):
    rows = make_skewed_rows()
    values_by_group = {
        group: [v for g, _, v in rows if g == group and v is not None]
        for group, _, _ in rows
    }
    expected = [
        (group, len(values), statistics.median_low(values))
        for group, values in values_by_group.items()
        if values
    ]
    assert to_multiset(
        compute_lower_median(
            create_df(spark, rows, SCHEMA), ["grp"], F.col("value"), "median"
        )
    ) == to_multiset(expected)
