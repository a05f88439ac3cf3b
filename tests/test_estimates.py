"""Tests that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from lotledger.plans.estimates import (
    combine_vendor_sketches,
    distinct_vendors_estimate,
    transfer_quantiles_estimate,
)
from lotledger.sources.tables import Table
from tests.support.compare import to_multiset, sql_rows
from tests.support.ledgers import MAX_AMOUNT, payment


@pytest.fixture(params=["messy", "empty", "sf0.1"])
def source(request, messy_ledger, make_ledger, test_data):
    return {"messy": messy_ledger, "empty": make_ledger()}.get(
        request.param, str(test_data / request.param)
    )


def test_vendor_counts_are_within_five_percent_at_every_grouping_level(
    spark, source, tmp_path
):
    exact_rows = sql_rows(
        source,
        """SELECT ['type_month', 'type', 'month', 'all'][1 + grouping(sale_type, pay_month)], sale_type, pay_month,
               count(*), count(DISTINCT vendor_ref)
           FROM (SELECT *, CAST(date_trunc('month', pay_date) AS DATE) AS pay_month FROM transfers)
           JOIN statements USING (statement_no)
           WHERE amount > 0 AND pay_date IS NOT NULL AND vendor_ref IS NOT NULL GROUP BY CUBE (sale_type, pay_month)""",
    )
    approx_rows = distinct_vendors_estimate(
        spark, source, location=str(tmp_path)
    ).collect()
    estimates = {row[:4]: row.vendor_estimate for row in approx_rows}
    assert to_multiset([row[:4] for row in approx_rows]) == to_multiset(
        [row[:4] for row in exact_rows]
    )
    assert all(
        abs(estimates[row[:4]] - row[4]) <= max(2, 0.05 * row[4]) for row in exact_rows
    )
    combined_df = combine_vendor_sketches(Table(spark, str(tmp_path)).read())
    assert to_multiset(combined_df.drop("vendor_estimate")) == to_multiset(
        list(estimates)
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, source):
    amounts = dict(
        sql_rows(
            source,
            """SELECT coalesce(sale_type, ''), list(amount ORDER BY amount)
               FROM transfers LEFT JOIN statements USING (statement_no) WHERE amount > 0 GROUP BY 1""",
        )
    )
    rows = sorted(transfer_quantiles_estimate(spark, source).collect())
    assert [row[:3] for row in rows] == [
        (t, p, len(amounts[t])) for t in sorted(amounts) for p in (25, 50, 75, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row.sale_type, row.amount_estimate))
    for sale_type, percentile, count, estimate in rows:
        min_rank = bisect_left(amounts[sale_type], estimate) + 1
        max_rank = bisect_right(amounts[sale_type], estimate)
        tolerance = 0.002 * count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance
        )


@pytest.mark.parametrize("amount", ["12345678901234.5678", MAX_AMOUNT])
def test_quantile_estimates_preserve_decimal_precision(spark, make_ledger, amount):
    rows = transfer_quantiles_estimate(
        spark, make_ledger(statement_payments=[payment(1, amount)])
    ).collect()
    assert [str(row.amount_estimate) for row in rows] == [amount] * 5
