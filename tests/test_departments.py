"""Tests for department metrics against hand-calculated results."""

from lotledger.plans.departments import (
    auction_results,
    daily_outstanding,
    days_to_settle,
    payment_method_mix,
    settlement_rollup,
    top_vendors,
)
from lotledger.plans.reports import sale_subtotals
from lotledger.plans.stored_queries import lookback_query
from tests.support.ledgers import lot, payment, make_small_tables, statement


def test_rollup_counts_statement_with_two_payment_dates_once(worked):
    assert worked(settlement_rollup, **make_small_tables()) == [
        ("all", None, None, 5, 6, 1944.125, 100, 1858, 1844.125),
        ("sale", "CV", "CV030624", 2, 3, 1734.125, 100, 1708, 1634.125),
        ("sale", "CV", "CV100624", 1, 1, 90, 0, 100, 90),
        ("sale", "TO", "TO010100", 1, 1, 70, 0, 0, 70),
        ("sale", "VT", "VT020124", 1, 1, 50, 0, 50, 50),
        ("type", "CV", None, 3, 4, 1824.125, 100, 1808, 1724.125),
        ("type", "TO", None, 1, 1, 70, 0, 0, 70),
        ("type", "VT", None, 1, 1, 50, 0, 50, 50),
    ]


def test_subtotals_count_statement_per_payment_date_and_round_before_summing(worked):
    assert worked(sale_subtotals, **make_small_tables()) == [
        ("CV", 1, 2, "CV030624", "2024-06-03", 3, 2234.13, 200, 2148, 1634.13),
        ("CV", 2, 2, "CV100624", "2024-06-10", 1, 90, 0, 100, 90),
        ("TO", 1, 3, "TO010100", "2100-01-01", 1, 70, 0, None, 70),
        ("VT", 1, 1, "VT020124", "2024-01-02", 1, 50, 0, 50, 50),
    ]


def test_longer_lookback_includes_older_statements(worked):
    assert [
        row for row in worked(lookback_query, **make_small_tables()) if row[2] != "TO"
    ] == [
        (30, "2024-05-31", "CV", 4, 3, 1724.125),
        (180, "2024-01-02", "CV", 4, 3, 1724.125),
        (180, "2024-01-02", "VT", 1, 1, 50),
        (365, "2023-07-01", "CV", 5, 4, 1734.125),
        (365, "2023-07-01", "VT", 1, 1, 50),
    ]


def test_top_ten_vendors_break_ties_by_lowest_vendor_ref(worked):
    rows = worked(
        top_vendors,
        vendor_statements=[
            statement(number, vendor=number or None) for number in range(13)
        ],
        statement_payments=[
            payment(number, 99 if number in (0, 12) else 5) for number in range(13)
        ],
    )
    assert [row[1:3] for row in rows] == list(enumerate([12, *range(1, 10)], 1))


def test_auction_results_include_auctions_without_lots(worked):
    rows = worked(
        auction_results,
        auctions=[(1, "CV1", "2024-06-03"), (2, None, None)],
        auction_lots=[
            lot(1, 100, fee=10),
            lot(1, 100, fee=10),
            lot(2, "0.005", fee=3),
            lot(1, 9, sale=9),
        ],
        vendor_statements=[
            statement(1, left=5),
            statement(2),
            statement(3, vendor=None),
        ],
        statement_payments=[
            payment(1, 60),
            payment(1, -10),
            payment(2, 9, kind="cheque"),
        ],
    )
    assert rows == [
        (1, "CV1", "2024-06-03", 3, 2, 200, 20, 3, 1, 300, 5, 50),
        (2, None, None, *[0] * 9),
    ]


def test_payment_method_mix_compares_only_with_previous_calendar_month(worked):
    payments = [
        payment(1, 10, "2024-03-31"),
        payment(1, 4, "2024-04-01"),
        payment(1, 3, "2024-04-02", None),
    ]
    payments += [payment(1, 2, kind="cheque"), payment(9, 1, kind="xko")]
    assert worked(
        payment_method_mix,
        vendor_statements=[statement(1)],
        statement_payments=payments,
    ) == [
        ("", "2024-06-01", 1, 0, 0, 1, 0, 0, None),
        ("CV", "2024-03-01", 1, 10, 0, 0, 0, 1, None),
        ("CV", "2024-04-01", 2, 4, 0, 0, 3, 0.5, -6),
        ("CV", "2024-06-01", 1, 0, 2, 0, 0, 0, None),
    ]


def test_payment_reversal_reopens_statement(worked):
    payments = [
        payment(1, amount, f"2024-06-{day}")
        for day, amount in ((20, 30), (27, 80), (29, -25))
    ]
    statements = [
        statement(1, 100, "26/6/2024"),
        statement(2, 1, "1/1/2020"),
        statement(3, -9),
    ]
    rows = worked(
        daily_outstanding, vendor_statements=statements, statement_payments=payments
    )
    assert (len(rows), rows[0]) == (547, ("CV", "2023-01-01", 1, 1))
    assert [row[2:] for row in rows[-6:]] == [
        (1, 1),
        (2, 71),
        (1, 1),
        (1, 1),
        (2, 16),
        (2, 16),
    ]


def test_statement_is_settled_when_first_paid_in_full(worked):
    payments = [
        (1, 100, "05-30"),
        (2, 60, "06-02"),
        (2, "39.995", "06-04"),
        (3, 100, "06-11"),
        (3, -100, "06-12"),
    ]
    payments += [(4, 100, "06-02"), (4, -1, "06-02")]
    rows = worked(
        days_to_settle,
        vendor_statements=[
            *map(statement, (1, 2, 3, 4)),
            statement(5, day="31/5/2024"),
        ],
        statement_payments=[
            payment(number, amount, f"2024-{day}") for number, amount, day in payments
        ],
    )
    assert rows == [
        ("CV", "2024-05-01", 1, 0, None, None, None),
        ("CV", "2024-06-01", 4, 3, 3, 10, 10),
    ]
