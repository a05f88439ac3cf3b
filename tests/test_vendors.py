"""Tests for vendor balances and entity resolution against hand-calculated results. Names and notes are synthetic."""

from functools import partial

from lotledger.plans.estimates import frequent_vendors_estimate
from lotledger.plans.identity import (
    shared_payees,
    similar_vendor_names,
    vendor_identity_groups,
)
from lotledger.plans.vendors import (
    aged_payables,
    debt_carry_forward,
    payment_proposal,
    remittance_advice_pages,
    remittance_advices,
    vendor_account_history,
    vendor_summary,
)
from tests.support.ledgers import payment, statement

# Accounts 1 and 2 share a name, and 2 and 3 share a payee. Account 4's name only matches another account's payee.
NAMES_AND_PAYEES = [
    ("Oak", "A"),
    ("OAK ", "Agent"),
    ("Oaks", " agent"),
    ("a", ""),
    ("oka", ""),
]
ACCOUNTS = [
    (ref, name, None, None, None, payee)
    for ref, (name, payee) in enumerate(NAMES_AND_PAYEES, 1)
]
REMITTANCE_TABLES = {
    "vendor_statements": [
        statement(3),
        statement(2, sale=2),
        statement(1),
        statement(4, vendor=None),
    ],
    "statement_payments": [
        payment(1, "1.005"),
        payment(2, "2.005"),
        payment(3, -5),
        payment(4, 9),
    ],
}


def test_vendor_summary_counts_each_statement_once(worked):
    actual = worked(
        vendor_summary,
        vendor_statements=[
            statement(1, left=5),
            statement(2, 50, "3/2/2023"),
            statement(3, None, None, vendor=None),
        ],
        statement_lines=[(1, 1, 9), (1, 1, 9), (1, 2, 0)],
        statement_payments=[
            payment(1, 2**n, kind=payment_type)
            for n, payment_type in enumerate(["cheque", "xko", "bacs", "", None])
        ],
    )
    assert actual == [
        (None, None, 1, None, None, 0, 0, 0, 0, 0, 0),
        (10, "Acme Ltd", 2, "2023-02-03", "2024-06-01", 2, 150, 5, 1, 2, 12),
    ]


def test_aged_payables_buckets_have_inclusive_bounds(worked):
    days = [
        "1/7/2024",
        "31/5/2024",
        "30/5/2024",
        "1/4/2024",
        "2/1/2024",
        "1/1/2024",
        "soon",
    ]
    statements = [statement(n, day=day, left=2**n) for n, day in enumerate(days)] + [
        statement(9, left=-1)
    ]
    assert worked(aged_payables, vendor_statements=statements) == [
        (10, "Acme Ltd", 7, 3, 4, 8, 16, 32, 64, 127)
    ]


def test_account_history_has_running_balance_for_days_with_entries(worked):
    actual = worked(
        vendor_account_history,
        vendor_statements=[
            statement(1),
            statement(2, 20, "5/6/2024"),
            statement(3, 7, None),
        ],
        statement_payments=[
            payment(1, 60),
            payment(3, 7, "2024-05-01", None),
            payment(9, 1),
        ],
    )
    assert actual == [
        (10, "2024-05-01", 0, 7, -7),
        (10, "2024-06-01", 100, 0, 93),
        (10, "2024-06-05", 20, 60, 53),
    ]


def test_debt_offsets_only_later_statements(worked):
    totals = {5: 40, 4: -100, 3: 30, 2: 90, 1: -5}
    statements = [
        statement(statement_no, total, f"{6 - statement_no}/6/2024")
        for statement_no, total in totals.items()
    ]
    assert [
        (row[0], *row[3:])
        for row in worked(debt_carry_forward, vendor_statements=statements)
    ] == [
        (1, -5, 0, 0, 5),
        (2, 90, 70, 20, 0),
        (3, 30, 100, 0, 70),
        (4, -100, 0, 0, 100),
        (5, 40, 0, 40, 0),
    ]


def test_payment_proposal_includes_released_holds_and_offsets_vendor_debt(worked):
    actual = worked(
        payment_proposal,
        vendor_statements=[
            statement(1, notes="hold lifted, pay now"),
            statement(2, 50, notes="payment held"),
            statement(3, -15),
            statement(4, vendor=99),
            statement(5, vendor=11, notes="HOLD"),
            statement(6, vendor=12),
        ],
        statement_payments=[payment(1, 20), payment(6, 100)],
    )
    assert actual == [
        (10, 2, 80, 50, 15, 65, "Acme Ltd", "ACME", "ready"),
        (11, 1, 0, 100, 0, 0, "Dr Sam Reed", "S REED", "nothing_to_pay"),
        (99, 1, 100, 0, 0, 100, None, None, "no_payee"),
    ]


def test_remittance_advice_total_sums_rounded_entries(worked):
    entries = ((1, "CV030624", 1.01), (2, "CV100624", 2.01), (3, "CV030624", -5))
    assert worked(remittance_advices, **REMITTANCE_TABLES) == [
        (10, "2024-06-05", "ACME", entries, -1.98)
    ]
    assert worked(
        partial(remittance_advice_pages, page_size=2), **REMITTANCE_TABLES
    ) == [
        (10, "2024-06-05", 1, "ACME", entries[:2], 3.02),
        (10, "2024-06-05", 2, "ACME", entries[2:], -5),
    ]


def test_frequent_vendors_have_at_least_one_percent_of_sold_lines(worked):
    actual = worked(
        frequent_vendors_estimate,
        vendor_statements=[
            statement(1),
            statement(2, vendor=11),
            statement(3, vendor=12),
            statement(4, vendor=None),
        ],
        statement_lines=[(1, 1, 9)] * 196
        + [(2, 1, 9)] * 3
        + [(3, 1, 9), (4, 1, 9)]
        + [(3, 2, 0)] * 50,
    )
    assert actual == [(10, 196, 200), (11, 3, 200)]


def test_shared_payee_matching_ignores_case_and_whitespace(worked):
    actual = worked(
        shared_payees,
        client_accounts=ACCOUNTS,
        vendor_statements=[statement(number, vendor=number) for number in (1, 2, 3)],
        statement_payments=[
            payment(1, 1),
            payment(2, 20),
            payment(3, -4),
            payment(3, 8, kind="cheque"),
        ],
    )
    assert actual == [("agent", 2, 2, 2, 16)]


def test_accounts_are_grouped_transitively_by_name_or_payee(worked):
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    assert worked(vendor_identity_groups, client_accounts=ACCOUNTS) == expected


def test_similar_names_match_at_edit_distance_one_excluding_transpositions(worked):
    assert worked(similar_vendor_names, client_accounts=ACCOUNTS) == [
        ("oak", "oaks", 2, 1)
    ]
