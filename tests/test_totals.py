"""Tests for totals and reconciliations against hand-calculated results."""

from functools import partial

from lotledger.plans.extracts import paid_statements
from lotledger.plans.journal import settlement_journal
from lotledger.plans.reconciliation import (
    balance_reconciliation,
    hammer_mismatches,
    lot_settlement_exceptions,
    month_end_restatement,
    total_reconciliation,
)
from lotledger.plans.refresh import payment_totals_refresh
from lotledger.plans.totals import (
    commission_split,
    payment_totals,
    statement_net_totals,
    vat_liability_split,
    vat_summary,
)
from lotledger.rules import ReportRules
from tests.support.ledgers import lot, payment, statement

# Statement 1 lists lot 1 twice, lot 2 whose commission is not separated, and an unsold lot. Statement 2 lists a lot
# that does not exist, statement 3 has no lines, and statement 9 does not exist.
LOT_TABLES = {
    "vendor_statements": [
        statement(1, 255, charges=5, charges_vat=1),
        statement(2),
        statement(3),
    ],
    "statement_lines": [
        (1, 1, 100),
        (1, 1, 100),
        (1, 2, 50),
        (1, 3, "0.005"),
        (2, 7, 10),
        (9, 1, 100),
    ],
    "auction_lots": [
        lot(1, 100, 20, 10, 2),
        lot(2, 50, 0, 4, 1, rate=2),
        lot(3, 999, 9, 9, 9),
    ],
}


def test_net_totals_deduct_only_separated_commission(worked):
    assert worked(statement_net_totals, **LOT_TABLES) == [
        (1, 250, 40, 20, 4, 260),
        (2, None, None, 0, 0, None),
        (3, None, None, None, None, None),
    ]


def test_commission_is_split_by_vat_flag(worked):
    assert worked(commission_split, **LOT_TABLES) == [
        (1, 20, 4, 4, 1),
        (2, 0, 0, 0, 0),
        (9, 0, 0, 0, 0),
    ]


def test_hammer_price_is_split_by_vat_liability(worked):
    assert worked(vat_liability_split, **LOT_TABLES) == [
        (1, 200, 50),
        (2, None, None),
        (9, None, None),
    ]


def test_vat_is_summed_per_quarter_and_treatment(worked):
    assert worked(vat_summary, **LOT_TABLES) == [
        ("2024-04-01", 1, 1, 2, 200, 0, 40, 20, 4),
        ("2024-04-01", 2, 0, 1, 0, 50, 0, 4, 1),
    ]


def test_total_reconciliation_classifies_discrepancies(worked):
    overrides = {
        "vendor_statements": [
            *LOT_TABLES["vendor_statements"][:2],
            statement(4, "108.005"),
            statement(5, "108.0051"),
        ],
        "statement_lines": [*LOT_TABLES["statement_lines"], (4, 1, 100), (5, 1, 100)],
    }
    assert worked(total_reconciliation, **LOT_TABLES | overrides) == [
        (1, 255, 260, -5, "unseparated_commission"),
        (2, 100, None, None, "not_comparable"),
        (5, 108.0051, 108, 0.0051, "unexplained"),
    ]


def test_payments_are_summed_by_type(worked):
    amounts_by_type = {
        "Cheque ": 1,
        " cheque": 2,
        "": 4,
        "XKO": 8,
        "contra": 16,
        None: 32,
    }
    payments = [
        *(
            payment(1, amount, kind=payment_type)
            for payment_type, amount in amounts_by_type.items()
        ),
        payment(None, None),
    ]
    assert worked(payment_totals, statement_payments=payments) == [
        (None, "2024-06-05", 0, 0, None),
        (1, "2024-06-05", 1, 24, 6),
    ]


def test_refresh_returns_totals_affected_by_late_payments(worked):
    payments = [
        payment(1, 10, "2024-05-01"),
        payment(2, 7, "2024-05-01"),
        payment(3, 5, kind="cheque"),
    ]
    payments.append(payment(1, -4, "2024-05-01", entered="2024-06-01"))
    assert worked(payment_totals_refresh, statement_payments=payments) == [
        (1, "2024-05-01", 0, 0, 6, True, 10),
        (3, "2024-06-05", 5, 0, 0, False, None),
    ]


def test_stored_balances_are_reconciled_against_all_payments(worked):
    statements = [
        statement(1, left=40),
        statement(2, left=100),
        statement(3, left=0),
        statement(4, left=None),
    ]
    payments = [
        payment(1, 70),
        payment(1, -10, kind=None),
        payment(2, 30),
        payment(9, 1),
    ]
    assert worked(
        balance_reconciliation,
        vendor_statements=statements,
        statement_payments=payments,
    ) == [
        (2, 10, 100, 100, 30, 30, "overstated"),
        (3, 10, 100, 0, 0, -100, "understated"),
        (4, 10, 100, None, 0, None, "not_comparable"),
    ]


def test_line_matches_if_any_joined_lot_has_same_price(worked):
    lines = [
        (1, 1, "20.005"),
        (1, 1, 25),
        (1, 1, 25),
        (1, 2, 9),
        (1, 3, 9),
        (1, 4, 0),
        (9, 4, 9),
    ]
    lots = [lot(1, 10), lot(1, 20), lot(1, 30), lot(2, None)]
    assert worked(
        hammer_mismatches,
        vendor_statements=[statement(1)],
        statement_lines=lines,
        auction_lots=lots,
    ) == [
        (1, 1, 25, 1, 2, 30, "differs"),
        (1, 2, 9, 1, 1, None, "differs"),
        (1, 3, 9, 1, 1, None, "no_lot"),
    ]


def test_sold_lot_must_be_settled_exactly_once(worked):
    actual = worked(
        lot_settlement_exceptions,
        vendor_statements=[statement(1), statement(2), statement(3, sale=2)],
        statement_lines=[
            (1, 1, 5),
            (2, 2, 5),
            (1, 2, 5),
            (1, 2, 5),
            (1, 3, 0),
            (3, 3, 5),
        ],
        auction_lots=[lot(1, 5), lot(1, 5), lot(2, 5), lot(3, 5), lot(3, 8), lot(4, 0)],
    )
    assert actual == [
        (1, 2, 5, 3, (1, 2), "settled_repeatedly"),
        (1, 3, 8, 0, (), "unsettled"),
    ]


def test_late_entries_restate_a_closed_month(worked):
    amounts_by_entry_time = {"2024-02-28": 1, "2024-03-31T23:59": 10, "2024-05-01": -4}
    payments = [
        payment(1, amount, "2024-03-05", entered=entered_at)
        for entered_at, amount in amounts_by_entry_time.items()
    ]
    assert worked(month_end_restatement, statement_payments=payments) == [
        ("2024-03-01", "transfer", "2024-03-01", 2, 11, 11),
        ("2024-03-01", "transfer", "2024-05-01", 1, -4, 7),
    ]


def test_journal_balances_by_posting_remainder_to_suspense_account(worked):
    statements = [LOT_TABLES["vendor_statements"][0], statement(3, 7, day="soon")]
    payments = [
        payment(1, 200),
        payment(1, -50),
        payment(None, 9, "2024-07-01", None),
        payment(1, None),
    ]
    assert worked(
        settlement_journal,
        **LOT_TABLES | {"vendor_statements": statements},
        statement_payments=payments
    ) == [
        ("buyers", "2024-06-01", 1, 290, 0, 290),
        ("charges", "2024-06-01", 1, 0, 5, -5),
        ("commission", "2024-06-01", 1, 0, 20, -20),
        ("suspense", None, 1, 7, 0, 7),
        ("suspense", "2024-06-01", 1, 0, 5, 2),
        ("transfer", "2024-06-01", 2, 50, 200, -150),
        ("untyped", "2024-07-01", 1, 0, 9, -9),
        ("vat", "2024-06-01", 1, 0, 5, -5),
        ("vendors", None, 1, 0, 7, -7),
        ("vendors", "2024-06-01", 3, 200, 305, -112),
        ("vendors", "2024-07-01", 1, 9, 0, -103),
    ]


def test_custom_payment_types_give_the_same_transfers_in_totals_and_extract(worked):
    rules = ReportRules(cheque_types=("draft",), contra_types=())
    payments = [
        payment(1, 2**n, kind=payment_type)
        for n, payment_type in enumerate(["draft", "cheque", "xko", "bacs"])
    ]
    tables = {"vendor_statements": [statement(1)], "statement_payments": payments}
    assert worked(partial(payment_totals, rules=rules), **tables) == [
        (1, "2024-06-05", 1, 0, 14)
    ]
    assert [
        row[-1] for row in worked(partial(paid_statements, rules=rules), **tables)
    ] == [14]
