"""Tests for audit controls and edit history against hand-computed results. All statement notes are synthetic."""

from dataclasses import replace
from functools import partial

from lotledger.plans.controls import (
    audit_sample,
    duplicate_payments,
    payments_on_hold,
    reversal_matching,
    statement_number_gaps,
    unusual_transfers,
)
from lotledger.plans.edits import (
    new_entries_after_edits,
    payee_change_audit,
    snapshot_changes,
    statement_merge,
    statement_versions,
)
from lotledger.plans.extracts import transfers_missed_by_lookback
from lotledger.rules import DEFAULT_RULES
from tests.support.ledgers import edit, payment, statement

# Statement 1 gets a no-op edit, then is updated, deleted and reinserted. Statement 3 is inserted and then updated
# with the same timestamp.
EDITED_TABLES = {
    "vendor_statements": [statement(1), statement(2)],
    "statement_edits": [
        edit(9, 5, statement(1, vendor=10, left=3)),
        edit(1, 1, statement(1)),
        *[edit(2, 2, statement(1, vendor=11, left=60))] * 2,
        edit(3, 4, statement(1), is_deleted=True),
        edit(6, 3, statement(3, 8, vendor=None)),
        edit(5, 3, statement(3, 7)),
        edit(7, 3, statement(4), is_deleted=True),
    ],
}


def test_audit_sample_selects_rows_covering_a_selection_point(worked):
    amounts = {1: "49999.9999", 2: "0.0001", 3: 99_999, 4: -200_001, 5: 10}
    actual = worked(
        audit_sample,
        vendor_statements=list(map(statement, amounts)),
        statement_payments=[payment(*item) for item in amounts.items()],
    )
    assert actual == [
        (2, "2024-06-05", 0.0001, 50_000, 1),
        (4, "2024-06-05", -200_001, 350_000, 3),
    ]


def test_flags_duplicate_payments_unless_reversed(worked):
    duplicates = [
        payment(1, 10),
        payment(1, 10),
        payment(1, -10),
        payment(1, 10, kind="chaps", entered="2024-06-09"),
    ]
    valid_payments = [
        payment(2, 10),
        payment(2, -10),
        payment(2, 10),
        payment(3, 10),
        payment(3, 10, kind="cheque"),
    ]
    assert worked(
        duplicate_payments, statement_payments=duplicates + valid_payments
    ) == [(1, "2024-06-05", "transfer", 10, 3, 1, 10, "2024-06-05", "2024-06-09")]


def test_reversal_matches_latest_prior_payment_of_same_type(worked):
    payments = [payment(1, 10, f"2024-06-{day}") for day in ("01", "03", "09")]
    reversals = [
        *[payment(1, -10, "2024-06-03")] * 2,
        payment(1, -10),
        payment(1, -10, kind="cheque"),
    ]
    assert worked(reversal_matching, statement_payments=payments + reversals) == [
        (
            1,
            "2024-06-03",
            "bacs",
            -10,
            "2024-06-03",
            2,
            "2024-06-03",
            "2024-06-03",
            "same_date",
        ),
        (
            1,
            "2024-06-05",
            "bacs",
            -10,
            "2024-06-05",
            1,
            "2024-06-03",
            "2024-06-03",
            "other_date",
        ),
        (1, "2024-06-05", "cheque", -10, "2024-06-05", 1, None, None, "unmatched"),
    ]


def test_flags_transfers_over_twenty_median_absolute_deviations_above_median(worked):
    sufficient_history = [
        payment(1, amount) for amount in (6, 7, 8, 9, 10, 11, 12, 13, 50, 51)
    ]
    insufficient_history = [payment(2, amount) for amount in (*[1] * 8, 9000)]
    statements = [statement(1), statement(2, vendor=11)]
    assert worked(
        unusual_transfers,
        vendor_statements=statements,
        statement_payments=sufficient_history + insufficient_history,
    ) == [(10, 1, "2024-06-05", "2024-06-05", 51, 10, 2)]


def test_last_matching_phrase_in_notes_determines_hold_status(worked):
    hold_notes = ["HOLD: papers", "payment\r\nheld", "hold lifted; on hold again"]
    no_hold_notes = [
        "hold lifted, pay now",
        "do not hold",
        "On hold.\nNo longer on hold",
        "household goods",
        "frozen",
        None,
    ]
    tables = {
        "vendor_statements": [
            statement(number, notes=notes)
            for number, notes in enumerate(hold_notes + no_hold_notes)
        ],
        "statement_payments": [payment(number, 5) for number in range(9)]
        + [payment(0, 7, kind="contra")],
    }
    assert worked(payments_on_hold, **tables) == [
        (n, 10, 100, notes, 5, "2024-06-05") for n, notes in enumerate(hold_notes)
    ]
    custom_rules = replace(
        DEFAULT_RULES, hold_wordings=("frozen",), release_wordings=()
    )
    assert [
        row[3]
        for row in worked(partial(payments_on_hold, rules=custom_rules), **tables)
    ] == ["frozen"]


def test_detects_statement_number_gaps_across_blocks(worked):
    statements = list(map(statement, [-1, 0, 2, 4095, 4096, 9000]))
    assert worked(statement_number_gaps, vendor_statements=statements) == [
        (1, 1),
        (3, 4094),
        (4097, 8999),
    ]


def test_transfer_is_missed_once_statement_is_outside_lookback_window(worked):
    payments = [
        payment(1, 5, "2024-01-05", entered=entered)
        for entered in ("2024-06-29T23:59", "2024-06-30")
    ]
    payments += [payment(1, 5, "2024-07-01", "cheque"), payment(1, 0, "2024-07-01")]
    statements = [statement(1, day="2/1/2024")]
    assert worked(
        transfers_missed_by_lookback,
        vendor_statements=statements,
        statement_payments=payments,
    ) == [(1, 10, "2024-01-02", "2024-01-05", 5, "2024-06-30", 180)]


def test_merge_applies_latest_edit_per_statement(worked):
    assert worked(statement_merge, **EDITED_TABLES) == [
        (*statement(1, left=3), 9),
        (*statement(2), None),
        (*statement(3, 8, vendor=None), 6),
    ]


def test_creates_version_per_change_and_skips_no_op_edits(worked):
    assert worked(statement_versions, **EDITED_TABLES) == [
        (1, 1, None, "2024-07-02", *statement(1)[1:]),
        (1, 2, "2024-07-02", "2024-07-04", *statement(1, vendor=11, left=60)[1:]),
        (1, 3, "2024-07-05", None, *statement(1, left=3)[1:]),
        (2, 1, None, None, *statement(2)[1:]),
        (3, 1, "2024-07-03", "2024-07-03", *statement(3, 7)[1:]),
        (3, 2, "2024-07-03", None, *statement(3, 8, vendor=None)[1:]),
    ]


def test_audits_each_vendor_change_with_amount_already_transferred(worked):
    amounts_by_timestamp = {
        "2024-06-05": 30,
        "2024-07-02": 10,
        "2024-07-02T00:00:00.000001": -4,
        "2024-07-06": 1,
    }
    payments = [
        *(
            payment(1, amount, entered=entered)
            for entered, amount in amounts_by_timestamp.items()
        ),
        payment(1, 9, kind="cheque"),
    ]
    clients = [
        (10, None, None, None, None, "S Reed"),
        (11, None, None, None, None, " s\treed"),
    ]
    assert worked(
        payee_change_audit,
        **EDITED_TABLES,
        statement_payments=payments,
        client_accounts=clients,
    ) == [
        (1, 2, "2024-07-02", 10, 11, "S Reed", " s\treed", True, 40, 60),
        (1, 3, "2024-07-05", 11, 10, " s\treed", "S Reed", True, 36, 3),
        (3, 2, "2024-07-03", 10, None, "S Reed", None, False, 0, 0),
    ]


def test_rows_are_reemitted_only_when_edit_changes_report_output(worked):
    actual = worked(
        new_entries_after_edits,
        vendor_statements=[
            statement(1),
            statement(2),
            statement(3),
            statement(4, total=0),
        ],
        statement_payments=[
            *(payment(number, 5) for number in (1, 2, 3, 4)),
            payment(1, 6, "2024-06-06"),
        ],
        statement_edits=[
            edit(1, 1, statement(1, left=9)),
            edit(2, 1, statement(2, "100.004", "01 June 2024", notes="")),
            edit(3, 1, statement(3), is_deleted=True),
            edit(4, 1, statement(4)),
        ],
    )
    assert [(row[5], row[8], *row[11:]) for row in actual] == [
        ("1", "9.00", "2024-06-05", "5.00", True),
        ("1", "9.00", "2024-06-06", "6.00", True),
        ("4", "0.00", "2024-06-05", "5.00", False),
    ]


def test_snapshot_diff_reports_added_changed_and_removed_rows(worked):
    actual = worked(
        snapshot_changes,
        vendor_statements=[
            statement(1, sale=3),
            statement(2, sale=3),
            statement(3, day="3/1/2024", sale=3),
        ],
        statement_payments=[
            *(payment(number, 5, "2024-05-01") for number in (1, 2, 3)),
            payment(1, 2, "2024-05-01", entered="2024-06-01"),
            payment(2, 9),
        ],
        statement_edits=[edit(1, 1, statement(1, sale=3, notes="checked"))],
    )
    assert actual == [
        (1, "2024-05-01", "changed", ("bank_transfer", "notes"), 5, 7),
        (2, "2024-06-05", "added", (), None, 9),
        (3, "2024-05-01", "removed", (), 5, None),
    ]
