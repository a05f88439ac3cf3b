"""Tests for archiving settled ledger records."""

from datetime import date

import pytest

from lotledger.operators.extract import extract
from lotledger.plans.archive import ARCHIVABLE_TABLES, LedgerArchive, ledger_archive
from lotledger.rules import REPORT_DATE
from lotledger.sources.ledger import Ledger
from lotledger.sources.versions import Folder
from tests.support.compare import to_multiset
from tests.support.ledgers import lot, payment, statement


def test_archives_only_old_settled_statements_and_keeps_shared_lots_live(worked):
    actual = worked(
        ledger_archive,
        vendor_statements=[
            statement(1, 1, "2/1/2024", left="-0.005"),
            statement(2, 2, "3/1/2024"),
            statement(3, 4, "2/1/2024", left="0.0051"),
            statement(4, 8, "2/1/2024", left=None),
            statement(5, 16, "2/1/2024"),
            statement(6, 32, "soon"),
        ],
        statement_payments=[
            *[payment(1, 1, "2024-01-02")] * 2,
            payment(5, 4, "2024-01-02", entered="2024-01-03"),
            payment(None, 8, "2023-01-01"),
        ],
        statement_lines=[(1, 1, 0), (1, 2, 2), (2, 2, 4), (9, 1, 8)],
        auction_lots=[lot(1, 1), lot(2, 2), lot(3, 4), lot(1, 8, sale=2)],
    )
    assert actual == [
        ("auction_lots", "archive", 1, 1),
        ("auction_lots", "live", 3, 14),
        ("statement_lines", "archive", 2, 2),
        ("statement_lines", "live", 2, 12),
        ("statement_payments", "archive", 2, 2),
        ("statement_payments", "live", 2, 12),
        ("vendor_statements", "archive", 1, 1),
        ("vendor_statements", "live", 5, 62),
    ]


def test_interrupted_and_repeated_archiving_preserves_rows_and_report(
    spark, test_data, tmp_path, monkeypatch
):
    ledger = Ledger(spark, str(test_data / "sf0.001"))
    archive = LedgerArchive(ledger, str(tmp_path))
    archive.move(date(2024, 1, 1))
    initial_count = archive.archived("vendor_statements").count()

    def raise_os_error(*_):
        raise OSError("stop made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stop made up"):
        patch.setattr(Folder, "claim", raise_os_error)
        archive.move(REPORT_DATE)
    assert archive.archived("vendor_statements").count() == initial_count

    archive.move(REPORT_DATE)
    archived_rows = {
        table: to_multiset(archive.archived(table)) for table in ARCHIVABLE_TABLES
    }
    assert 0 < initial_count < archived_rows["vendor_statements"].total()
    archive.move(REPORT_DATE)
    for table in ARCHIVABLE_TABLES:
        assert to_multiset(archive.archived(table)) == archived_rows[table]
        assert to_multiset(archive.live().table(table)) + archived_rows[
            table
        ] == to_multiset(ledger.table(table))
    assert to_multiset(extract(archive.live(), REPORT_DATE)) == to_multiset(
        extract(ledger, REPORT_DATE)
    )
