"""Tests for the daily job across runs. All email addresses are fictitious."""

from pathlib import Path

import pytest

from lotledger.plans.backfill import report_backfill
from lotledger.plans.extracts import new_entries, snapshot_export
from lotledger.plans.reports import master_report, report_preflight, sale_type_reports
from lotledger.plans.steps import whole_report_layout
from lotledger.sources.tables import Table
from tests.support.ledgers import make_small_tables, write_table

SEPARATOR = ",".join(["~~~~~~"] * 14)
MASTER_REPORT_LINES = [
    "Sale Number,Sale Date,Vendor Ref,Account Name,Payee,Statement No.,Statement Date,Amount,Left to Pay,"
    "Statement Notes,Total,Payment Date,Bank Transfer",
    "VT020124,2024-01-02,99,,,103,03 Jan 2024,50.00,0.00,,50.00,2024-01-04,50.00",
    "Subtotal:,,,,,,,50.00,0.00,,50.00,,50.00",
    SEPARATOR,
    'CV030624,2024-06-03,10,Acme Ltd,ACME,100,04 Jun 2024,1234.13,0.00,"paid in ""full"", ok",1268.00,2024-06-05,'
    "1234.13",
    "CV030624,2024-06-03,11,Dr Sam Reed,S REED,101,05 Jun 2024,500.00,100.00,,440.00,2024-06-06,450.00",
    "CV030624,2024-06-03,11,Dr Sam Reed,S REED,101,05 Jun 2024,500.00,100.00,,440.00,2024-06-07,-50.00",
    "Subtotal:,,,,,,,2234.13,200.00,,2148.00,,1634.13",
    "-,-,-,-,-,-,-,-,-,-,-,-,-",
    "CV100624,2024-06-10,12,,J PARK,102,11 Jun 2024,90.00,0.00,,100.00,2024-06-12,90.00",
    "Subtotal:,,,,,,,90.00,0.00,,100.00,,90.00",
    SEPARATOR,
    "TO010100,2100-01-01,10,Acme Ltd,ACME,104,20 Jun 2024,70.00,0.00,,,2024-06-21,70.00",
    "Subtotal:,,,,,,,70.00,0.00,,,,70.00",
    SEPARATOR,
]


def to_crlf_text(lines):
    return "".join(f"{line}\r\n" for line in lines)


def test_full_extract_layout_matches_first_master_report(spark, small_ledger):
    records = whole_report_layout(spark, small_ledger).collect()
    assert [(row.position, row.record) for row in records] == list(
        enumerate(MASTER_REPORT_LINES)
    )[1:]


class SimulatedCrash(BaseException):
    """Simulates a process crash: no exception handler catches it to clean up."""


def list_visible_outputs(job):
    return [
        str(path)
        for path in Path(job.output).iterdir()
        if not path.name.startswith("_")
    ]


def test_preflight_flags_missing_amounts_and_routes_only_for_new_rows(worked):
    tables = make_small_tables() | {
        "report_routes": [("CV", ["cv@example.com"]), ("TO", [None])]
    }
    tables["vendor_statements"].append((112, 1, 10, "", 1, 0, None, 0, 0))
    assert worked(report_preflight, **tables) == [
        (104, "empty_net_total", None),
        (104, "no_route", "TO"),
        (112, "unreadable_date", ""),
    ]
