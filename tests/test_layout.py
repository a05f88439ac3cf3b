"""Tests for the report layout against a pure Python reference implementation."""

import csv
import io
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import groupby

from lotledger.plans.steps import labelled_report, whole_report_layout
from lotledger.sources.schemas import MONEY_COLUMNS, REPORT_COLUMNS, REPORT_HEADINGS


def record(cells):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerow(cells)
    return buffer.getvalue().removesuffix("\r\n")


def collect_master_records(rows):
    """Yield each record's sale type, position within that sale type, row kind and CSV text."""
    details_by_sale_type = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row.sale_date,
            row.sale_no,
            int(row.statement_no),
            row.pay_date,
        ),
    ):
        amounts = {
            column: Decimal(row[column].replace(",", ""))
            for column in MONEY_COLUMNS
            if row[column]
        }
        details_by_sale_type[row.sale_no[:2]].append({**row.asDict(), **amounts})
    for sale_type, details in details_by_sale_type.items():
        records = []
        for _, sale_details in groupby(details, key=lambda detail: detail["sale_no"]):
            subtotal = {"sale_no": "Subtotal:"}
            for detail in sale_details:
                records.append(("detail", record(detail.values())))
                subtotal |= {
                    c: subtotal.get(c, 0) + detail[c]
                    for c in MONEY_COLUMNS
                    if detail[c] != ""
                }
            records += [
                ("subtotal", record(map(subtotal.get, REPORT_COLUMNS))),
                ("spacer", record("-" * 13)),
            ]
        records[-1] = ("separator", record(["~~~~~~"] * 14))
        yield from (
            (sale_type, position, *kind_and_text)
            for position, kind_and_text in enumerate(records, 1)
        )


def test_layout_matches_reference_implementation(spark, messy_ledger, cluster_like):
    cells_df = labelled_report(spark, messy_ledger)
    assert [field.metadata["comment"] for field in cells_df.schema] == list(
        REPORT_HEADINGS.values()
    )
    rows = cells_df.collect()
    records = whole_report_layout(spark, messy_ledger).collect()
    assert list(map(tuple, records)) == [
        (position, *fields)
        for position, fields in enumerate(collect_master_records(rows), 1)
    ]

    kind_counts = Counter(row.row_kind for row in records)
    assert (
        len(kind_counts) == 4
        and len(records) == len(rows) + 2 * kind_counts["subtotal"]
    )
