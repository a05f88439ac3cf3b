"""Tests for the main extract, using a ledger small enough to verify by hand."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from lotledger.operators.cells import format_report_cells
from lotledger.operators.extract import extract
from lotledger.plans.extracts import paid_statements, unreported_transfers
from lotledger.plans.stored_queries import run_parameterized_query
from lotledger.rules import REPORT_DATE, ReportRules
from lotledger.sources.ledger import Ledger
from tests.support.compare import to_multiset
from tests.support.ledgers import make_small_tables
from tests.support.settings import session_settings


def test_paid_statements_are_sorted_by_sale_and_include_net_total(spark, small_ledger):
    rows = paid_statements(spark, small_ledger).collect()
    assert [
        (r.sale_no, r.statement_no, r.account_name, r.net_total, r.bank_transfer)
        for r in rows
    ] == [
        ("VT020124", 103, None, 50, 50),
        ("CV030624", 100, "Acme Ltd", 1268, Decimal("1234.125")),
        ("CV030624", 101, "Dr Sam Reed", 440, 450),
        ("CV030624", 101, "Dr Sam Reed", 440, -50),
        ("CV100624", 102, None, 100, 90),
        ("TO010100", 104, "Acme Ltd", None, 70),
    ]


def test_rows_are_sorted_across_partitions_with_nulls_first(
    spark, messy_ledger, cluster_like
):
    sort_keys = [
        (row.sale_date or date.min, row.sale_no or "")
        for row in paid_statements(spark, messy_ledger).collect()
    ]
    assert sort_keys == sorted(sort_keys)


def test_unreported_transfers_have_exclusion_reasons(spark, small_ledger):
    assert {
        row.statement_no: row.reason
        for row in unreported_transfers(spark, small_ledger).collect()
    } == {
        105: "sale_not_held",
        106: "outside_lookback",
        107: "no_statement_date",
        108: "total_not_positive",
        111: "no_auction",
    }


def test_as_of_date_and_rules_are_configurable(spark, small_ledger):
    rules = ReportRules(
        lookback_days=365,
        standing_sales=(),
        min_hammer=Decimal(0),
        contra_types=("contra",),
    )
    result_df = paid_statements(
        spark, small_ledger, as_of=date(2024, 7, 1), rules=rules
    )
    rows_by_statement = {row.statement_no: row for row in result_df.collect()}
    assert sorted(rows_by_statement) == [100, 101, 102, 103, 105, 106, 109]
    assert rows_by_statement[100].net_total == 1268 + 999


def test_duplicate_lines_and_lots_multiply_amounts(spark, make_ledger):
    tables = make_small_tables()
    tables["statement_lines"] += [(101, 4, 500)] * 19_999
    tables["auction_lots"] += [(1, 4, 500, 0, 50, 10, 1)] * 29_999
    [row, _] = (
        paid_statements(spark, make_ledger(**tables))
        .where("statement_no = 101")
        .collect()
    )
    assert row.net_total == 440 * 20_000 * 30_000


def test_payment_timestamps_are_not_grouped_by_day(spark, small_ledger):
    ledger = Ledger(spark, small_ledger)
    pay_timestamp = F.timestamp_add("HOUR", F.length("pay_type"), "entered_at")
    timestamped_ledger = ledger.replacing(
        statement_payments=ledger.payments.withColumn("pay_date", pay_timestamp)
    )
    cells_df = (
        format_report_cells(extract(timestamped_ledger, REPORT_DATE))
        .where("statement_no = '100'")
        .select("pay_date", "bank_transfer")
    )
    assert to_multiset(cells_df) == to_multiset(
        [("Jun  5 2024  1:00PM", "1,000.00"), ("Jun  5 2024  3:00PM", "234.13")]
    )


def test_report_cells_are_independent_of_session_settings(spark, messy_ledger):
    def collect_cells():
        return to_multiset(
            format_report_cells(
                extract(
                    Ledger(spark, messy_ledger).entered_by(REPORT_DATE), REPORT_DATE
                )
            )
        )

    expected = collect_cells()
    with session_settings(
        spark,
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert collect_cells() == expected


def test_query_parameters_are_bound_not_interpolated(spark, small_ledger):
    ledger = Ledger(spark, small_ledger)
    recent_statements_sql = "SELECT statement_no AS `Statement No.` FROM {vendor_statements} WHERE statement_date > ?"
    result_df = run_parameterized_query(
        ledger, recent_statements_sql, [date(2024, 6, 11)]
    )
    assert (result_df.columns, to_multiset(result_df)) == (
        ["Statement No."],
        to_multiset([(104,), (105,)]),
    )
    payee_sql = "SELECT client_ref FROM {client_accounts} WHERE payee_name = :payee"
    assert run_parameterized_query(
        ledger, payee_sql, {"payee": "' OR '' = '"}
    ).isEmpty()
