"""Standalone subtotalled reports that do not depend on the daily job's state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.cells import format_report_cells, parse_money_columns
from lotledger.operators.extract import ReportPeriod, extract
from lotledger.operators.layout import (
    lay_out,
    sale_amounts,
    sale_blocks,
    sale_type_order,
    with_place_in_sale,
)
from lotledger.operators.ordering import with_global_row_number
from lotledger.operators.outbox import run_problems
from lotledger.rules import (
    DEFAULT_RULES,
    PREVIOUS_REPORT_DATE,
    REPORT_DATE,
    ReportRules,
)
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.reports import write_master_report, write_type_reports
from lotledger.sources.schemas import MONEY_COLUMNS
from lotledger.sources.tables import Table
from lotledger.sources.versions import VersionLog


def sale_type_reports(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each department's CSV report of new transfers, replacing existing reports, and return the records.

    Rows are sorted by sale date, sale number, statement and payment day. Each sale ends with a subtotal, and a spacer
    row separates sales. ``position`` is the row number within a department's report, excluding the header.
    """
    layout = lay_out(
        materialize(_get_new_report_rows(Ledger(spark, source), as_of, previous, rules))
    )
    with VersionLog(
        spark, location or new_scratch_path(spark, "sale-type-reports")
    ).draft() as version:
        write_type_reports(layout, version.path)
    return layout.type_records.select(
        "sale_type", F.col("type_position").alias("position"), "row_kind", "record"
    )


def master_report(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write a combined CSV report for all departments, replacing any existing one, and return the records.

    Departments are sorted by their earliest sale, and each ends with a separator row. There is no grand total.
    """
    layout = lay_out(
        materialize(_get_new_report_rows(Ledger(spark, source), as_of, previous, rules))
    )
    with VersionLog(
        spark, location or new_scratch_path(spark, "master-report")
    ).draft() as version:
        write_master_report(layout, version.path)
    return layout.records.select("position", "sale_type", "row_kind", "record")


def sale_subtotals(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the subtotal for each sale number's block in the full extract, numbered in report order.

    Values are rounded to pennies before summing, so each subtotal equals the sum of the displayed values.
    """
    blocks = materialize(
        sale_blocks(sale_amounts(extract(Ledger(spark, source), as_of, rules)))
    )
    type_order = sale_type_order(blocks).select(
        "sale_type", "type_seq", "blocks_before"
    )
    return with_global_row_number(
        blocks.join(type_order, "sale_type"), ["type_seq", "first_date", "sale_no"]
    ).select(
        "sale_type",
        (F.col("position") - F.col("blocks_before")).alias("block_seq"),
        "type_seq",
        "sale_no",
        F.col("first_date").try_cast("date").alias("sale_date"),
        "detail_rows",
        *MONEY_COLUMNS,
    )


def report_preflight(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return the validation errors that would fail a strict daily run. Empty if the run can proceed."""
    ledger = Ledger(spark, source)
    errors = run_problems(
        ledger.statements,
        _get_new_report_rows(ledger, as_of, previous, rules),
        ledger.routes,
    )
    return Table(spark, location or new_scratch_path(spark, "problems")).replace(errors)


def _get_new_report_rows(
    ledger: Ledger, as_of: date, previous: date, rules: ReportRules
) -> DataFrame:
    new_rows = ReportPeriod(ledger, [previous, as_of], rules).new_since(previous, as_of)
    return parse_money_columns(format_report_cells(with_place_in_sale(new_rows)))
