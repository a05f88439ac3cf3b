"""The paid statements extract, with snapshot export, new row detection and audits of excluded transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.payments import entry_date, is_transfer
from lotledger.operators.cells import (
    format_report_cells,
    find_new_rows,
    parse_money_columns,
)
from lotledger.operators.extract import REPORT_ORDER, ReportPeriod, extract
from lotledger.operators.filters import (
    has_positive_total,
    is_sale_held,
    is_within_lookback,
    filter_payable_statements,
    with_statement_date,
)
from lotledger.operators.parents import join_sale
from lotledger.operators.payments import daily_transfers
from lotledger.rules import (
    DEFAULT_RULES,
    PREVIOUS_REPORT_DATE,
    REPORT_DATE,
    ReportRules,
)
from lotledger.session import new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.snapshots import Baseline


def paid_statements(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return recent statements paid by bank transfer, per payment day, with vendor names and net lot totals.

    Rows are sorted by sale date and number, nulls first. A statement paid on two days has two rows, each
    with its full ``amount``, ``left_to_pay`` and ``net_total``; only ``bank_transfer`` is additive across rows.
    """
    return extract(Ledger(spark, source), as_of, rules).orderBy(*REPORT_ORDER)


def snapshot_export(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the extract as a CSV snapshot, replacing any existing one, and return the data as read back.

    Values are display-formatted strings, with nulls as empty strings. They must round-trip exactly, because
    the next run treats any difference as a new row.
    """
    baseline = Baseline(spark, location or new_scratch_path(spark, "snapshot"))
    baseline.promote(
        format_report_cells(extract(Ledger(spark, source), as_of, rules)), as_of
    )
    return baseline.read()


def new_entries(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows of the ``as_of`` extract that are not in the snapshot at ``location``.

    An empty location is first initialized with the snapshot for ``previous``. An existing snapshot is never
    modified, and raises ``SchemaMismatchError`` if its columns differ.

    Changed rows are returned in full; deleted rows are not reported. Money columns are parsed back to numbers
    from their formatted values; the other columns remain strings.
    """
    ledger = Ledger(spark, source)
    baseline = Baseline(spark, location or new_scratch_path(spark, "snapshot"))
    if baseline.day() is None:
        period = ReportPeriod(ledger, [previous, as_of], rules).materialized()
        baseline.promote(format_report_cells(period.run_on(previous)), previous)
    else:
        period = ReportPeriod(ledger, [as_of], rules)
    return parse_money_columns(
        find_new_rows(format_report_cells(period.run_on(as_of)), baseline.read())
    )


def unreported_transfers(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return each daily transfer total excluded from the extract, with the first filter condition it fails.

    These rows and the extract together account for every non-zero transfer total exactly once.
    """
    ledger = Ledger(spark, source)
    auctions = ledger.auctions.withColumn("has_auction", F.lit(True))
    conditions = {
        "total_not_positive": has_positive_total(),
        "no_auction": F.col("has_auction"),
        "sale_not_held": is_sale_held(as_of, rules),
        "no_statement_date": F.col("statement_date").isNotNull(),
        "outside_lookback": is_within_lookback(as_of, rules),
    }
    failure_reasons = (
        F.when(condition, None).otherwise(reason)
        for reason, condition in conditions.items()
    )
    statement_reasons = join_sale(
        with_statement_date(ledger.statements), auctions
    ).select(
        "statement_no", F.coalesce(*failure_reasons, F.lit("reported")).alias("reason")
    )
    return (
        daily_transfers(ledger.payments, rules)
        .join(statement_reasons, "statement_no", "left")
        .fillna("no_statement", ["reason"])
        .where(F.col("reason") != "reported")
    )


def transfers_missed_by_lookback(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return transfers entered after their statement left the lookback window, which no daily run can report.

    There is one row per payment. ``days_after`` is measured from the statement date to the entry date, so
    back-dated payments are still detected.
    """
    ledger = Ledger(spark, source)
    return (
        ledger.payments.where(is_transfer(rules=rules) & (F.col("amount") != 0))
        .join(filter_payable_statements(ledger.statements), "statement_no")
        .withColumn("days_after", F.datediff(entry_date(), "statement_date"))
        .where(F.col("days_after") >= rules.lookback_days)
        .select(
            "statement_no",
            "vendor_ref",
            "statement_date",
            "pay_date",
            "amount",
            "entered_at",
            "days_after",
        )
    )
