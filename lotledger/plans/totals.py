"""Payment, hammer price, commission and VAT totals over the full ledger history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import parse_uk_date
from lotledger.functions.money import coalesce_zero
from lotledger.operators.lots import (
    GOODS_MEASURES,
    SEPARATED_MEASURES,
    UNSEPARATED_MEASURES,
    VAT_LIABILITY_MEASURES,
    Measure,
    join_line_statement,
    join_lot_totals,
    aggregate_lot_totals,
    net_total,
)
from lotledger.operators.parents import join_vat_rate
from lotledger.operators.payments import aggregate_totals_by_kind
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.sources.ledger import Ledger


def payment_totals(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Sum cheque, contra and bank transfer payments per statement and day.

    Covers all history, including unknown statements and undated payments. The report shows only bank transfers.
    """
    return aggregate_totals_by_kind(Ledger(spark, source).payments, rules=rules)


def statement_net_totals(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Recompute the amount due on each statement from its sold lots, commission and charges.

    ``commission`` covers only lots whose VAT is shown separately. Values are not rounded or defaulted:
    ``net_total`` is null if a statement has no matching lot or has a null charge.
    """
    return join_lot_totals(
        Ledger(spark, source), GOODS_MEASURES + SEPARATED_MEASURES, rules
    ).select(
        "statement_no",
        "goods",
        "goods_vat",
        F.col("separated").alias("commission"),
        F.col("separated_vat").alias("commission_vat"),
        net_total().alias("net_total"),
    )


def vat_liability_split(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Split each statement's hammer value into VAT-liable and non-liable amounts.

    Returns one row per statement number in the lines table. An amount is null if it has no lots, and lots with
    unknown VAT are excluded from both amounts.
    """
    ledger = Ledger(spark, source)
    lines_df = join_line_statement(ledger.lines, ledger.statements, rules=rules)
    return aggregate_lot_totals(lines_df, ledger.lots, VAT_LIABILITY_MEASURES).drop(
        "matches"
    )


def commission_split(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Split each statement's commission and its VAT by whether the VAT is shown separately.

    Returns one row per statement number in the lines table. Only the separated part is deducted from the net total.
    """
    ledger = Ledger(spark, source)
    lines_df = join_line_statement(ledger.lines, ledger.statements, rules=rules)
    return aggregate_lot_totals(
        lines_df,
        join_vat_rate(ledger.lots, ledger.vat_rates),
        SEPARATED_MEASURES + UNSEPARATED_MEASURES,
    ).drop("matches")


def vat_summary(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Sum hammer value, commission and their VAT by statement quarter and VAT treatment, for the tax return.

    Only lots on a statement are included. Undated statements and lots without a VAT treatment form separate groups.
    """
    ledger = Ledger(spark, source)
    raw_measures = (
        Measure(column, column)
        for column in ("hammer_vat", "commission_ex_vat", "commission_vat")
    )
    measures = (*VAT_LIABILITY_MEASURES, *raw_measures)
    statements_df = ledger.statements.withColumn(
        "quarter_start", F.trunc(parse_uk_date(), "quarter")
    )
    lines_df = join_line_statement(ledger.lines, statements_df, "inner", rules).where(
        "sold"
    )
    totals_df = aggregate_lot_totals(
        lines_df,
        ledger.lots,
        measures,
        line_keys=["quarter_start"],
        lot_keys=["vat_id"],
    )
    return join_vat_rate(
        totals_df.where(F.col("matches") > 0), ledger.vat_rates
    ).select(
        "quarter_start",
        "vat_id",
        "vat_shown_separately",
        F.col("matches").alias("lots"),
        *(coalesce_zero(measure.name).alias(measure.name) for measure in measures),
    )
