"""Audit controls: duplicate, reversed, outlier and on-hold payments, missing statements, and audit sampling."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE, TOTAL_TYPE, coalesce_zero
from lotledger.functions.payments import is_transfer, payment_kind
from lotledger.functions.text import is_on_hold
from lotledger.operators.extract import get_reported_transfers
from lotledger.operators.joins import KeyFilter, join_lookup
from lotledger.operators.ordering import OrderedGroups
from lotledger.operators.parents import join_statement
from lotledger.operators.payments import filter_bookable_payments
from lotledger.operators.summaries import compute_lower_median
from lotledger.rules import HALF_PENNY, DEFAULT_RULES, REPORT_DATE, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import PAYMENT_DAY_KEY


def duplicate_payments(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Find duplicate payments by statement, date, kind and amount, net of reversals.

    ``excess`` is the amount paid beyond a single payment. A payment that was reversed and reissued is not listed.
    """
    amount = F.col("amount")
    net_count = F.col("payments") - F.col("reversals")
    keys = ["statement_no", "pay_date", "pay_kind", "amount"]
    return (
        filter_bookable_payments(Ledger(spark, source).payments)
        .where(F.col("statement_no").isNotNull() & (amount != 0))
        .withColumns(
            {
                "pay_kind": payment_kind(rules=rules),
                "is_reversal": amount < 0,
                "amount": F.abs(amount),
            }
        )
        .groupBy(*keys)
        .agg(
            F.count_if(~F.col("is_reversal")).alias("payments"),
            F.count_if("is_reversal").alias("reversals"),
            F.min("entered_at").alias("first_entered"),
            F.max("entered_at").alias("last_entered"),
        )
        .where(net_count >= 2)
        .withColumn("excess", (amount * (net_count - 1)).cast(TOTAL_TYPE))
        .select(
            *keys, "payments", "reversals", "excess", "first_entered", "last_entered"
        )
    )


def reversal_matching(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Match each negative payment to the latest earlier payment it reverses, and flag whether their dates match.

    Reversals and candidate originals are sorted into one timeline per statement, kind and absolute amount. Each
    reversal finds its original in the preceding rows, which avoids a pairwise self-join.
    """
    amount = F.col("amount")
    is_reversal = F.col("is_reversal")
    all_payments = Ledger(spark, source).payments
    keys = ["statement_no", "pay_kind", "size"]
    payments = all_payments.where(F.col("statement_no").isNotNull() & (amount != 0))
    timeline = (
        KeyFilter(payments.where(amount < 0), "statement_no")
        .pick(payments)
        .groupBy(*all_payments.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(
            {
                "pay_kind": payment_kind(rules=rules),
                "size": F.abs(amount),
                "is_reversal": amount < 0,
            }
        )
    )
    original = F.col("original")
    status = F.when(original.isNull(), "unmatched").when(
        original.pay_date.eqNullSafe(F.col("pay_date")), "same_date"
    )
    return (
        OrderedGroups.of(
            timeline, keys, ["entered_at", "is_reversal", "pay_date", "pay_type"]
        )
        .before(
            original=(F.max, F.when(~is_reversal, F.struct("entered_at", "pay_date")))
        )
        .rows.where(is_reversal)
        .select(
            *all_payments.columns,
            "copies",
            original.entered_at.alias("original_entered_at"),
            original.pay_date.alias("original_pay_date"),
            status.otherwise("other_date").alias("status"),
        )
    )


def unusual_transfers(
    spark: SparkSession,
    source: str,
    *,
    min_transfers: int = 10,
    mad_multiplier: int = 20,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Find outlier transfers far above the vendor's median, such as those with a misplaced decimal point.

    ``usual_amount`` is the vendor's median and ``spread`` is the median absolute deviation (MAD). Both are exact
    and robust to outliers.
    """
    ledger = Ledger(spark, source)
    amount = F.col("amount")
    median = F.col("usual_amount")
    transfers = materialize(
        join_statement(
            ledger.payments.where(is_transfer(rules=rules) & (amount > 0)),
            ledger.statements,
            "inner",
        )
        .where(F.col("vendor_ref").isNotNull())
        .select("vendor_ref", "statement_no", "pay_date", "entered_at", "amount")
    )
    medians = compute_lower_median(
        transfers, ["vendor_ref"], amount, "usual_amount"
    ).where(F.col("values") >= min_transfers)
    with_median = materialize(
        join_lookup(transfers, medians.drop("values"), ["vendor_ref"], "inner")
    )
    mad_df = compute_lower_median(
        with_median, ["vendor_ref"], F.abs(amount - median).cast(AMOUNT_TYPE), "spread"
    ).drop("values")
    return join_lookup(with_median, mad_df, ["vendor_ref"], "inner").where(
        amount > median + mad_multiplier * F.col("spread")
    )


def audit_sample(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    first_point: int = 50_000,
    interval: int = 100_000,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a deterministic monetary-unit sample of the reported transfers.

    A transfer is selected if its range in the running total of absolute amounts contains a selection point. Every
    pound has the same chance of selection, and a transfer at least as large as ``interval`` is always selected.
    """
    transfers = get_reported_transfers(Ledger(spark, source), as_of, rules).select(
        *PAYMENT_DAY_KEY, "bank_transfer"
    )
    abs_amount = F.abs("bank_transfer")

    def count_sample_points(running_total: Column) -> Column:
        offset = F.floor(running_total) - first_point
        return F.when(
            offset >= 0, F.call_function("div", offset, F.lit(interval)) + 1
        ).otherwise(0)

    return (
        OrderedGroups.of(transfers, [], PAYMENT_DAY_KEY)
        .before(earlier=(F.sum, abs_amount))
        .rows.withColumn(
            "cumulative", (coalesce_zero("earlier") + abs_amount).cast(TOTAL_TYPE)
        )
        .withColumn(
            "hits",
            count_sample_points(F.col("cumulative"))
            - count_sample_points(coalesce_zero("earlier")),
        )
        .where(F.col("hits") > 0)
        .drop("earlier")
    )


def payments_on_hold(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Find statements still marked on hold in their notes that have a positive net payout by transfer or cheque."""
    ledger = Ledger(spark, source)
    payouts = (
        ledger.payments.where(payment_kind(rules=rules).isin("transfer", "cheque"))
        .groupBy("statement_no")
        .agg(
            F.sum("amount").alias("paid_out"),
            F.min(F.when(F.col("amount") > 0, F.col("entered_at"))).alias("since"),
        )
        .where(F.col("paid_out") > HALF_PENNY)
    )
    on_hold_df = ledger.statements.where(is_on_hold(rules=rules)).select(
        "statement_no", "vendor_ref", "total", "notes"
    )
    return on_hold_df.join(payouts, "statement_no")


def statement_number_gaps(
    spark: SparkSession, source: str, *, block_bits: int = 12
) -> DataFrame:
    """Find gaps in the statement number sequence, which may indicate lost or deleted statements.

    Only the first or last statement of a consecutive range can border a gap. These boundaries are found within
    fixed-size blocks of numbers, so only the boundary rows need a global sort.
    """
    statement_no = F.col("statement_no")
    block_window = Window.partitionBy(F.shiftright(statement_no, block_bits)).orderBy(
        statement_no
    )
    boundaries = (
        Ledger(spark, source)
        .statements.select(
            statement_no,
            (statement_no - F.lag(statement_no).over(block_window))
            .eqNullSafe(1)
            .alias("follows_on"),
            (F.lead(statement_no).over(block_window) - statement_no)
            .eqNullSafe(1)
            .alias("is_followed"),
        )
        .where(~(F.col("follows_on") & F.col("is_followed")))
    )
    return (
        OrderedGroups.of(boundaries, [], ["statement_no"])
        .before(previous=(F.max, statement_no))
        .rows.where(~F.col("follows_on") & (F.col("previous") + 1 < statement_no))
        .select(
            (F.col("previous") + 1).alias("first_missing"),
            (statement_no - 1).alias("last_missing"),
        )
    )
