"""Vendor reports: lifetime totals, payables, running balances and remittance advices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.money import (
    ROUNDED_AMOUNT_TYPE,
    TOTAL_TYPE,
    coalesce_zero,
    sum_or_zero,
    round_to_pennies,
)
from lotledger.functions.text import is_on_hold, trim_or_empty
from lotledger.operators.extract import get_reported_transfers
from lotledger.operators.filters import with_statement_date
from lotledger.operators.lots import is_sold
from lotledger.operators.ordering import OrderedGroups
from lotledger.operators.parents import join_client, join_statement
from lotledger.operators.payments import (
    KIND_TOTALS,
    filter_bookable_payments,
    aggregate_totals_by_kind,
)
from lotledger.rules import HALF_PENNY, DEFAULT_RULES, REPORT_DATE, ReportRules
from lotledger.session import new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import Table

# Aged payables buckets, each mapped to its maximum age in days (inclusive).
AGING_BUCKETS = {
    "days_0_30": 30,
    "days_31_60": 60,
    "days_61_90": 90,
    "days_91_180": 180,
}


def vendor_summary(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each vendor's lifetime totals: statements, lots sold, amounts due and payments by kind.

    Statements with a null vendor form one group. Each statement's stored amounts are counted once, regardless of
    how many lines and payments it has.
    """
    ledger = Ledger(spark, source)
    sold_counts_df = (
        ledger.lines.where(is_sold(rules=rules))
        .groupBy("statement_no")
        .agg(F.count("*").alias("sold_lines"))
    )
    vendors_df = (
        with_statement_date(ledger.statements)
        .join(sold_counts_df, "statement_no", "left")
        .join(
            aggregate_totals_by_kind(ledger.payments, ("statement_no",), rules=rules),
            "statement_no",
            "left",
        )
        .groupBy("vendor_ref")
        .agg(
            F.count("*").alias("statements"),
            F.min("statement_date").alias("first_date"),
            F.max("statement_date").alias("last_date"),
            sum_or_zero("sold_lines", "bigint").alias("sold_lines"),
            *(
                sum_or_zero(column).alias(column)
                for column in ("total", "left_to_pay", *KIND_TOTALS.values())
            ),
        )
    )
    return _with_account_name(vendors_df, ledger.clients)


def aged_payables(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the outstanding amount owed to each vendor, bucketed by statement age.

    Only positive stored balances are included. Future-dated statements go in the first bucket, and those without
    a parseable date go in ``undated``.
    """
    ledger = Ledger(spark, source)
    age_days = F.datediff(F.lit(as_of), "statement_date")
    outstanding = F.col("left_to_pay")
    bucket = F.when(age_days.isNull(), "undated")
    for name, max_age_days in AGING_BUCKETS.items():
        bucket = bucket.when(age_days <= max_age_days, name)
    bucket_names = (*AGING_BUCKETS, "days_over_180", "undated")
    vendors_df = (
        with_statement_date(ledger.statements.where(outstanding > 0))
        .withColumn("band", bucket.otherwise("days_over_180"))
        .groupBy("vendor_ref")
        .agg(
            F.count("*").alias("statements"),
            *(
                sum_or_zero(F.when(F.col("band") == name, outstanding)).alias(name)
                for name in bucket_names
            ),
            F.sum(outstanding).alias("owed"),
        )
    )
    return _with_account_name(vendors_df, ledger.clients)


def _with_account_name(vendors_df: DataFrame, clients_df: DataFrame) -> DataFrame:
    return join_client(vendors_df, clients_df).select(
        "vendor_ref", "account_name", *vendors_df.drop("vendor_ref").columns
    )


def vendor_account_history(spark: SparkSession, source: str) -> DataFrame:
    """Return each vendor's running balance of statements raised and payments made.

    Entries are aggregated by day first, so even the largest vendor's window partition has at most one row per day.
    """
    ledger = Ledger(spark, source)
    statements_df = _get_booked_statements(ledger).select(
        "vendor_ref", F.col("statement_date").alias("entry_date"), "total"
    )
    payments_df = (
        join_statement(
            filter_bookable_payments(ledger.payments), ledger.statements, "inner"
        )
        .where(F.col("vendor_ref").isNotNull())
        .select("vendor_ref", F.col("pay_date").alias("entry_date"), "amount")
    )
    running_window = (
        Window.partitionBy("vendor_ref")
        .orderBy("entry_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        statements_df.unionByName(payments_df, allowMissingColumns=True)
        .groupBy("vendor_ref", "entry_date")
        .agg(sum_or_zero("total").alias("raised"), sum_or_zero("amount").alias("paid"))
        .withColumn(
            "balance",
            F.sum(F.col("raised") - F.col("paid"))
            .over(running_window)
            .cast(TOTAL_TYPE),
        )
    )


def debt_carry_forward(spark: SparkSession, source: str) -> DataFrame:
    """Compute the amount payable on each statement after offsetting the vendor's earlier negative statements.

    Debt at any point is the drawdown of the vendor's running total from its running maximum. This replaces a
    sequential calculation with two running aggregates, which can be computed in chunks for large vendors.
    """
    statements_df = _get_booked_statements(Ledger(spark, source))
    total = F.col("total")
    debt = F.col("debt_before")
    zero = F.lit(0)
    return (
        OrderedGroups.of(
            statements_df, ["vendor_ref"], ["statement_date", "statement_no"]
        )
        .before(level=(F.sum, total))
        .before(peak=(F.max, F.col("level")))
        .rows.withColumn(
            "debt_before",
            (F.greatest("peak", "level", zero) - coalesce_zero("level")).cast(
                TOTAL_TYPE
            ),
        )
        .select(
            *statements_df.columns,
            "debt_before",
            F.greatest(total - debt, zero).cast(TOTAL_TYPE).alias("payable"),
            F.greatest(debt - total, zero).cast(TOTAL_TYPE).alias("debt_after"),
        )
    )


def _get_booked_statements(ledger: Ledger) -> DataFrame:
    """Return statements that can be booked to a vendor's account: those with a non-null vendor, total and date."""
    non_null_df = ledger.statements.where(
        F.col("vendor_ref").isNotNull() & F.col("total").isNotNull()
    )
    dated_df = with_statement_date(non_null_df).where(
        F.col("statement_date").isNotNull()
    )
    return dated_df.select("statement_no", "vendor_ref", "statement_date", "total")


def payment_proposal(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each vendor's amount for the next payment run from recorded payments rather than stored balances.

    Open statements are ``due`` unless their notes put them on hold. Amounts the vendor owes on overpaid
    or negative statements are ``offset`` against the amount due. Vendors with no open statements are excluded.
    """
    ledger = Ledger(spark, source)
    payment_totals_df = ledger.payments.groupBy("statement_no").agg(
        F.sum("amount").alias("paid")
    )
    balance = F.col("balance")
    on_hold = F.col("on_hold")
    vendors_df = (
        ledger.statements.select(
            "statement_no",
            "vendor_ref",
            "total",
            is_on_hold(rules=rules).alias("on_hold"),
        )
        .where(F.col("vendor_ref").isNotNull())
        .join(payment_totals_df, "statement_no", "left")
        .withColumn("balance", F.col("total") - coalesce_zero("paid"))
        .where(F.abs(balance) > HALF_PENNY)
        .groupBy("vendor_ref")
        .agg(
            F.count_if(balance > 0).alias("open_statements"),
            sum_or_zero(F.when((balance > 0) & ~on_hold, balance)).alias("due"),
            sum_or_zero(F.when((balance > 0) & on_hold, balance)).alias("held"),
            sum_or_zero(F.when(balance < 0, -balance)).alias("offset"),
        )
        .where(F.col("open_statements") > 0)
        .withColumn(
            "to_pay",
            round_to_pennies(F.greatest(F.col("due") - F.col("offset"), F.lit(0))),
        )
    )
    status = F.when(F.col("to_pay") == 0, "nothing_to_pay").when(
        trim_or_empty("payee") == "", "no_payee"
    )
    return join_client(vendors_df, ledger.clients).withColumn(
        "status", status.otherwise("ready")
    )


def remittance_advices(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return one remittance advice per vendor and payment date, listing all statements paid.

    Each advice is a single row and must fit in one task's memory. ``remittance_advice_pages`` has no such limit.
    """
    ledger = Ledger(spark, source)
    advices_df = _build_remittance_advices(
        _get_remittance_entries(ledger, as_of, rules), ledger.clients
    )
    return Table(spark, location or new_scratch_path(spark, "advices")).replace(
        advices_df
    )


def remittance_advice_pages(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    page_size: int = 20,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write and return paginated remittance advices with a total per page. Scales to vendors of any size."""
    ledger = Ledger(spark, source)
    ordered_groups = OrderedGroups.of(
        _get_remittance_entries(ledger, as_of, rules),
        ["vendor_ref", "pay_date"],
        ["statement_no"],
    )
    page_number = (
        F.call_function("div", F.coalesce("earlier", F.lit(0)), F.lit(page_size)) + 1
    )
    entries_df = ordered_groups.before(earlier=(F.sum, F.lit(1))).rows.withColumn(
        "page", page_number
    )
    pages_df = _build_remittance_advices(
        entries_df, ledger.clients, "page"
    ).withColumnRenamed("advice_total", "page_total")
    return Table(spark, location or new_scratch_path(spark, "advice-pages")).replace(
        pages_df
    )


def _get_remittance_entries(
    ledger: Ledger, as_of: date, rules: ReportRules
) -> DataFrame:
    return (
        get_reported_transfers(ledger, as_of, rules)
        .where(F.col("vendor_ref").isNotNull() & F.col("pay_date").isNotNull())
        .select(
            "vendor_ref",
            "pay_date",
            "statement_no",
            "sale_no",
            round_to_pennies("bank_transfer").alias("bank_transfer"),
        )
    )


def _build_remittance_advices(
    entries_df: DataFrame, clients_df: DataFrame, *extra_keys: str
) -> DataFrame:
    group_keys = ["vendor_ref", "pay_date", *extra_keys]
    advices_df = entries_df.groupBy(*group_keys).agg(
        F.sort_array(
            F.collect_list(F.struct("statement_no", "sale_no", "bank_transfer"))
        ).alias("entries"),
        F.sum("bank_transfer").cast(ROUNDED_AMOUNT_TYPE).alias("advice_total"),
    )
    return join_client(advices_df, clients_df).select(
        *group_keys, "payee", "entries", "advice_total"
    )
