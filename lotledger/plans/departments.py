"""Metrics per auction and per department (sale type)."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import month_start
from lotledger.functions.money import TOTAL_TYPE, coalesce_zero, sum_or_zero
from lotledger.functions.payments import payment_kind
from lotledger.functions.text import coalesce_empty, sale_type
from lotledger.operators.extract import extract, get_reported_transfers
from lotledger.operators.filters import filter_payable_statements
from lotledger.operators.lots import is_sold
from lotledger.operators.parents import join_client, join_department, join_sale_type
from lotledger.operators.payments import (
    KIND_TOTALS,
    aggregate_daily_payments,
    filter_bookable_payments,
    join_transfer_total,
)
from lotledger.operators.summaries import aggregate_by_levels
from lotledger.rules import (
    HALF_PENNY,
    DEFAULT_RULES,
    LEDGER_START,
    REPORT_DATE,
    ReportRules,
)
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger


def settlement_rollup(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the extract by sale, by sale type and overall, counting each statement only once.

    The report's subtotals count a statement once per payment day, so use this rollup for totals that must
    reconcile.
    """
    statement_cols = ("amount", "left_to_pay", "net_total")
    aggregates = [
        *(
            sum_or_zero(column, "bigint").alias(column)
            for column in ("statements", "paid_rows")
        ),
        *(
            sum_or_zero(column).alias(column)
            for column in (*statement_cols, "bank_transfer")
        ),
    ]
    sale_totals = (
        extract(Ledger(spark, source), as_of, rules)
        .groupBy(
            "statement_no", coalesce_empty("sale_no").alias("sale_no"), *statement_cols
        )
        .agg(
            F.count("*").alias("paid_rows"),
            F.sum("bank_transfer").alias("bank_transfer"),
        )
        .withColumn("statements", F.lit(1))
        .groupBy(sale_type().alias("sale_type"), "sale_no")
        .agg(*aggregates)
    )
    return aggregate_by_levels(
        sale_totals,
        {"sale": ["sale_type", "sale_no"], "type": ["sale_type"]},
        *aggregates,
    )


def auction_results(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return lot sales, commission and vendor settlement totals for each auction.

    Every auction has a row, with zeros where it has no lots or statements.
    """
    ledger = Ledger(spark, source)
    is_lot_sold = is_sold("hammer_ex_vat", rules)
    lot_totals = ledger.lots.groupBy("sale_id").agg(
        F.count("*").alias("lots"),
        F.count_if(is_lot_sold).alias("sold_lots"),
        F.sum(F.when(is_lot_sold, F.col("hammer_ex_vat"))).alias("hammer"),
        F.sum(F.when(is_lot_sold, F.col("commission_ex_vat"))).alias("commission"),
    )
    statement_totals = (
        join_transfer_total(ledger.statements, ledger.payments, rules)
        .groupBy("sale_id")
        .agg(
            F.count("*").alias("statements"),
            F.count_distinct("vendor_ref").alias("vendor_count"),
            *(
                F.sum(column).cast(TOTAL_TYPE).alias(column)
                for column in ("total", "left_to_pay", "bank_transfer")
            ),
        )
    )
    return (
        ledger.auctions.join(lot_totals, "sale_id", "left")
        .join(statement_totals, "sale_id", "left")
        .fillna(0)
    )


def payment_method_mix(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Break down each department's monthly vendor payments by method: transfer, cheque or offset.

    ``transfer_share`` is based on entry count, not amount. ``transfer_change`` is the change from the previous
    calendar month, and is null if the department made no payments in that month.
    """
    ledger = Ledger(spark, source)
    kind = F.col("pay_kind")
    total_cols = {
        "transfer": "bank_transfer",
        **KIND_TOTALS,
        "untyped": "untyped_total",
    }
    month_window = Window.partitionBy("sale_type").orderBy("pay_month")
    has_previous_month = F.lag("pay_month").over(month_window) == F.add_months(
        "pay_month", -1
    )
    monthly_change = F.when(
        has_previous_month,
        F.col("bank_transfer") - F.lag("bank_transfer").over(month_window),
    )
    payments = filter_bookable_payments(ledger.payments).withColumn(
        "pay_kind", payment_kind(rules=rules)
    )
    return (
        join_department(payments, ledger.statements, ledger.auctions)
        .groupBy("sale_type", month_start("pay_date").alias("pay_month"))
        .agg(
            F.count("*").alias("entries"),
            *(
                sum_or_zero(F.when(kind == name, F.col("amount"))).alias(column)
                for name, column in total_cols.items()
            ),
            (F.count_if(kind == "transfer") / F.count("*")).alias("transfer_share"),
        )
        .withColumn("transfer_change", monthly_change.cast(TOTAL_TYPE))
    )


def top_vendors(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    top_n: int = 10,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each department's top vendors by total bank transfers over the lookback period.

    Spark also applies the ``top_n`` limit before the ranking shuffle, so no task processes a whole department.
    """
    ledger = Ledger(spark, source)
    rank_window = Window.partitionBy("sale_type").orderBy(
        F.desc("bank_transfer"), "vendor_ref"
    )
    transfer_total = F.sum("bank_transfer").cast(TOTAL_TYPE).alias("bank_transfer")
    ranked_vendors = (
        get_reported_transfers(ledger, as_of, rules)
        .where(F.col("vendor_ref").isNotNull())
        .groupBy("statement_no", sale_type().alias("sale_type"), "vendor_ref")
        .agg(transfer_total)
        .groupBy("sale_type", "vendor_ref")
        .agg(F.count("*").alias("statements"), transfer_total)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    return join_client(ranked_vendors, ledger.clients).select(
        "sale_type",
        "place",
        "vendor_ref",
        "account_name",
        "statements",
        "bank_transfer",
    )


def daily_outstanding(
    spark: SparkSession,
    source: str,
    *,
    first_day: date = LEDGER_START,
    last_day: date = REPORT_DATE
) -> DataFrame:
    """Return each department's end-of-day open statement count and outstanding balance.

    To avoid exploding statements into one row per day, each balance change is recorded as a dated delta. The
    deltas are aggregated per department before being joined to the calendar.
    """
    balance = F.col("balance")

    def build_delta(day: Column, before: Column, after: Column) -> Column:
        is_open = after > HALF_PENNY
        was_open = before > HALF_PENNY
        return F.struct(
            F.greatest(day, "statement_date", F.lit(first_day)).alias("balance_date"),
            (is_open.cast("int") - was_open.cast("int")).alias("opened"),
            (
                F.when(is_open, after).otherwise(0)
                - F.when(was_open, before).otherwise(0)
            )
            .cast(TOTAL_TYPE)
            .alias("owed"),
        )

    opening_delta = F.when(
        F.col("is_first"),
        build_delta(F.col("statement_date"), F.lit(0), F.col("total")),
    )
    payment_delta = F.when(
        F.col("paid").isNotNull(),
        build_delta(F.col("pay_date"), balance + F.col("paid"), balance),
    )
    daily_deltas = materialize(
        _compute_statement_balances(Ledger(spark, source))
        .select("sale_type", F.inline(F.array(opening_delta, payment_delta)))
        .groupBy("sale_type", "balance_date")
        .agg(F.sum("opened").alias("opened"), F.sum("owed").alias("owed"))
    )
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    calendar = (
        daily_deltas.select("sale_type").distinct().withColumn("balance_date", days)
    )
    running_window = Window.partitionBy("sale_type").orderBy("balance_date")
    return calendar.join(daily_deltas, ["sale_type", "balance_date"], "left").select(
        "sale_type",
        "balance_date",
        coalesce_zero(F.sum("opened").over(running_window), "bigint").alias(
            "open_statements"
        ),
        coalesce_zero(F.sum("owed").over(running_window)).alias("outstanding"),
    )


def days_to_settle(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the number of days until vendors are paid in full, per department and statement month.

    Durations are whole days, so exact percentiles can be computed from a small frequency table.
    """
    keys = ["sale_type", "statement_month"]
    wait_days = F.when(
        F.col("balance") <= HALF_PENNY,
        F.greatest(F.datediff("pay_date", "statement_date"), F.lit(0)),
    )
    department_month_window = Window.partitionBy(*keys)

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(
                100 * F.col("settled_so_far") >= percent * F.col("all_settled"),
                F.col("wait"),
            )
        )

    return (
        _compute_statement_balances(Ledger(spark, source))
        .groupBy(
            "statement_no",
            "sale_type",
            month_start("statement_date").alias("statement_month"),
        )
        .agg(F.min(wait_days).alias("wait"))
        .groupBy(*keys, "wait")
        .agg(F.count("*").alias("statements"), F.count("wait").alias("settled"))
        .withColumn(
            "settled_so_far",
            F.sum("settled").over(department_month_window.orderBy("wait")),
        )
        .withColumn("all_settled", F.sum("settled").over(department_month_window))
        .groupBy(*keys)
        .agg(
            F.sum("statements").alias("statements"),
            F.sum("settled").alias("settled"),
            compute_percentile(50).alias("median_days"),
            compute_percentile(90).alias("p90_days"),
            F.max("wait").alias("max_days"),
        )
    )


def _compute_statement_balances(ledger: Ledger) -> DataFrame:
    """Return each payable statement's ``paid`` amount and running ``balance`` per payment day.

    A statement without payments has a single row in which both are null.
    """
    window = (
        Window.partitionBy("statement_no")
        .orderBy("pay_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_sale_type(filter_payable_statements(ledger.statements), ledger.auctions)
        .join(aggregate_daily_payments(ledger.payments), "statement_no", "left")
        .withColumns(
            {
                "balance": F.col("total") - F.sum("paid").over(window),
                "is_first": F.row_number().over(window) == 1,
            }
        )
    )
