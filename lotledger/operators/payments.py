"""Aggregation of the payments made on statements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.payments import is_transfer, payment_kind
from lotledger.operators.filters import has_bank_transfer
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.sources.schemas import PAYMENT_DAY_KEY

# Maps each payment kind to its total column. Payments with no type are excluded from all of these totals.
KIND_TOTALS = {
    "cheque": "cheque_total",
    "contra": "contra_total",
    "transfer": "bank_transfer",
}


def aggregate_totals_by_kind(
    payments: DataFrame,
    keys: tuple[str, ...] = PAYMENT_DAY_KEY,
    *aggs: Column,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the cheque, contra and transfer totals per key, followed by any additional aggregates in ``aggs``.

    Payments of other kinds contribute zero, so a total is null only if every payment in the group is of that
    kind and has a null amount.
    """
    totals = [
        F.sum(F.when(F.col("pay_kind") == kind, F.col("amount")).otherwise(0)).alias(
            column
        )
        for kind, column in KIND_TOTALS.items()
    ]
    return (
        payments.withColumn("pay_kind", payment_kind(rules=rules))
        .groupBy(*keys)
        .agg(*totals, *aggs)
    )


def daily_transfers(
    payments: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the ``bank_transfer`` total per statement and payment day, keeping only non-zero totals."""
    transfers = payments.where(is_transfer(rules=rules))
    return (
        transfers.groupBy(*PAYMENT_DAY_KEY)
        .agg(F.sum("amount").alias("bank_transfer"))
        .where(has_bank_transfer())
    )


def join_transfer_total(
    statements: DataFrame, payments: DataFrame, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``bank_transfer``, each statement's all-time transfer total; it is null if there are no transfers."""
    transfers = payments.where(is_transfer(rules=rules))
    totals = transfers.groupBy("statement_no").agg(
        F.sum("amount").alias("bank_transfer")
    )
    return statements.join(totals, "statement_no", "left")


def filter_bookable_payments(payments: DataFrame) -> DataFrame:
    """Return the payments that can be booked: those with a non-null date and amount."""
    return payments.where(F.col("pay_date").isNotNull() & F.col("amount").isNotNull())


def aggregate_daily_payments(payments: DataFrame) -> DataFrame:
    """Compute the total ``paid`` across all payment kinds, with at most one row per statement and calendar day."""
    return (
        filter_bookable_payments(payments)
        .groupBy(*PAYMENT_DAY_KEY)
        .agg(F.sum("amount").alias("paid"))
    )
