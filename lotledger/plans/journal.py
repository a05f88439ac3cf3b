"""Double-entry postings for the general ledger. Debits are positive and credits negative."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import month_start, parse_uk_date
from lotledger.functions.money import TOTAL_TYPE, coalesce_zero, sum_or_zero
from lotledger.functions.payments import payment_kind
from lotledger.operators.lots import GOODS_MEASURES, SEPARATED_MEASURES, join_lot_totals
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import Table


def settlement_journal(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Write the postings for all statements and payments, and return the stored journal's monthly trial balance.

    Each month's debits equal its credits. Undated postings are grouped under a null month, which sorts first in an
    account's running ``balance``.
    """
    journal = Table(spark, location or new_scratch_path(spark, "journal")).replace(
        postings(Ledger(spark, source), rules)
    )
    amount = F.col("amount")
    monthly_totals = journal.groupBy(
        "account", month_start("posting_date").alias("posting_month")
    ).agg(
        F.count("*").alias("postings"),
        sum_or_zero(F.when(amount > 0, amount)).alias("debit"),
        sum_or_zero(F.when(amount < 0, -amount)).alias("credit"),
    )
    window = Window.partitionBy("account").orderBy("posting_month")
    return monthly_totals.withColumn(
        "balance", F.sum(F.col("debit") - F.col("credit")).over(window).cast(TOTAL_TYPE)
    )


def postings(ledger: Ledger, rules: ReportRules = DEFAULT_RULES) -> DataFrame:
    """Return all non-zero postings as ``statement_no``, ``posting_date``, ``account`` and ``amount``.

    A statement debits the buyers with its goods, and credits the house's fees, their VAT and the vendor's stored
    total; any imbalance is posted to ``suspense``. A payment debits the vendors and credits the account for its
    payment kind. Null amounts are treated as zero.
    """
    statement_amounts = {
        "buyers": coalesce_zero("goods") + coalesce_zero("goods_vat"),
        "commission": -coalesce_zero("separated"),
        "charges": -coalesce_zero("vendor_charges"),
        "vat": -coalesce_zero("separated_vat") - coalesce_zero("vendor_charges_vat"),
        "vendors": -coalesce_zero("total"),
    }
    statement_amounts["suspense"] = -sum(statement_amounts.values())
    statement_postings = _build_postings(
        join_lot_totals(ledger, GOODS_MEASURES + SEPARATED_MEASURES, rules),
        parse_uk_date(),
        *((F.lit(account), amount) for account, amount in statement_amounts.items()),
    )
    payment_amount = F.col("amount")
    payment_entries = (F.lit("vendors"), payment_amount), (
        payment_kind(rules=rules),
        -payment_amount,
    )
    return statement_postings.union(
        _build_postings(ledger.payments, F.col("pay_date"), *payment_entries)
    )


def _build_postings(
    df: DataFrame, posting_date: Column, *entries: tuple[Column, Column]
) -> DataFrame:
    structs = (
        F.struct(account.alias("account"), amount.cast(TOTAL_TYPE).alias("amount"))
        for account, amount in entries
    )
    return df.select(
        "statement_no", posting_date.alias("posting_date"), F.inline(F.array(*structs))
    ).where("amount != 0")
