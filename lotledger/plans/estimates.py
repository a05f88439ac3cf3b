"""Approximate aggregates from mergeable sketches, for use where a small, known error is acceptable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import month_start
from lotledger.functions.money import sum_or_zero
from lotledger.functions.payments import is_transfer
from lotledger.operators.joins import Measured
from lotledger.operators.lots import is_sold
from lotledger.operators.parents import join_department, join_statement
from lotledger.operators.summaries import aggregate_by_levels
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import Table

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
VENDOR_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def distinct_vendors_estimate(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the distinct count of vendors paid by transfer: by department, by month, by both and overall.

    One sketch per department and month is written to ``location``. Every level is rolled up from those alone.
    """
    sketches = (
        _get_outgoing_transfers(Ledger(spark, source), rules)
        .where(F.col("pay_date").isNotNull() & F.col("vendor_ref").isNotNull())
        .groupBy("sale_type", month_start("pay_date").alias("pay_month"))
        .agg(
            F.count("*").alias("transfers"),
            F.hll_sketch_agg("vendor_ref", VENDOR_SKETCH_BITS).alias("vendors"),
        )
    )
    return combine_vendor_sketches(
        Table(spark, location or new_scratch_path(spark, "vendor-sketches")).replace(
            sketches
        )
    )


def combine_vendor_sketches(sketches: DataFrame) -> DataFrame:
    """Merge any subset of the stored sketches into transfer counts and vendor estimates at every grouping level."""
    return aggregate_by_levels(
        sketches,
        {
            "type_month": ["sale_type", "pay_month"],
            "type": ["sale_type"],
            "month": ["pay_month"],
        },
        sum_or_zero("transfers", "bigint").alias("transfers"),
        F.hll_sketch_estimate(F.hll_union_agg("vendors")).alias("vendor_estimate"),
    )


def transfer_quantiles_estimate(
    spark: SparkSession,
    source: str,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate transfer amount percentiles per department, for setting approval limits.

    The sketch operates on doubles, so each approximate quantile is mapped back to the nearest stored amount,
    which is returned as the estimate.
    """
    transfers = materialize(
        _get_outgoing_transfers(Ledger(spark, source), rules).select(
            "sale_type", "amount"
        )
    )
    amount = F.col("amount").cast("double")
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = transfers.groupBy("sale_type").agg(
        F.percentile_approx(amount, fractions, QUANTILE_ACCURACY).alias("at")
    )
    nearest = (
        F.min_by("amount", F.struct(F.abs(amount - F.col("at")[i]), "amount"))
        for i in range(len(fractions))
    )
    percentiles_col = F.lit(list(percentiles)).alias("percent_point")
    return (
        transfers.join(Measured.of(quantiles).for_join, "sale_type")
        .groupBy("sale_type")
        .agg(
            F.count("*").alias("transfers"), F.array(*nearest).alias("amount_estimate")
        )
        .select(
            "sale_type",
            "transfers",
            F.inline(F.arrays_zip(percentiles_col, "amount_estimate")),
        )
        .select("sale_type", "percent_point", "transfers", "amount_estimate")
    )


def frequent_vendors_estimate(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.01,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the trade vendors that account for at least ``min_share`` of all sold lots.

    Lines are already pre-aggregated to one count per statement for the vendor lookup. Summing those counts is
    cheaper than building a sketch, so the result is exact.
    """
    ledger = Ledger(spark, source)
    sold_counts = (
        ledger.lines.where(is_sold(rules=rules)).groupBy("statement_no").count()
    )
    vendor_counts = materialize(
        join_statement(sold_counts, ledger.statements, "inner")
        .where(F.col("vendor_ref").isNotNull())
        .groupBy("vendor_ref")
        .agg(F.sum("count").alias("line_estimate"))
    )
    counts_with_total = vendor_counts.withColumn(
        "all_lines", vendor_counts.agg(F.sum("line_estimate")).scalar()
    )
    return counts_with_total.where(
        F.col("line_estimate") >= min_share * F.col("all_lines")
    )


def _get_outgoing_transfers(ledger: Ledger, rules: ReportRules) -> DataFrame:
    transfers = ledger.payments.where(is_transfer(rules=rules) & (F.col("amount") > 0))
    return join_department(transfers, ledger.statements, ledger.auctions)
