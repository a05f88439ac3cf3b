"""Estimate the expected commission on a lot. The ledger stores no tariff, so one is fitted to historical lots."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.text import sale_type
from lotledger.operators.joins import broadcast_if_small, join_lookup
from lotledger.operators.lots import is_sold
from lotledger.operators.parents import join_statement
from lotledger.rules import DEFAULT_RULES, TRAINING_END, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY

# The fraction of charged lots that must have exactly the same low fee for it to count as a minimum fee.
MINIMUM_FEE_SHARE = 0.001
# Rates and factors are rounded to this many significant digits, giving 9,000 histogram bins per order of magnitude.
RATIO_DIGITS = 4

_AMOUNT_COLUMNS = ("hammer_ex_vat", "commission_ex_vat")


def commission_model(
    spark: SparkSession,
    source: str,
    *,
    training_end: date = TRAINING_END,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the expected and actual commission for every lot sold in auctions on or after ``training_end``.

    The tariff is a rate per department times a factor per vendor, with a minimum fee. It is fitted to earlier
    auctions by alternating medians, which makes it robust to the outliers it is meant to detect.
    """
    lots = materialize(_get_charged_lots(Ledger(spark, source), training_end, rules))
    tariff = Tariff.learn(lots.where("is_training"))
    return tariff.apply(lots.where(~F.col("is_training"))).select(
        *LOT_KEY, *_AMOUNT_COLUMNS, "expected_commission"
    )


@dataclass(frozen=True)
class Tariff:
    """A fitted tariff: a ``usual_rate`` per department, a ``factor`` per vendor, a house-wide rate and a minimum fee."""

    departments: DataFrame
    vendors: DataFrame
    house_rate: float
    minimum_fee: float

    @classmethod
    def learn(cls, lots: DataFrame) -> "Tariff":
        minimum_fee = _estimate_minimum_fee(lots)
        hammer_price, fee = (F.col(column).cast("double") for column in _AMOUNT_COLUMNS)
        rate_based_lots = lots.where(fee > minimum_fee) if minimum_fee else lots
        rates = materialize(
            rate_based_lots.groupBy(
                "department", "vendor_ref", _bin_ratio(fee / hammer_price).alias("rate")
            ).count()
        )

        initial_rates = _weighted_median(
            rates, ["department"], F.col("rate"), "usual_rate"
        )
        with_initial_rates = join_lookup(
            rates.where(F.col("vendor_ref").isNotNull()), initial_rates, ["department"]
        )
        vendor_factors = materialize(
            _weighted_median(
                with_initial_rates,
                ["vendor_ref"],
                F.try_divide("rate", "usual_rate"),
                "factor",
            )
        )
        undiscounted_rate = F.try_divide("rate", F.coalesce("factor", F.lit(1.0)))
        department_rates = _weighted_median(
            join_lookup(rates, vendor_factors, ["vendor_ref"]),
            ["department"],
            undiscounted_rate,
            "usual_rate",
        )
        [house_rate] = _weighted_median(rates, [], F.col("rate"), "usual_rate").first()
        return cls(
            broadcast_if_small(materialize(department_rates)),
            vendor_factors,
            house_rate or 0.0,
            minimum_fee,
        )

    def apply(self, lots: DataFrame) -> DataFrame:
        """Add ``expected_commission``. Unseen departments default to the house rate; unseen vendors get no discount."""
        rate = F.coalesce("usual_rate", F.lit(self.house_rate)) * F.coalesce(
            "factor", F.lit(1.0)
        )
        expected = F.greatest(
            F.col("hammer_ex_vat") * rate, F.lit(self.minimum_fee or None)
        )
        with_rates = join_lookup(
            join_lookup(lots, self.vendors, ["vendor_ref"]),
            self.departments,
            ["department"],
        )
        return with_rates.withColumn("expected_commission", expected)


def _get_charged_lots(
    ledger: Ledger, training_end: date, rules: ReportRules
) -> DataFrame:
    """Return the distinct sold lots that have a commission and an auction date, with their department and vendor."""
    auctions = ledger.auctions.where(F.col("sale_date").isNotNull()).select(
        "sale_id",
        F.upper(sale_type()).alias("department"),
        (F.col("sale_date") < training_end).alias("is_training"),
    )
    statement_lines = join_statement(ledger.lines, ledger.statements, "inner")
    lot_vendors = statement_lines.groupBy(*LOT_KEY).agg(
        F.min("vendor_ref").alias("vendor_ref")
    )
    charged_lots = ledger.lots.where(
        is_sold("hammer_ex_vat", rules) & F.col("commission_ex_vat").isNotNull()
    )
    return join_lookup(
        charged_lots.select(*LOT_KEY, *_AMOUNT_COLUMNS).distinct(), lot_vendors, LOT_KEY
    ).join(auctions, "sale_id")


def _estimate_minimum_fee(training: DataFrame) -> float:
    """Return the lowest frequent fee, or zero if there is none or more lots are charged below it than at it."""
    fee = F.col("fee")
    fee_counts = (
        training.groupBy(F.col("commission_ex_vat").cast("double").alias("fee"))
        .count()
        .where(fee > 0)
    )
    fee_counts = materialize(fee_counts)
    count_threshold = MINIMUM_FEE_SHARE * (
        fee_counts.agg(F.sum("count")).first()[0] or 0
    )
    candidate = (
        fee_counts.where(F.col("count") > max(count_threshold, 1)).orderBy(fee).first()
    )
    if (
        candidate is None
        or (fee_counts.where(fee < candidate.fee).agg(F.sum("count")).first()[0] or 0)
        > candidate["count"]
    ):
        return 0.0
    return candidate.fee


def _bin_ratio(ratio: Column) -> Column:
    """Round a ratio of either sign to ``RATIO_DIGITS`` significant digits, so bin width scales with its magnitude."""
    width = F.pow(10, F.floor(F.log10(F.abs(ratio))) - (RATIO_DIGITS - 1))
    return F.when(ratio == 0, 0.0).otherwise(F.rint(ratio / width) * width)


def _weighted_median(
    df: DataFrame, keys: list[str], ratio: Column, output_col: str
) -> DataFrame:
    """Return the ``count``-weighted median ratio per key. The window runs over a histogram, so large groups stay cheap."""
    histogram = (
        df.where(ratio.isNotNull())
        .groupBy(*keys, _bin_ratio(ratio).alias("bin"))
        .agg(F.sum("count").alias("n"))
    )
    window = Window.partitionBy(*keys)
    is_at_or_above_median = 2 * F.sum("n").over(window.orderBy("bin")) >= F.sum(
        "n"
    ).over(window)
    upper_half = histogram.withColumn(
        "upper", F.when(is_at_or_above_median, F.col("bin"))
    )
    return upper_half.groupBy(*keys).agg(F.min("upper").alias(output_col))
