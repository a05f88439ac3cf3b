"""Forecast the daily cash needed for bank transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import coalesce_zero
from lotledger.functions.payments import entry_date, is_transfer
from lotledger.operators.payments import filter_bookable_payments
from lotledger.rules import DEFAULT_RULES, PREVIOUS_REPORT_DATE, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger


def transfer_forecast(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = PREVIOUS_REPORT_DATE,
    horizon_days: int = 28,
    level_weeks: int = 13,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual totals for each day after ``as_of``, forecasting from the transfers entered by then.

    The forecast is the median weekly total of the last ``level_weeks`` weeks, allocated by each weekday's share of
    the historical transfer count. Using medians and counts makes it robust to a few mistyped amounts.
    """
    pay_date = F.col("pay_date")
    amount = F.col("amount")
    is_known = entry_date() <= as_of
    daily_totals = materialize(
        filter_bookable_payments(Ledger(spark, source).payments)
        .where(is_transfer(rules=rules))
        .groupBy(pay_date)
        .agg(
            F.sum(amount).alias("actual"),
            F.sum(F.when(is_known, amount)).alias("known_amount"),
            F.count_if(is_known).alias("known_transfers"),
        )
    )
    history = daily_totals.where((pay_date <= as_of) & (F.col("known_transfers") > 0))
    weekly_totals = history.groupBy(
        F.floor(F.datediff(F.lit(as_of), pay_date) / 7).alias("weeks_ago")
    ).sum("known_amount")
    weekly_level = (
        weekly_totals.where(F.col("weeks_ago") < level_weeks)
        .agg(F.median("sum(known_amount)"))
        .scalar()
    )
    weekday_share = F.col("transfers") / history.agg(F.sum("known_transfers")).scalar()
    weekday_counts = history.groupBy(F.weekday(pay_date).alias("weekday")).agg(
        F.sum("known_transfers").alias("transfers")
    )
    return (
        spark.range(1, horizon_days + 1, numPartitions=1)
        .select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("pay_date"))
        .withColumn("weekday", F.weekday(pay_date))
        .join(daily_totals, "pay_date", "left")
        .join(weekday_counts, "weekday", "left")
        .select(
            pay_date,
            coalesce_zero("actual").alias("actual"),
            coalesce_zero(weekly_level * weekday_share, "double").alias("forecast"),
        )
    )
