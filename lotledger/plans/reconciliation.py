"""Reconciliation checks between ledger tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.dates import month_start
from lotledger.functions.money import TOTAL_TYPE, coalesce_zero
from lotledger.functions.payments import entry_date, payment_kind
from lotledger.operators.joins import broadcast_if_small, join_lookup
from lotledger.operators.lots import (
    GOODS_MEASURES,
    SEPARATED_MEASURES,
    UNSEPARATED_MEASURES,
    is_sold,
    join_line_lot,
    join_line_statement,
    join_lot_totals,
    net_total,
)
from lotledger.operators.parents import join_statement
from lotledger.operators.payments import filter_bookable_payments
from lotledger.rules import HALF_PENNY, DEFAULT_RULES, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY


def total_reconciliation(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return statements whose stored total differs from the total recomputed from their lots.

    The recomputed total does not deduct commission whose VAT is not shown separately. Differences explained by
    this commission get their own status to distinguish them from unexplained ones.
    """
    difference = F.col("difference")
    is_explained = _is_within_tolerance(
        difference + coalesce_zero("unseparated") + coalesce_zero("unseparated_vat")
    )
    status = F.when(difference.isNull(), "not_comparable").when(
        is_explained, "unseparated_commission"
    )
    return (
        join_lot_totals(
            Ledger(spark, source),
            GOODS_MEASURES + SEPARATED_MEASURES + UNSEPARATED_MEASURES,
            rules,
        )
        .withColumn("net_total", net_total())
        .withColumn(
            "difference", (F.col("total") - F.col("net_total")).cast(TOTAL_TYPE)
        )
        .where(~_is_within_tolerance(difference))
        .select(
            "statement_no",
            "total",
            "net_total",
            "difference",
            status.otherwise("unexplained").alias("status"),
        )
    )


def balance_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return statements whose stored balance differs from their total minus all recorded payments.

    The balance is ``overstated`` or ``understated`` if it is off by more than half a penny, and ``not_comparable``
    if it or the total is null. All payment kinds are included.
    """
    ledger = Ledger(spark, source)
    payment_totals = ledger.payments.groupBy("statement_no").agg(
        F.sum("amount").alias("paid")
    )
    difference = F.col("difference")
    status = (
        F.when(difference > 0, "overstated")
        .when(difference < 0, "understated")
        .otherwise("not_comparable")
    )
    return (
        ledger.statements.join(payment_totals, "statement_no", "left")
        .select(
            "statement_no",
            "vendor_ref",
            "total",
            "left_to_pay",
            coalesce_zero("paid").alias("paid"),
        )
        .withColumn(
            "difference",
            (F.col("left_to_pay") - F.col("total") + F.col("paid")).cast(TOTAL_TYPE),
        )
        .where(~_is_within_tolerance(difference))
        .withColumn("status", status)
    )


def month_end_restatement(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute how late-arriving entries restated each payment kind's monthly total after month-end close.

    A payment's ``known_month`` is the later of its entry month and its payment month. ``restated_total`` is the
    running total as of the end of ``known_month``.
    """
    window = Window.partitionBy("pay_month", "pay_kind").orderBy("known_month")
    return (
        filter_bookable_payments(Ledger(spark, source).payments)
        .groupBy(
            month_start("pay_date").alias("pay_month"),
            payment_kind(rules=rules).alias("pay_kind"),
            month_start(F.greatest("pay_date", entry_date())).alias("known_month"),
        )
        .agg(F.count("*").alias("entries"), F.sum("amount").alias("amount"))
        .withColumn("restated_total", F.sum("amount").over(window).cast(TOTAL_TYPE))
    )


def hammer_mismatches(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return sold statement lines whose lot is missing or has no row with a matching hammer price.

    Identical lines are deduplicated and counted in ``copies``. Prices match if they are within half a penny, and
    ``lot_hammer`` is the lot's highest price.
    """
    ledger = Ledger(spark, source)
    lines = (
        ledger.lines.where(is_sold(rules=rules))
        .groupBy(*ledger.lines.columns)
        .agg(F.count("*").alias("copies"))
    )
    joined = join_line_lot(
        join_line_statement(lines, ledger.statements, "inner", rules),
        _compute_price_ranges(ledger.lots),
    )
    candidates = materialize(joined.where(~_matches_min_or_max_price()))
    return candidates.join(
        _match_intermediate_prices(candidates, ledger.lots),
        ledger.lines.columns,
        "left_anti",
    ).select(
        *ledger.lines.columns,
        "sale_id",
        "copies",
        F.col("highest").alias("lot_hammer"),
        F.when(F.col("matched"), "differs").otherwise("no_lot").alias("status"),
    )


def _match_intermediate_prices(candidates: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the candidate lines that match a price between their lot's minimum and maximum.

    Prices are bucketed by penny to avoid comparing a line with every lot row. A line's tolerance range spans two
    adjacent buckets, and if any price in a bucket matches, so does that bucket's minimum or maximum.
    """
    hammer = F.col("hammer")
    in_range = candidates.where(hammer.between(F.col("lowest"), F.col("highest"))).drop(
        "lowest", "highest"
    )
    candidate_lots = lots.join(
        broadcast_if_small(in_range.select(*LOT_KEY).distinct()),
        list(LOT_KEY),
        "left_semi",
    )
    bucket_ranges = _compute_price_ranges(
        candidate_lots, F.floor(F.col("hammer_ex_vat") * 100).alias("penny")
    )
    buckets = F.array(
        F.floor((hammer - HALF_PENNY) * 100), F.floor((hammer + HALF_PENNY) * 100)
    )
    bucketed_lines = in_range.withColumn("penny", F.explode(buckets))
    return join_lookup(
        bucketed_lines, bucket_ranges, [*LOT_KEY, "penny"], "inner"
    ).where(_matches_min_or_max_price())


def _compute_price_ranges(lots: DataFrame, *keys: Column) -> DataFrame:
    grouped = lots.groupBy(*LOT_KEY, *keys)
    return grouped.agg(
        F.min("hammer_ex_vat").alias("lowest"), F.max("hammer_ex_vat").alias("highest")
    )


def _matches_min_or_max_price() -> Column:
    return _is_within_tolerance(
        F.col("hammer") - F.col("lowest")
    ) | _is_within_tolerance(F.col("hammer") - F.col("highest"))


def _is_within_tolerance(difference: Column) -> Column:
    """Return whether the absolute difference is non-null and at most half a penny."""
    return F.coalesce(F.abs(difference) <= HALF_PENNY, F.lit(False))


def lot_settlement_exceptions(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return sold lots that appear on no statement or were settled more than once.

    The first pass only counts lines. Statement numbers are then collected only for lots with multiple lines.
    """
    ledger = Ledger(spark, source)
    key_cols = list(LOT_KEY)
    sold_lines = ledger.lines.where(is_sold(rules=rules))
    lines = join_statement(sold_lines, ledger.statements, "inner").select(
        *key_cols, "statement_no"
    )
    lots = ledger.lots.where(is_sold("hammer_ex_vat", rules)).select(
        *key_cols, "hammer_ex_vat"
    )
    exceptions = materialize(
        lots.unionByName(lines, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            F.max("hammer_ex_vat").alias("hammer_ex_vat"),
            F.count("statement_no").alias("line_count"),
        )
        .where(F.col("hammer_ex_vat").isNotNull() & (F.col("line_count") != 1))
    )
    duplicate_keys = broadcast_if_small(
        exceptions.where(F.col("line_count") > 1).select(*key_cols)
    )
    statements = (
        join_lookup(lines, duplicate_keys, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(F.sort_array(F.collect_set("statement_no")).alias("statement_nos"))
    )
    return exceptions.join(statements, key_cols, "left").withColumns(
        {
            "statement_nos": F.coalesce("statement_nos", F.array()),
            "status": F.when(F.col("line_count") == 0, "unsettled").otherwise(
                "settled_repeatedly"
            ),
        }
    )
