"""Rank all transfers by anomaly score for fraud review.

The score is a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature of a transfer is binned
and contributes the log ratio of the count in that feature's most frequent bin to the count in the transfer's bin.
The model is a few hundred counts, fitted in one pass, and every score can be broken down by feature.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.payments import entry_date, is_transfer
from lotledger.functions.text import normalize_name
from lotledger.operators.filters import with_statement_date
from lotledger.operators.joins import join_lookup
from lotledger.operators.ordering import with_global_row_number
from lotledger.operators.parents import join_sale_type
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger

# Bins are integers in [-MAX_BIN, MAX_BIN], which bounds the model size.
MAX_BIN = 63
# Pseudo-count of transfers used to shrink a vendor's mean log amount towards the department mean.
VENDOR_PRIOR = 3

_OUTPUT_COLUMNS = (
    "statement_no",
    "vendor_ref",
    "pay_date",
    "pay_type",
    "amount",
    "entered_at",
)


def payment_anomaly_scores(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each distinct transfer with ``copies``, ``anomaly_score``, ``main_reason`` and a 1-based ``review_rank``."""
    features = _build_feature_bins()
    bins = F.array(
        *(bin_expr.cast("int") + MAX_BIN for bin_expr in features.values())
    ).alias("bands")
    transfers = materialize(
        _enrich_transfers(Ledger(spark, source), rules).select(
            *_OUTPUT_COLUMNS, "copies", bins
        )
    )

    contributions = {
        name: F.coalesce(
            F.from_json(F.lit(json.dumps(bin_scores)), "array<double>")[
                F.col("bands")[feature_idx]
            ],
            F.lit(0.0),
        )
        for feature_idx, (name, bin_scores) in enumerate(
            zip(features, _fit_rarity_scores(transfers, len(features)), strict=True)
        )
    }
    top_contribution = F.greatest(
        *(
            F.struct(score.alias("part"), F.lit(name).alias("name"))
            for name, score in contributions.items()
        )
    )
    scored = transfers.withColumns(
        {
            "anomaly_score": F.round(sum(contributions.values()), 6),
            "main_reason": top_contribution["name"],
        }
    )
    return with_global_row_number(
        scored.drop("bands"), [F.desc("anomaly_score"), *_OUTPUT_COLUMNS], "review_rank"
    )


def _enrich_transfers(ledger: Ledger, rules: ReportRules) -> DataFrame:
    """Deduplicate transfers and add statement details, the payee's account count and the vendor's typical log amount."""
    accounts = ledger.clients.select(
        F.col("client_ref").alias("vendor_ref"),
        normalize_name("payee_name").alias("payee"),
    )
    payee_account_counts = join_lookup(
        accounts,
        accounts.groupBy("payee").agg(F.count("payee").alias("payee_accounts")),
        ["payee"],
    )
    statements = (
        join_sale_type(with_statement_date(ledger.statements), ledger.auctions)
        .join(payee_account_counts, "vendor_ref", "left")
        .select(
            "statement_no",
            "vendor_ref",
            "statement_date",
            "total",
            "payee_accounts",
            "sale_type",
        )
    )
    raw_transfers = ledger.payments.where(is_transfer(rules=rules))
    deduplicated = raw_transfers.groupBy(*raw_transfers.columns).agg(
        F.count("*").alias("copies")
    )
    log_amount = F.log1p(F.abs("amount")).cast("decimal(8,5)")
    transfers = materialize(
        deduplicated.join(statements, "statement_no", "left").withColumn(
            "size", log_amount
        )
    )

    department_means = transfers.groupBy("sale_type").agg(
        F.avg("size").cast("double").alias("department_size")
    )
    vendor_stats = (
        transfers.where(F.col("vendor_ref").isNotNull())
        .groupBy("vendor_ref")
        .agg(F.sum("size").alias("sizes"), F.count("size").alias("sized"))
    )
    # Use a leave-one-out vendor mean; otherwise a single large transfer would inflate its own baseline and look normal.
    other_count = F.coalesce(F.col("sized") - 1, F.lit(0))
    other_sum = F.coalesce(F.col("sizes") - F.col("size"), F.lit(0))
    smoothed_mean = (other_sum + VENDOR_PRIOR * F.col("department_size")) / (
        other_count + VENDOR_PRIOR
    )
    with_history = join_lookup(
        join_lookup(transfers, vendor_stats, ["vendor_ref"]),
        department_means,
        ["sale_type"],
    )
    return with_history.withColumn("usual_size", smoothed_mean)


def _build_feature_bins() -> dict[str, Column]:
    """Return the bin expression for each feature, keyed by the name reported in ``main_reason``.

    A feature that cannot be computed scores zero, so missing data is penalized once rather than in every feature.
    """
    required_columns = ("amount", "pay_date", "statement_date", "payee_accounts")
    return {
        "amount_for_vendor": F.round(F.col("size") - F.col("usual_size")),
        "amount_for_statement": _signed_log_bin(
            F.try_divide(F.col("amount").cast("double"), "total") * 2
        ),
        "wait_after_statement": _signed_log_bin(
            F.datediff("pay_date", "statement_date") / 2
        ),
        "entry_delay": _signed_log_bin(F.datediff(entry_date(), "pay_date") / 2),
        "hour_of_entry": F.hour("entered_at"),
        "day_of_entry": F.weekday("entered_at") >= 5,
        "payment_type": F.xxhash64(F.lower(F.trim("pay_type"))) % MAX_BIN,
        "shared_payee": _signed_log_bin(F.col("payee_accounts")),
        "repeated_row": _signed_log_bin(F.col("copies") - 1),
        "missing_details": F.greatest(*map(F.isnull, required_columns)),
    }


def _signed_log_bin(value: Column) -> Column:
    """Bin a value on a signed log2 scale, so bin width doubles with each step away from zero."""
    return F.signum(value) * F.least(
        F.floor(F.log2(1 + F.abs(value))), F.lit(MAX_BIN - 1)
    )


def _fit_rarity_scores(transfers: DataFrame, num_features: int) -> list[list[float]]:
    """Return the score of every bin for each feature. The result has a fixed size, so it is safe to collect."""
    counts = (
        transfers.select(F.posexplode("bands").alias("trait", "band"))
        .dropna()
        .groupBy("trait", "band")
        .count()
    )
    score = F.log(F.max("count").over(Window.partitionBy("trait")) / F.col("count"))
    rarity_scores = [[0.0] * (2 * MAX_BIN + 1) for _ in range(num_features)]
    for feature_idx, bin_idx, value in counts.select("trait", "band", score).collect():
        rarity_scores[feature_idx][bin_idx] = value
    return rarity_scores
