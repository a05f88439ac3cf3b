"""Vendor segmentation by sales frequency, statement value and payment method."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.payments import is_transfer
from lotledger.operators.filters import has_positive_total
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize, map_concurrently
from lotledger.sources.ledger import Ledger

FEATURES = ("log_statements", "log_mean_total", "transfer_share", "open_share")


def vendor_segments(
    spark: SparkSession,
    source: str,
    *,
    segments: int = 5,
    starts: int = 3,
    rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return each vendor's four features and segment, using k-means on the standardized features.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the lowest-cost model is used.
    """
    vendors = materialize(build_vendor_features(Ledger(spark, source), rules))
    stats = vendors.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    scaled = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats, strict=True)
        if stddev
    ]
    if not scaled:
        return vendors.withColumn("segment", F.lit(0))
    vectors = vendors.withColumn("features", array_to_vector(F.array(*scaled)))
    models = map_concurrently(
        spark,
        lambda seed: KMeans(
            k=segments, seed=seed, tol=0.01, predictionCol="segment"
        ).fit(vectors),
        range(starts),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def build_vendor_features(
    ledger: Ledger, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Compute per-vendor features from statements with a positive total."""
    payment_counts = ledger.payments.groupBy("statement_no").agg(
        F.count("*").alias("payments"),
        F.count_if(is_transfer(rules=rules)).alias("transfers"),
    )
    statement_count = F.count("*")
    return (
        ledger.statements.where(has_positive_total() & F.col("vendor_ref").isNotNull())
        .join(payment_counts, "statement_no", "left")
        .groupBy("vendor_ref")
        .agg(
            F.log(statement_count).alias("log_statements"),
            F.log1p(F.sum("total").cast("double") / statement_count).alias(
                "log_mean_total"
            ),
            F.coalesce(F.sum("transfers") / F.sum("payments"), F.lit(0.0)).alias(
                "transfer_share"
            ),
            (F.count_if(F.col("left_to_pay") > 0) / statement_count).alias(
                "open_share"
            ),
        )
    )
