"""Predict which statements will not be paid on time, so staff can follow up as soon as they are issued."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import is_on_hold, trim_or_empty
from lotledger.operators.filters import filter_payable_statements
from lotledger.operators.joins import join_lookup
from lotledger.operators.parents import join_sale_type
from lotledger.rules import (
    DEFAULT_RULES,
    PREVIOUS_REPORT_DATE,
    TRAINING_END,
    ReportRules,
)
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger

FEATURES = ["department", "on_hold", "is_company", "size_band"]
# Prior precision (inverse variance) of the vendor effects on the log odds. Higher values shrink them closer to zero.
VENDOR_PRIOR = 2.0


def late_payment_model(
    spark: SparkSession,
    source: str,
    *,
    training_end: date = TRAINING_END,
    as_of: date = PREVIOUS_REPORT_DATE,
    grace_days: int = 14,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ``late_probability`` and the actual ``late`` label for statements dated ``training_end`` to ``as_of``.

    A logistic regression on earlier statements estimates the effects of department, hold status, vendor type and
    amount. A per-vendor effect then adjusts the log odds, with less shrinkage for vendors with a longer history.
    """
    statements = materialize(
        _label_statements(Ledger(spark, source), as_of, grace_days, rules)
    )
    is_training = F.col("statement_date") < training_end
    scored = _fit(statements.where(is_training)).transform(statements)
    scored = scored.withColumn("log_odds", vector_to_array(F.col("rawPrediction"))[1])

    base_probability = _sigmoid(F.col("log_odds"))
    residual_sum = F.sum(F.col("late").cast("int") - base_probability)
    fisher_information = F.sum(base_probability * (1 - base_probability))
    vendor_effects = (
        scored.where(is_training & F.col("vendor_ref").isNotNull())
        .groupBy("vendor_ref")
        .agg((residual_sum / (fisher_information + VENDOR_PRIOR)).alias("shift"))
    )
    late_probability = _sigmoid(F.col("log_odds") + F.coalesce("shift", F.lit(0.0)))
    return join_lookup(
        scored.where(~is_training), vendor_effects, ["vendor_ref"]
    ).select(
        "statement_no",
        "statement_date",
        "late",
        F.round(late_probability, 6).alias("late_probability"),
    )


def _label_statements(
    ledger: Ledger, as_of: date, grace_days: int, rules: ReportRules
) -> DataFrame:
    first_payment_dates = (
        ledger.payments.where(F.col("amount") > 0)
        .groupBy("statement_no")
        .agg(F.min("pay_date").alias("paid"))
    )
    vendors = ledger.clients.select(
        F.col("client_ref").alias("vendor_ref"),
        (trim_or_empty("company_name") != "").alias("is_company"),
    )
    statements = filter_payable_statements(ledger.statements).where(
        F.col("statement_date") <= as_of
    )
    statements = statements.withColumn("on_hold", is_on_hold(rules=rules))
    return (
        join_sale_type(statements, ledger.auctions)
        .join(vendors, "vendor_ref", "left")
        .join(first_payment_dates, "statement_no", "left")
        .withColumns(
            {
                "late": F.coalesce(
                    F.datediff("paid", "statement_date") > grace_days, F.lit(True)
                ),
                "department": F.upper("sale_type"),
                "size_band": F.floor(3 * F.log10("total")).cast("string"),
            }
        )
        .select("statement_no", "statement_date", "vendor_ref", "late", *FEATURES)
    )


def _fit(training: DataFrame) -> PipelineModel:
    """Fit on counts per feature combination, so the cost of an iteration is independent of ledger size.

    One synthetic example with null features is added per class, which keeps the fit well defined on a short history.
    """
    pseudo_examples = training.sparkSession.range(2, numPartitions=1).select(
        (F.col("id") == 1).alias("late")
    )
    examples = training.unionByName(pseudo_examples, allowMissingColumns=True)
    counts = examples.groupBy(
        *FEATURES, F.col("late").cast("double").alias("label")
    ).count()
    counts = materialize(counts.orderBy(*FEATURES, "label"))
    reg_param = 1 / counts.agg(F.sum("count")).first()[0]
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=1 << 13
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=reg_param,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(counts)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
