"""Quality filtering: reject documents whose text statistics are outliers for their language and source.

Two threshold rules are applied first. Each document that passes is mapped to a feature vector of five log-scaled
ratios, and is rejected if its Mahalanobis distance from a robust estimate for its group is too large. Only built-in
Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.frames import apply_preserving_columns
from lotledger.llm.robust_covariance import RobustCovariance, chi_squared_quantile
from lotledger.llm.text_statistics import text_statistics
from lotledger.operators.joins import broadcast_if_small, join_lookup
from lotledger.session import materialize

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# (numerator, denominator) column pairs. Each feature is log(1 + numerator / denominator).
RATIOS = (
    ("word_chars", "n_words"),
    ("n_symbols", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    ("n_capitals", "word_chars"),
)

_INPUT_COLUMNS = ("doc_id", "text", *GROUP_COLUMNS)


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and per-group outlier detection settings.

    ``confidence`` is the fraction of points that a normally distributed group would retain. Most clean texts have no
    symbols or duplicate lines, so ``min_spreads`` sets a minimum standard deviation for each of the ``RATIOS``;
    otherwise a single symbol would give an infinite distance. Groups with fewer than ``min_group_points`` points fall
    back to the corpus-wide estimate.

    The minimums for the two repetition features allow for legitimate repetition, such as a refrain. However low a
    group's variance is, duplicate lines alone cause rejection only above about 58%, and repeated words alone only
    through ``max_repeat_percent``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    confidence: float = 0.9999
    support: float = 0.6
    min_spreads: tuple[float, ...] = (0.08, 0.03, 0.09, 0.1, 0.05)
    min_group_points: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    Null or empty texts have no words, fail the threshold rules and get a null distance. Long texts are neither
    truncated nor penalized for their length. A null language or source is treated as a regular grouping value.
    Feature vectors are deduplicated before fitting, so heavy duplication cannot bias an estimate, and documents in a
    group with equal ratios get the same result. Each row is evaluated on its own text, even if its id is duplicated
    or null. Other columns are ignored, and empty input produces empty output.
    """
    return _evaluate_rules(docs, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    join_keys = ["doc_id", "row_hash"]
    rejected_df = broadcast_if_small(
        materialize(
            _evaluate_rules(docs, rules).where(~F.col("kept")).select(*join_keys)
        )
    )
    return apply_preserving_columns(
        docs,
        _INPUT_COLUMNS,
        lambda df: join_lookup(_with_row_hash(df), rejected_df, join_keys, "left_anti"),
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    stats_df = materialize(
        text_statistics(
            _with_row_hash(docs.select(*_INPUT_COLUMNS)),
            "doc_id",
            "row_hash",
            *GROUP_COLUMNS
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    features = F.array(
        *(
            F.log1p(F.col(numerator) / F.greatest(denominator, F.lit(1)))
            for numerator, denominator in RATIOS
        )
    )
    features_df = stats_df.withColumns(
        {
            "base_failed": (F.col("n_words") < rules.min_words) | too_repetitive,
            "point": features,
        }
    )

    estimator = RobustCovariance(rules.min_spreads, rules.support)
    points = materialize(
        features_df.where(~F.col("base_failed"))
        .select(*GROUP_COLUMNS, "point")
        .distinct()
    )
    estimates = estimator.fit(
        _expand_to_group_and_corpus(points), ["whole_corpus", *GROUP_COLUMNS]
    )
    group_estimates = estimates.where(
        ~F.col("whole_corpus") & (F.col("n_points") >= rules.min_group_points)
    )
    corpus_estimate = estimates.where("whole_corpus")
    center, precision = (
        F.coalesce(name, corpus_estimate.select(name).scalar())
        for name in ("center", "precision")
    )

    squared_distance = estimator.squared_distance(
        F.col("point"), F.col("center"), F.col("precision")
    )
    max_distance = chi_squared_quantile(rules.confidence, len(RATIOS)) ** 0.5
    return (
        join_lookup(features_df, group_estimates, GROUP_COLUMNS)
        .withColumns({"center": center, "precision": precision})
        .withColumn(
            "distance", F.when(~F.col("base_failed"), F.sqrt(F.abs(squared_distance)))
        )
        .withColumn("kept", F.coalesce(F.col("distance") <= max_distance, F.lit(False)))
    )


def _expand_to_group_and_corpus(points: DataFrame) -> DataFrame:
    exploded_df = points.withColumn("whole_corpus", F.explode(F.lit([False, True])))
    return exploded_df.withColumns(
        {key: F.when(~F.col("whole_corpus"), F.col(key)) for key in GROUP_COLUMNS}
    )


def _with_row_hash(docs: DataFrame) -> DataFrame:
    """Add a ``row_hash`` column to distinguish rows with the same id."""
    return docs.withColumn(
        "row_hash",
        F.xxhash64(*(_null_safe_hash_input(name) for name in ("text", *GROUP_COLUMNS))),
    )


def _null_safe_hash_input(name: str) -> Column:
    """Pair the column with a null flag, because Spark's hash functions skip nulls."""
    return F.struct(F.isnull(name), name)
