"""Multi-level aggregations and exact medians."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordering import OrderedGroups


def aggregate_by_levels(
    df: DataFrame, levels: Mapping[str, Sequence[str]], *aggregates: Column
) -> DataFrame:
    """Aggregate by the grouping keys of each named ``total_level``, plus a grand total at level ``all``.

    Keys that a level does not use are null. Unlike a rollup, this returns the ``all`` row even for empty input:
    that level is seeded with an extra row of nulls, which the aggregates must ignore.
    """
    keys = list(dict.fromkeys(key for cols in levels.values() for key in cols))
    seed_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("total_level")
    )

    def nullify_unused_key(key: str) -> Column:
        return F.when(
            F.col("total_level").isin(
                [name for name, cols in levels.items() if key in cols]
            ),
            F.col(key),
        )

    return (
        df.withColumn("total_level", F.explode(F.lit([*levels, "all"])))
        .unionByName(seed_df, allowMissingColumns=True)
        .groupBy("total_level", *(nullify_unused_key(key).alias(key) for key in keys))
        .agg(*aggregates)
    )


def compute_lower_median(
    df: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Return the non-null count (``values``) and exact lower median per key, for groups of any size."""
    value_counts = (
        df.where(value.isNotNull()).groupBy(*keys, value.alias("value")).count()
    )
    cumulative_counts = (
        OrderedGroups.of(value_counts, keys, ["value"])
        .before(below=(F.sum, F.col("count")))
        .after(above=(F.sum, F.col("count")))
        .rows.fillna(0, ["below", "above"])
    )
    is_at_least_median = F.col("below") + F.col("count") >= F.col("above")
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("values"),
        F.min(F.when(is_at_least_median, F.col("value"))).alias(output_col),
    )
