"""DataFrame helpers shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.session import new_scratch_path

_SAMPLE_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by a hash of ``keys``.

    Rows are pre-filtered so that the task applying the final limit receives only slightly more than ``limit`` rows.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, (1.2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash)
        .limit(limit)
    )


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping other values, null ids and ids with conflicting labels."""
    valid_df = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .where(F.col("label").isin(0, 1))
    )
    return consistent_df.withColumn("label", F.col("label").cast("int"))


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a ``transform`` that reads ``input_cols`` and return the result with the original columns of ``df``.

    All other columns are temporarily renamed so they cannot collide with the transform's intermediate columns.
    """
    temp_names = [
        name if name in input_cols else f"carried_{index}"
        for index, name in enumerate(df.columns)
    ]
    return transform(df.toDF(*temp_names)).select(*temp_names).toDF(*df.columns)


def materialize_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage as Parquet and read it back, enabling downstream column pruning."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row rather than once per array element that uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
