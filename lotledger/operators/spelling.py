"""Fuzzy matching of strings at edit distance 1, without a cross join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.joins import broadcast_if_small
from lotledger.session import materialize


def find_single_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all row pairs, as structs ``a`` and ``b``, whose ``text`` values have a Levenshtein distance of 1.

    ``texts`` must be materialized, with a unique ``id`` and a unique ``text``; ``a`` has the text that sorts first.
    Two strings differ by a substitution if and only if deleting the same position from both makes them equal, and by
    an insertion if and only if deleting a position from one gives the other. Joining on these deletion variants
    therefore yields only true matches. The join keys are hashed, so candidates are verified to rule out collisions.
    """
    text, position = F.col("text"), F.col("at")
    variants = texts.select(
        "id", "text", F.explode(F.sequence(F.lit(1), F.length(text))).alias("at")
    ).select(
        "id", "at", F.xxhash64(F.overlay(text, F.lit(""), position, 1)).alias("rest")
    )
    # Strings with the same variant and position differ in one character, so alphabet size bounds each window partition.
    match_count = F.count("*").over(Window.partitionBy("rest", "at"))
    shared = materialize(
        variants.withColumn("sharers", match_count)
        .where(F.col("sharers") > 1)
        .drop("sharers")
    )
    substitutions = shared.join(
        broadcast_if_small(shared.withColumnRenamed("id", "other_id")), ["rest", "at"]
    )
    text_hashes = texts.select(
        F.col("id").alias("other_id"), F.xxhash64(text).alias("rest")
    )
    insertions = variants.join(broadcast_if_small(text_hashes), "rest")
    candidates = (
        substitutions.where(F.col("id") < F.col("other_id"))
        .select("id", "other_id")
        .union(insertions.select("id", "other_id"))
        .select(
            F.least("id", "other_id").alias("id"),
            F.greatest("id", "other_id").alias("other_id"),
        )
        .distinct()
    )
    row_struct = F.struct(*texts.columns)
    is_ordered = F.col("one.text") < F.col("other.text")
    return (
        candidates.join(texts.select("id", row_struct.alias("one")), "id")
        .join(
            texts.select(F.col("id").alias("other_id"), row_struct.alias("other")),
            "other_id",
        )
        .where(F.levenshtein("one.text", "other.text", threshold=1) == 1)
        .select(
            F.when(is_ordered, F.col("one")).otherwise(F.col("other")).alias("a"),
            F.when(is_ordered, F.col("other")).otherwise(F.col("one")).alias("b"),
        )
    )
