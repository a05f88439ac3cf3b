"""Join helpers for skewed keys and for tables that may be too large to broadcast."""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.session import materialize

# Session config key and default for the maximum size of a table that gets a broadcast hint.
MAX_BROADCAST_BYTES_SETTING = "spark.lotledger.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 16 << 20

# Key ranges are derived from at most about 2^KEY_CELL_BITS buckets. Only their bounds are collected to the driver.
KEY_CELL_BITS = 14
MAX_KEY_RANGES = 32

# These settings let AQE use a shuffled hash join, which sorts neither side, when every partition of one side is within
# the threshold. If any partition is larger, Spark keeps the sort-merge join, which can spill.
HASH_JOIN_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` that has one row per key, using null-safe equality.

    Use this when ``table`` is an aggregate and ``df`` may be skewed. Spark splits a skewed join only if both
    sides come directly from a shuffle. A plain join would reuse the aggregate's partitioning and leave the
    hot key in one task; a null-safe join gets its own shuffles. Consecutive lookups on the same keys would
    share those shuffles, so materialize between them.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(table.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with the full rows as ``old`` and ``new`` structs (null if missing)."""
    sides = [
        df.select(F.struct(*df.columns).alias(name))
        for name, df in (("old", old), ("new", new))
    ]
    conditions = [F.col("old")[key].eqNullSafe(F.col("new")[key]) for key in keys]
    return (
        sides[0]
        .join(sides[1], conditions, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            *(
                F.coalesce(F.col("new")[key], F.col("old")[key]).alias(key)
                for key in keys
            ),
            "old",
            "new",
        )
    )


def is_small(table: DataFrame) -> bool:
    """Check if a materialized table is small enough to broadcast. It has no size statistics, so it is scanned."""
    return table.select(_is_broadcastable(table)).first()[0]


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small enough, or a sort-merge join hint otherwise."""
    return table.hint("broadcast" if is_small(table) else "merge")


@dataclass(frozen=True)
class Measured:
    """Materialized ``rows`` with size metrics observed during materialization, which avoids a separate job."""

    rows: DataFrame
    count: int
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame, *columns: str) -> "Measured":
        """Materialize and measure ``df``. ``is_small`` is true if ``columns`` (default: all) can be broadcast."""
        observed = df.observe(
            "size",
            F.count("*"),
            _is_broadcastable(df.select(*columns) if columns else df),
        )
        materialized = materialize(observed)
        # An Observation object would leave the session unserializable, which breaks MLlib models that refer to it.
        metrics = observed._jdf.queryExecution().observedMetrics().apply("size")
        return cls(materialized, metrics.getLong(0), metrics.getBoolean(1))

    @property
    def for_join(self) -> DataFrame:
        """``rows`` with a broadcast hint if small enough, or a sort-merge join hint otherwise."""
        return self.rows.hint("broadcast" if self.is_small else "merge")


def _is_broadcastable(table: DataFrame) -> Column:
    lengths = [
        f"coalesce(octet_length(string({name})), 0)"
        for name, dtype in table.dtypes
        if dtype != "bigint"
    ]
    size_bytes = F.expr(
        f"coalesce(sum({' + '.join([str(8 * len(table.columns)), *lengths])}), 0)"
    )
    return size_bytes <= int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)
        )
    )


def within_key_ranges(table: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every non-null value of ``key`` in a materialized table.

    Integer keys get a few ranges and string keys get one. Applied to the other side of a join, the predicate drops
    rows before the shuffle and enables Parquet row group skipping. It is most effective for keys that increase
    over time, such as statement numbers, but never drops a matching row for other keys.
    """
    min_key, max_key = table.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return F.lit(False)
    if not isinstance(min_key, int):
        return F.col(key).between(min_key, max_key)
    bucket = F.shiftright(key, max(0, (max_key - min_key).bit_length() - KEY_CELL_BITS))
    bucket_ranges = sorted(
        row[1:]
        for row in table.groupBy(bucket).agg(F.min(key), F.max(key)).dropna().collect()
    )
    gaps = [(left[1], right[0]) for left, right in pairwise(bucket_ranges)]
    largest_gaps = sorted(
        heapq.nlargest(MAX_KEY_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_key, *chain.from_iterable(largest_gaps), max_key]
    return F.expr(
        " OR ".join(
            f"{key} BETWEEN {lo} AND {hi}"
            for lo, hi in zip(bounds[::2], bounds[1::2], strict=True)
        )
    )


class KeyFilter:
    """Filters large tables to the rows that match the distinct keys of a batch.

    Range predicates on integer keys are pushed down to the scan, so most unrelated data is skipped if the table
    is sorted by key. If the keys are small enough to broadcast, the scanned rows are not shuffled either.
    """

    def __init__(self, batch: DataFrame, *keys: str):
        self.keys = keys
        distinct_keys = Measured.of(batch.select(*keys).distinct())
        self.values = distinct_keys.for_join
        self._in_range = F.lit(True)
        for key, dtype in distinct_keys.rows.dtypes:
            if dtype in ("int", "bigint"):
                self._in_range &= within_key_ranges(distinct_keys.rows, key) | F.isnull(
                    key
                )

    def pick(self, table: DataFrame) -> DataFrame:
        return join_lookup(
            table.where(self._in_range), self.values, self.keys, "left_semi"
        )
