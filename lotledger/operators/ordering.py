"""Row numbering and running aggregates that avoid processing a whole table or large group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.operators.joins import broadcast_if_small, join_lookup
from lotledger.session import materialize

# Session config key and default for the maximum number of rows in a group that is processed by a single task.
MAX_GROUP_ROWS_SETTING = "spark.lotledger.maxGroupRows"
MAX_GROUP_ROWS = 10_000

_SLICE_COLUMN = "_slice"
_WHOLE_GROUP = -1
# monotonically_increasing_id() stores the row number within each partition in its lower 33 bits.
_IDS_PER_PARTITION = 1 << 33

# Functions that merge two partial results of each aggregate. Null represents an empty range of rows.
_COMBINE = {
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
    F.min: F.least,
    F.max: F.greatest,
}

RunningAggregate = tuple[Callable[[Column], Column], Column]


def index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return F.monotonically_increasing_id() % _IDS_PER_PARTITION


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Sort ``df`` and add a row number starting at 1. The result stays sorted across partitions.

    Rows are numbered within each sorted partition, then offset by the row counts of the preceding partitions.
    The sort is materialized first because its partition boundaries are sampled and would change if recomputed.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {_SLICE_COLUMN: F.spark_partition_id(), name: index_in_partition()}
        )
    )
    # Only one count per partition is collected, regardless of data size.
    row_counts = dict(numbered.groupBy(_SLICE_COLUMN).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[F.col(_SLICE_COLUMN)]
    return numbered.withColumn(name, offset + F.col(name)).drop(_SLICE_COLUMN)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows that support running aggregates over the preceding or following rows in each group.

    A small group is a single window partition. A large group is range-partitioned into slices, each windowed
    separately and then merged with the aggregate of the preceding slices. ``order`` must be unique within a group.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_slices: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``. If ``keys`` is empty, all rows form one group."""
        keys, order_by = tuple(keys), tuple(order_by)
        df = materialize(df.withColumn(_SLICE_COLUMN, F.lit(_WHOLE_GROUP)))
        if not keys:
            return cls(
                _assign_range_slices(df, order_by), keys, order_by, has_slices=True
            )
        max_rows = int(
            df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(MAX_GROUP_ROWS))
        )
        hot_keys = materialize(
            df.groupBy(*keys).count().where(F.col("count") > max_rows).select(*keys)
        )
        if hot_keys.isEmpty():
            return cls(df, keys, order_by, has_slices=False)
        hot_keys = broadcast_if_small(hot_keys)
        slices = _assign_range_slices(
            join_lookup(df, hot_keys, keys, "left_semi"), keys + order_by
        )
        return cls(
            join_lookup(df, hot_keys, keys, "left_anti").unionByName(slices),
            keys,
            order_by,
            has_slices=True,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, sliced=self.sliced.where(condition))

    def before(self, **columns: RunningAggregate) -> OrderedGroups:
        """Add aggregates ``name=(F.sum | F.min | F.max, value)`` over the preceding rows; null if there are none."""
        return self._running(F.asc, columns)

    def after(self, **columns: RunningAggregate) -> OrderedGroups:
        """Like ``before``, but aggregate over the following rows."""
        return self._running(F.desc, columns)

    def _running(
        self, direction: Callable[[str], Column], columns: dict[str, RunningAggregate]
    ) -> OrderedGroups:
        def build_window(partition_by: tuple[str, ...], order_by: tuple[str, ...]):
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        slice_key = (*self.keys, _SLICE_COLUMN)
        slice_window = build_window(slice_key, self.order)
        df = self.sliced.withColumns(
            {
                name: fn(value).over(slice_window)
                for name, (fn, value) in columns.items()
            }
        )
        if not self.has_slices:
            return replace(self, sliced=df)

        group_window = build_window(self.keys, (_SLICE_COLUMN,))
        prefix_aggregates = (
            self.sliced.where(F.col(_SLICE_COLUMN) != _WHOLE_GROUP)
            .groupBy(*slice_key)
            .agg(*(fn(value).alias(name) for name, (fn, value) in columns.items()))
            .select(
                *slice_key,
                *(
                    fn(name).over(group_window).alias(f"_{name}")
                    for name, (fn, _) in columns.items()
                ),
            )
        )
        combined = {
            name: _COMBINE[fn](F.col(name), F.col(f"_{name}"))
            for name, (fn, _) in columns.items()
        }
        df = join_lookup(
            df, broadcast_if_small(materialize(prefix_aggregates)), slice_key
        ).withColumns(combined)
        return replace(self, sliced=df.drop(*(f"_{name}" for name in columns)))


def _assign_range_slices(df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    """Range-partition ``df`` into numbered slices. Materializing keeps the sampled boundaries stable for later use."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
    )
