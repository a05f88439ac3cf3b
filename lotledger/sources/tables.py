"""Parquet tables with atomic overwrite, append and merge operations."""

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.joins import KeyFilter, join_lookup
from lotledger.sources.versions import Version, VersionLog

# Each append or merge adds a layer. Above this limit, the smaller layers are compacted.
MAX_LAYERS = 8


class Table:
    """A versioned table that is read at its latest committed version."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.versions = VersionLog(spark, location)

    def exists(self) -> bool:
        return self.versions.count() > 0

    def has_batch(self, batch: int) -> bool:
        return self.versions.has_batch(batch)

    def notes(self) -> dict[str, Any]:
        """Return the caller-supplied metadata of the latest commit."""
        return {
            key: value
            for key, value in self._latest().notes.items()
            if key not in ("schema", "beneath")
        }

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result."""
        self._write(rows, rows.schema, partition_by, **notes)
        return self.read()

    def read(self) -> DataFrame:
        latest = self._latest()
        return self._scan(self._schema(latest), *self._layers(latest))

    def superseded(self) -> list[str]:
        """Return the paths of versions the table no longer references and of abandoned writes."""
        latest = self._latest()
        obsolete = (
            name
            for name in self.versions.names()
            if name < latest.name and name not in self._layers(latest)
        )
        return [*map(self.versions.path, obsolete), *self.versions.abandoned()]

    def _write(
        self,
        rows: DataFrame,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **notes: Any,
    ) -> None:
        with self.versions.draft(schema=schema.jsonValue(), **notes) as version:
            rows.write.partitionBy(*partition_by).parquet(version.path)

    def _scan(self, schema: StructType, *version_names: str) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(*map(self.versions.path, version_names))
            .select(*schema.names)
        )

    def _latest(self) -> Version:
        latest = self.versions.latest()
        if latest is None:
            raise FileNotFoundError(f"No table has been written to {self.location}")
        return latest

    @staticmethod
    def _schema(version: Version) -> StructType:
        return StructType.fromJson(version.notes["schema"])

    @staticmethod
    def _layers(version: Version | None) -> list[str]:
        """Return the names of the layers that make up a version, oldest first."""
        return [*version.notes.get("beneath", []), version.name] if version else []

    def _first_to_fold(self, layers: Sequence[str]) -> int | None:
        """Return the index of the first layer to compact, or None if no compaction is needed.

        Above ``MAX_LAYERS``, this is the oldest layer that is no larger than all newer layers combined. A layer is
        thus only compacted into one at least twice its size, so each row is rewritten O(log n) times.
        """
        sizes = (
            [self.versions.size(name) for name in layers]
            if len(layers) > MAX_LAYERS
            else []
        )
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )


class AppendTable(Table):
    """An append-only table whose writes are idempotent by batch ID.

    Rows are sorted by the ``order`` columns, so filters on those columns benefit from data skipping.
    """

    def __init__(self, spark: SparkSession, location: str, order: Sequence[str] = ()):
        super().__init__(spark, location)
        self.order = list(order)

    def append(self, rows: DataFrame, batch: int) -> None:
        if self.has_batch(batch):
            return
        self._write(
            self._sorted(rows),
            rows.schema,
            beneath=self._layers(self.versions.latest()),
            batch=batch,
        )
        layers = self._layers(self._latest())
        if (compact_from := self._first_to_fold(layers)) is not None:
            compacted = self._sorted(self._scan(rows.schema, *layers[compact_from:]))
            self._write(
                compacted, rows.schema, beneath=layers[:compact_from], batch=batch
            )

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.order) if self.order else rows


class KeyedTable(Table):
    """A merge-on-read table with one row per key, sorted by key. Key comparisons are null-safe.

    A merge writes only the changed rows, so its cost scales with the change set rather than the table. Readers
    apply the change sets to the base layer (the last full write). Change sets are compacted as they accumulate,
    and are merged into the base layer once they outgrow it.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, location)
        self.keys = list(keys)

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = (), **notes: Any
    ) -> DataFrame:
        return super().replace(rows.orderBy(*self.keys), partition_by, **notes)

    def merge(
        self, upserts: DataFrame, deletes: DataFrame | None = None, **notes: Any
    ) -> None:
        """Upsert the rows in ``upserts`` and delete the keys in ``deletes``. A key must not appear in both."""
        latest = self.versions.latest()
        if latest is None:
            self._write(
                upserts.sortWithinPartitions(*self.keys), upserts.schema, **notes
            )
            return
        schema = self._schema(latest)
        changes = upserts.select(
            *[F.col(f.name).cast(f.dataType) for f in schema],
            F.lit(False).alias("_deleted"),
        )
        if deletes is not None:
            tombstones = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            changes.sortWithinPartitions(*self.keys),
            schema,
            beneath=self._layers(latest),
            **notes,
        )

        latest = self._latest()
        layers = self._layers(latest)
        if (compact_from := self._first_to_fold(layers)) == 0:
            self.compact()
        elif compact_from is not None:
            compacted = self._newest(
                self._changes(latest, layers[compact_from:])
            ).orderBy(*self.keys)
            self._write(compacted, schema, beneath=layers[:compact_from], **notes)

    def compact(self) -> None:
        """Rewrite the table as a single base layer, so readers have no change sets to apply."""
        self.replace(self.read(), **self.notes())

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows, applying the optional ``key_filter`` to each layer's scan."""
        latest = self._latest()
        apply_filter = key_filter.pick if key_filter else lambda rows: rows
        base_layer, *change_sets = self._layers(latest)
        base_df = apply_filter(self._scan(self._schema(latest), base_layer))
        if not change_sets:
            return base_df
        changes = apply_filter(self._changes(latest, change_sets))
        changes = self._newest(changes) if len(change_sets) > 1 else changes
        unchanged = join_lookup(
            base_df, changes.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.unionByName(
            changes.where(~F.col("_deleted")).select(*base_df.columns)
        )

    def _changes(self, latest: Version, names: Sequence[str]) -> DataFrame:
        """Union the named change sets, tagging each row with its change set's ``_age`` (0 for the newest)."""
        schema = self._schema(latest).add("_deleted", "boolean")
        dfs = (
            self._scan(schema, name).withColumn("_age", F.lit(age))
            for age, name in enumerate(reversed(names))
        )
        return reduce(DataFrame.union, dfs)

    def _newest(self, changes: DataFrame) -> DataFrame:
        latest_change = F.min_by(
            F.struct(*changes.drop(*self.keys, "_age").columns), "_age"
        ).alias("newest")
        return (
            changes.groupBy(*self.keys)
            .agg(latest_change)
            .select(*self.keys, "newest.*")
        )
