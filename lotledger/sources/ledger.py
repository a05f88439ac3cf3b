"""Read and write the ledger as a directory of Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.functions.dates import ends_in_month_before, month_start
from lotledger.functions.payments import is_entered_by
from lotledger.operators.filters import with_statement_date
from lotledger.session import map_concurrently
from lotledger.sources.schemas import (
    SCHEMAS,
    check_identifier_types,
    check_schema,
    resolve_source_schema,
)
from lotledger.sources.versions import Folder

_STATEMENTS_TABLE = "vendor_statements"
# Marker file next to the tables, indicating that statements have a parsed date column and are partitioned by month.
_MONTH_PARTITION_METADATA_FILE = "statements_by_month.json"

# Parquet needs v2 pages to dictionary-encode wide decimals and prefix-encode string identifiers.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


class Ledger:
    """The tables in ``folder``, each a file or directory named ``<table>.parquet``, read with its declared schema.

    Tables are loaded lazily, so a job needs only the tables that it reads. DataFrames passed by table name
    override the stored tables, and ``schemas`` overrides the declared schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: Mapping[str, StructType] = SCHEMAS,
        **tables: DataFrame,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = {**SCHEMAS, **schemas}
        self._given = tables
        self._tables = dict(tables)

    @classmethod
    def as_stored(
        cls, spark: SparkSession, folder: str, table_names: Sequence[str]
    ) -> Ledger:
        """Open a ledger, failing fast if the named tables' schemas differ beyond what ``resolve_source_schema`` allows."""

        def load_schema(name: str) -> StructType:
            actual_schema = spark.read.parquet(cls(spark, folder).path(name)).schema
            check_schema(
                name,
                actual_schema,
                resolved_schema := resolve_source_schema(name, actual_schema),
            )
            return resolved_schema

        schemas = map_concurrently(spark, load_schema, table_names)
        check_identifier_types(schemas)
        return cls(spark, folder, dict(zip(table_names, schemas, strict=True)))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            # Spark appends partition columns even when given an explicit schema.
            df = self.spark.read.schema(self.schemas[name]).parquet(self.path(name))
            self._tables[name] = df.drop("statement_month")
        return self._tables[name]

    def write(self, name: str, df: DataFrame) -> None:
        """Write a table that does not exist yet. For statements, parse the date once on write and partition by month."""
        if name != _STATEMENTS_TABLE:
            df.write.options(**COMPACT_PARQUET_OPTIONS).parquet(self.path(name))
            return
        dated_df = with_statement_date(df).withColumn(
            "statement_month", month_start("statement_date")
        )
        # Each task writes one file per month in its input, which avoids shuffling the full history.
        sorted_df = dated_df.sortWithinPartitions("statement_month", "statement_no")
        sorted_df.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            "statement_month"
        ).parquet(self.path(name))
        if Folder(self.spark, self.path(name)).names():
            Folder(self.spark, self.folder).write_record(
                _MONTH_PARTITION_METADATA_FILE, {}
            )
        else:
            # An empty partitioned write produces no data files, so write an empty file to preserve the schema.
            df.limit(0).write.parquet(self.path(name), mode="append")

    def statements_dated_after(self, cutoff: date) -> DataFrame:
        """Return statements with ``statement_date`` after ``cutoff``, pruning month partitions on a staged ledger."""
        if _STATEMENTS_TABLE in self._given or not Folder(self.spark, self.folder).has(
            _MONTH_PARTITION_METADATA_FILE
        ):
            candidates_df = self.statements.where(~ends_in_month_before(cutoff))
            return with_statement_date(candidates_df).where(
                F.col("statement_date") > cutoff
            )
        schema = f"{self.schemas[_STATEMENTS_TABLE].toDDL()}, statement_date date, statement_month date"
        is_after_cutoff = (F.col("statement_month") >= cutoff.replace(day=1)) & (
            F.col("statement_date") > cutoff
        )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(_STATEMENTS_TABLE))
            .where(is_after_cutoff)
            .drop("statement_month")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, oldest first."""
        reader = self.spark.readStream.schema(self.schemas[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a single-file path, but accepts a glob that matches a file or a directory.
        return reader.parquet(self.path(f"{{{name}}}"))

    def check_schemas(self, table_names: Iterable[str]) -> None:
        """Fail fast on missing columns or type mismatches, which a plain read would fill with nulls or detect later."""

        def check_table(name: str) -> None:
            check_schema(
                name,
                self.spark.read.parquet(self.path(name)).schema,
                self.schemas[name],
            )

        map_concurrently(self.spark, check_table, table_names)

    def replacing(self, **tables: DataFrame) -> Ledger:
        """Return a copy of the ledger with the given tables overridden."""
        return Ledger(
            self.spark, self.folder, self.schemas, **{**self._given, **tables}
        )

    def reopened(self) -> Ledger:
        """Return a copy of the ledger with refreshed file listings, so that a long-running job sees new files."""
        return Ledger(self.spark, self.folder, self.schemas, **self._given)

    def entered_by(self, as_of: date) -> Ledger:
        """Return the ledger without payments known to have been entered after the end of ``as_of``."""
        if "entered_at" not in self.payments.columns:
            return self
        return self.replacing(
            statement_payments=self.payments.where(is_entered_by(as_of))
        )

    @property
    def auctions(self) -> DataFrame:
        return self.table("auctions")

    @property
    def clients(self) -> DataFrame:
        return self.table("client_accounts")

    @property
    def statements(self) -> DataFrame:
        return self.table("vendor_statements")

    @property
    def payments(self) -> DataFrame:
        return self.table("statement_payments")

    @property
    def lines(self) -> DataFrame:
        return self.table("statement_lines")

    @property
    def lots(self) -> DataFrame:
        return self.table("auction_lots")

    @property
    def vat_rates(self) -> DataFrame:
        return self.table("vat_rates")

    @property
    def edits(self) -> DataFrame:
        return self.table("statement_edits")

    @property
    def routes(self) -> DataFrame:
        return self.table("report_routes")

    @property
    def runs(self) -> DataFrame:
        return self.table("report_runs")
