"""Archive settled ledger history so that the daily job no longer reads it."""

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import sum_or_zero
from lotledger.functions.payments import entry_date
from lotledger.operators.filters import with_statement_date
from lotledger.operators.joins import join_lookup
from lotledger.plans.staging import CONTROL_COLUMNS
from lotledger.rules import HALF_PENNY, DEFAULT_RULES, REPORT_DATE, ReportRules
from lotledger.session import materialize, map_concurrently, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY
from lotledger.sources.versions import VersionLog

ARCHIVABLE_TABLES = tuple(CONTROL_COLUMNS)
LIVE, ARCHIVE = "live", "archive"


class LedgerArchive:
    """A ledger's statements, payments, lines and lots, stored at ``location`` in live and archive partitions.

    The first move reads the ledger's source files without modifying them; later moves read the live partition.
    A single atomic commit replaces the live rows of all four tables and appends to their archives, so an interrupted
    move has no effect.
    """

    def __init__(self, ledger: Ledger, location: str):
        self.ledger = ledger
        self.moves = VersionLog(ledger.spark, location)

    def move(self, as_of: date, rules: ReportRules = DEFAULT_RULES) -> None:
        """Archive the rows that are not needed by any report on or after ``as_of``."""
        tables = _with_target_store(self.live(), as_of - timedelta(rules.lookback_days))
        with self.moves.draft(as_of=as_of.isoformat()) as version:

            def write_table(table: str) -> None:
                tables[table].write.partitionBy("store").parquet(
                    self.moves.path(version.name, table)
                )

            map_concurrently(self.ledger.spark, write_table, ARCHIVABLE_TABLES)

    def live(self) -> Ledger:
        """Return the ledger with archived rows excluded."""
        latest = self.moves.latest()
        if latest is None:
            return self.ledger
        return self.ledger.replacing(
            **{
                table: self._read(latest.name, table, LIVE)
                for table in ARCHIVABLE_TABLES
            }
        )

    def archived(self, table: str) -> DataFrame:
        """Return a table's archived rows across all committed versions."""
        archived_dfs = (
            self._read(version, table, ARCHIVE) for version in self.moves.names()
        )
        return reduce(DataFrame.union, archived_dfs, self.live().table(table).limit(0))

    def _read(self, version: str, table: str, store: str) -> DataFrame:
        reader = self.ledger.spark.read.schema(
            f"{self.ledger.schemas[table].toDDL()}, store string"
        )
        return (
            reader.parquet(self.moves.path(version, table))
            .where(F.col("store") == store)
            .drop("store")
        )


def ledger_archive(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Archive settled statements older than the lookback period, and return control totals for both stores.

    A statement is archived if it is dated on or before the lookback cutoff, has no outstanding balance, and has no
    payment dated or entered after the cutoff. Its payments and lines are archived with it, as are its lots unless a
    live statement also references them. Orphan rows stay live. Control totals are computed from the written output.
    """
    archive = LedgerArchive(
        Ledger(spark, source), location or new_scratch_path(spark, "archive")
    )
    archive.move(as_of, rules)
    live_ledger = archive.live()
    control_totals = (
        df.agg(
            F.lit(table).alias("table_name"),
            F.lit(store).alias("store"),
            F.count("*").alias("row_count"),
            sum_or_zero(CONTROL_COLUMNS[table]).alias("control_total"),
        )
        for table in ARCHIVABLE_TABLES
        for store, df in (
            (LIVE, live_ledger.table(table)),
            (ARCHIVE, archive.archived(table)),
        )
    )
    return reduce(DataFrame.union, control_totals)


def _with_target_store(ledger: Ledger, cutoff: date) -> dict[str, DataFrame]:
    """Return the four archivable tables with a ``store`` column that marks each row as live or archive."""
    recent_payments = ledger.payments.where(
        (F.col("pay_date") > cutoff) | (entry_date() > cutoff)
    )
    active_statements = recent_payments.select(
        "statement_no", F.lit(True).alias("is_active")
    ).distinct()
    is_archivable = (
        (F.col("statement_date") <= cutoff)
        & (F.abs("left_to_pay") <= HALF_PENNY)
        & F.isnull("is_active")
    )
    statement_flags = materialize(
        with_statement_date(ledger.statements)
        .join(active_statements, "statement_no", "left")
        .select(
            "statement_no",
            "sale_id",
            F.coalesce(is_archivable, F.lit(False)).alias("goes"),
        )
    )
    flagged_lines = join_lookup(
        ledger.lines, statement_flags, ["statement_no"], "inner"
    ).dropna(subset=LOT_KEY)
    lot_flags = flagged_lines.groupBy(*LOT_KEY).agg(F.bool_and("goes").alias("goes"))

    def assign_store(table: str) -> DataFrame:
        flags, join_keys = (
            (lot_flags, LOT_KEY)
            if table == "auction_lots"
            else (statement_flags.drop("sale_id"), ["statement_no"])
        )
        store = F.when(F.col("goes"), ARCHIVE).otherwise(LIVE)
        return (
            join_lookup(ledger.table(table), flags, join_keys)
            .withColumn("store", store)
            .drop("goes")
        )

    return {table: assign_store(table) for table in ARCHIVABLE_TABLES}
