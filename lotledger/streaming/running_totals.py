"""Running totals over the payment stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lotledger.functions.money import TOTAL_TYPE
from lotledger.functions.payments import entry_date, is_transfer
from lotledger.operators.joins import KeyFilter
from lotledger.operators.parents import join_department
from lotledger.operators.payments import aggregate_totals_by_kind
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import default_settings, materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import PAYMENT_DAY_KEY
from lotledger.sources.tables import KeyedTable
from lotledger.streaming.job import ForeachBatchJob, StreamJob

# State is never evicted, so it must be stored on disk and checkpointed incrementally.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class PaymentTotalsJob(StreamJob):
    """Maintains totals per statement and payment date in the state store, and upserts those that change.

    Upserts contain full totals rather than increments, so replaying a micro-batch is idempotent.
    """

    follows = "statement_payments"

    def __init__(
        self,
        ledger: Ledger,
        location: str | None = None,
        rules: ReportRules = DEFAULT_RULES,
    ):
        super().__init__(ledger, location, rules)
        self.totals = KeyedTable(self.spark, f"{self.location}/totals", PAYMENT_DAY_KEY)

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        activity_aggs = [
            F.count("*").alias("entries"),
            F.max("entered_at").alias("last_entered"),
        ]
        totals = aggregate_totals_by_kind(
            stream_df, PAYMENT_DAY_KEY, *activity_aggs, rules=self.rules
        )
        writer = totals.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch: self.totals.merge(batch_df, batch=batch)
        )

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        with default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return super().start(files_per_batch, **trigger)

    def read(self) -> DataFrame:
        return self.totals.read()


def payment_totals_stream(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Update cheque, contra and transfer totals per statement and date, with no cutoff for backdated payments."""
    return PaymentTotalsJob(Ledger(spark, source), location, rules).catch_up()


class TransferWindowsJob(ForeachBatchJob):
    """Aggregates each department's transfers over sliding windows, with a new window starting every midnight.

    Transfers are pre-aggregated by day, so only the daily totals are exploded across windows.
    """

    follows = "statement_payments"

    def __init__(
        self,
        ledger: Ledger,
        location: str | None = None,
        rules: ReportRules = DEFAULT_RULES,
        period_days: int = 7,
    ):
        super().__init__(ledger, location, rules)
        self.period_days = period_days
        self.periods = KeyedTable(
            self.spark, f"{self.location}/periods", ["sale_type", "period_start"]
        )

    def add(self, batch_df: DataFrame, batch: int) -> None:
        if self.periods.has_batch(batch):
            return
        ledger = self.ledger.reopened()
        keys = self.periods.keys
        amount = F.col("amount")
        transfers = batch_df.where(is_transfer(rules=self.rules) & amount.isNotNull())
        matched_statements = KeyFilter(transfers, "statement_no").pick(
            ledger.statements
        )
        statements = materialize(
            matched_statements.select("statement_no", "sale_id", "vendor_ref")
        )
        partial_totals = (
            join_department(
                transfers,
                statements,
                KeyFilter(statements, "sale_id").pick(ledger.auctions),
            )
            .groupBy("sale_type", entry_date().alias("day"))
            .agg(*self._figures(F.lit(1), (amount < 0).cast("int"), amount, amount))
            .withColumn(
                "period_start",
                F.explode(F.sequence(F.date_sub("day", self.period_days - 1), "day")),
            )
            .drop("day")
        )
        if self.periods.exists():
            partial_totals = materialize(partial_totals)
            partial_totals = partial_totals.unionByName(
                self.periods.read(KeyFilter(partial_totals, *keys))
            )
        final_aggs = self._figures(
            *map(F.col, ("transfers", "reversals", "bank_transfer", "largest"))
        )
        self.periods.merge(partial_totals.groupBy(*keys).agg(*final_aggs), batch=batch)

    def read(self) -> DataFrame:
        return self.periods.read()

    @staticmethod
    def _figures(
        transfer_count: Column,
        reversal_count: Column,
        amount: Column,
        max_amount: Column,
    ) -> list[Column]:
        return [
            F.sum(transfer_count).alias("transfers"),
            F.sum(reversal_count).alias("reversals"),
            F.sum(amount).cast(TOTAL_TYPE).alias("bank_transfer"),
            F.max(max_amount).alias("largest"),
        ]


def transfer_windows_stream(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate each department's outgoing transfers over seven-day sliding windows, by entry date.

    Every window with a transfer gets a row, including windows still open. Negative transfers count as ``reversals``.
    """
    return TransferWindowsJob(Ledger(spark, source), location, rules).catch_up()
