"""Streaming ingestion and validation of payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import sum_or_zero
from lotledger.functions.payments import entry_date
from lotledger.operators.joins import KeyFilter
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import SCHEMAS
from lotledger.sources.versions import VersionLog
from lotledger.streaming.job import ForeachBatchJob

ACCEPTED = "accepted"


class PaymentIngestionJob(ForeachBatchJob):
    """Writes valid payments to the accepted table and quarantines the rest with a rejection reason.

    Each micro-batch is appended to both tables in a single commit, so every row ends up in exactly one of them,
    even if its statement arrives between a failure and the retry.
    """

    follows = "statement_payments"

    def __init__(self, ledger: Ledger, location: str | None = None):
        super().__init__(ledger, location)
        self.landed = VersionLog(self.spark, f"{self.location}/landed")

    def add(self, batch_df: DataFrame, batch: int) -> None:
        if self.landed.has_batch(batch):
            return
        statements = KeyFilter(batch_df, "statement_no").pick(
            self.ledger.reopened().statements
        )
        lookup = statements.select("statement_no", F.lit(True).alias("is_known"))
        status = (
            F.when(F.isnull("is_known"), "no_statement")
            .when(F.isnull("amount"), "no_amount")
            .when(F.isnull("pay_type"), "no_type")
            .when(F.isnull("pay_date"), "no_pay_date")
            .otherwise(ACCEPTED)
        )
        validated = materialize(
            batch_df.join(lookup, "statement_no", "left").select(
                *batch_df.columns, status.alias("status")
            )
        )
        is_accepted = F.col("status") == ACCEPTED
        with self.landed.draft(batch=batch) as version:
            validated.where(is_accepted).drop("status").write.parquet(
                self.landed.path(version.name, "accepted")
            )
            validated.where(~is_accepted).write.parquet(
                self.landed.path(version.name, "quarantine")
            )

    def accepted(self) -> DataFrame:
        return self.landed.read_all("accepted", SCHEMAS[self.follows].toDDL())

    def quarantine(self) -> DataFrame:
        return self.landed.read_all(
            "quarantine", f"{SCHEMAS[self.follows].toDDL()}, status string"
        )

    def read(self) -> DataFrame:
        ingested = (
            self.accepted()
            .withColumn("status", F.lit(ACCEPTED))
            .unionByName(self.quarantine())
        )
        return ingested.groupBy(entry_date().alias("entry_date"), "status").agg(
            F.count("*").alias("entries"), sum_or_zero("amount").alias("amount")
        )


def payment_intake_stream(
    spark: SparkSession, source: str, *, location: str | None = None
) -> DataFrame:
    """Ingest each payment exactly once, and return counts and totals by entry date and status.

    A payment is quarantined for the first check it fails: unknown statement, or null amount, type or payment date.
    Payments have no unique key, so rows are not deduplicated.
    """
    return PaymentIngestionJob(Ledger(spark, source), location).catch_up()
