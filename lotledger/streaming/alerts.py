"""Streaming payment alerts. Both jobs use event time (``entered_at``) rather than arrival order."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import TOTAL_TYPE, coalesce_zero
from lotledger.functions.payments import entry_date, is_transfer
from lotledger.operators.filters import has_positive_total
from lotledger.operators.joins import KeyFilter, join_lookup
from lotledger.operators.ordering import OrderedGroups
from lotledger.rules import HALF_PENNY, DEFAULT_RULES, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import AppendTable, KeyedTable
from lotledger.streaming.job import ForeachBatchJob

_BUCKETS_PER_WINDOW = 8


class OverpaymentAlertsJob(ForeachBatchJob):
    """Maintains one alert per statement whose cumulative payments have ever exceeded its total.

    Late data can change or retract an alert, so each micro-batch recomputes the affected statements from history.
    """

    follows = "statement_payments"

    def __init__(self, ledger: Ledger, location: str | None = None):
        super().__init__(ledger, location)
        self.history = AppendTable(
            self.spark, f"{self.location}/history", order=["statement_no"]
        )
        self.alerts = KeyedTable(
            self.spark, f"{self.location}/alerts", ["statement_no"]
        )

    def add(self, batch_df: DataFrame, batch: int) -> None:
        if self.alerts.has_batch(batch):
            return
        payments = batch_df.select("statement_no", "entered_at", "amount").dropna()
        self.history.append(payments, batch)
        statements = self.ledger.reopened().statements
        if not self.alerts.exists():
            self.alerts.replace(
                find_overpayments(self.history.read(), statements), batch=batch
            )
            return
        key_filter = KeyFilter(payments, "statement_no")
        alerts = materialize(
            find_overpayments(
                materialize(key_filter.pick(self.history.read())),
                key_filter.pick(statements),
            )
        )
        retracted = self.alerts.read(key_filter).join(
            alerts, "statement_no", "left_anti"
        )
        self.alerts.merge(alerts, retracted, batch=batch)

    def read(self) -> DataFrame:
        return self.alerts.read()


def find_overpayments(payments: DataFrame, statements: DataFrame) -> DataFrame:
    """Find the first timestamp at which each statement's cumulative payments exceed its total.

    Payments with the same timestamp are summed together. A statement can only qualify if its positive payments
    alone exceed its total, so all other statements are filtered out before sorting.
    """
    amount = F.col("amount")
    threshold = F.col("total") + HALF_PENNY
    candidates = (
        payments.groupBy("statement_no")
        .agg(
            F.sum(amount).alias("paid_final"),
            F.sum(F.when(amount > 0, amount)).alias("paid_out"),
        )
        .join(statements.where(has_positive_total()), "statement_no")
        .where(F.col("paid_out") > threshold)
    )
    totals_by_timestamp = (
        join_lookup(payments, candidates, ["statement_no"], "inner")
        .groupBy("statement_no", "total", "paid_final", "entered_at")
        .agg(F.sum(amount).alias("amount"))
    )
    return (
        OrderedGroups.of(totals_by_timestamp, ["statement_no"], ["entered_at"])
        .before(earlier=(F.sum, amount))
        .rows.withColumn("paid", (coalesce_zero("earlier") + amount).cast(TOTAL_TYPE))
        .where(F.col("paid") > threshold)
        .groupBy("statement_no", "total", "paid_final")
        .agg(
            F.min("entered_at").alias("alert_at"),
            F.min_by("paid", "entered_at").alias("paid_at_alert"),
        )
        .select("statement_no", "total", "alert_at", "paid_at_alert", "paid_final")
    )


def overpayment_alerts_stream(
    spark: SparkSession, source: str, *, location: str | None = None
) -> DataFrame:
    """Raise an alert when the payments entered for a statement first exceed its total, and return the alerts.

    An alert is retained even if a later reversal corrects the overpayment; ``paid_final`` shows whether one did.
    """
    return OverpaymentAlertsJob(Ledger(spark, source), location).catch_up()


class QuickReversalsJob(ForeachBatchJob):
    """Matches transfers to reversals entered at most ``reach`` later, and appends the pairs.

    A pair is emitted by the micro-batch in which its second event arrives. Event history is sorted by entry date,
    and each micro-batch reads only the history for its own statements and nearby dates.
    """

    follows = "statement_payments"

    def __init__(
        self,
        ledger: Ledger,
        location: str | None = None,
        rules: ReportRules = DEFAULT_RULES,
        reach: timedelta = timedelta(hours=48),
    ):
        super().__init__(ledger, location, rules)
        self.reach = reach
        self.events = AppendTable(
            self.spark, f"{self.location}/events", order=["day", "statement_no"]
        )
        self.pairs = AppendTable(self.spark, f"{self.location}/pairs")

    def add(self, batch_df: DataFrame, batch: int) -> None:
        if self.events.has_batch(batch):
            return
        transfers = batch_df.where(
            is_transfer(rules=self.rules)
            & F.isnotnull("statement_no")
            & (F.col("amount") != 0)
        )
        deduplicated = transfers.select(
            "statement_no", "amount", "entered_at"
        ).distinct()
        new_events = materialize(
            deduplicated.withColumn("day", F.unix_date(entry_date()))
        )
        if self.events.exists():
            history = materialize(self.earlier_events(new_events))
            new_events = materialize(
                new_events.join(history, new_events.columns, "left_anti")
            )
            pairs = self._pairs(new_events.unionByName(history), new_events).union(
                self._pairs(new_events, history)
            )
        else:
            pairs = self._pairs(new_events, new_events)
        self.pairs.append(pairs, batch)
        self.events.append(new_events, batch)

    def earlier_events(self, new_events: DataFrame) -> DataFrame:
        """Return the stored events that ``new_events`` could duplicate or pair with."""
        day, margin = F.col("day"), self.reach.days + 1
        lookup_keys = new_events.select(
            "statement_no",
            F.explode(F.sequence(day - margin, day + margin)).alias("day"),
        )
        return KeyFilter(lookup_keys, "statement_no", "day").pick(self.events.read())

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _pairs(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the transfers in ``left`` to their reversals in ``right``.

        The join key includes a time bucket, so events on a high-volume statement are only compared with nearby ones.
        """
        amount, ts = F.col("amount"), F.col("entered_at")
        bucket_seconds = max(1, int(self.reach.total_seconds()) // _BUCKETS_PER_WINDOW)

        def to_bucket(timestamp: Column) -> Column:
            return F.floor(
                (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast("bigint")
                / bucket_seconds
            )

        transfers = left.where(amount > 0).select(
            "statement_no", amount, to_bucket(ts).alias("slot"), ts.alias("paid_at")
        )
        reversals = right.where(amount < 0).select(
            "statement_no",
            (-amount).alias("amount"),
            F.explode(
                F.sequence(to_bucket(ts - F.lit(self.reach)), to_bucket(ts))
            ).alias("slot"),
            ts.alias("reversed_at"),
        )
        return (
            transfers.join(reversals, ["statement_no", "amount", "slot"])
            .where(
                F.col("reversed_at").between(
                    F.col("paid_at"), F.col("paid_at") + F.lit(self.reach)
                )
            )
            .select("statement_no", "amount", "paid_at", "reversed_at")
        )


def quick_reversals_stream(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Match transfers to reversals entered within two days, so departments can see which were reversed.

    A match has the same statement and exactly opposite amounts. Transfers are deduplicated on statement, amount
    and entry timestamp.
    """
    return QuickReversalsJob(Ledger(spark, source), location, rules).catch_up()
