"""Incremental refresh of stored tables by merging in changed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import TOTAL_TYPE
from lotledger.functions.payments import entry_date
from lotledger.operators.edits import apply_edits
from lotledger.operators.extract import extract
from lotledger.operators.filters import is_within_lookback
from lotledger.operators.joins import KeyFilter, diff_by_key, join_lookup
from lotledger.operators.payments import KIND_TOTALS, aggregate_totals_by_kind
from lotledger.rules import (
    DEFAULT_RULES,
    NEXT_REPORT_DATE,
    PREVIOUS_REPORT_DATE,
    ReportRules,
)
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import PAYMENT_DAY_KEY, REPORT_COLUMNS
from lotledger.sources.tables import KeyedTable


class ExtractStore:
    """The extract as a stored table, tracking how the latest refresh affected each row."""

    def __init__(
        self, spark: SparkSession, location: str, rules: ReportRules = DEFAULT_RULES
    ):
        self.table = KeyedTable(spark, location, PAYMENT_DAY_KEY)
        self.rules = rules

    def start_from(self, ledger: Ledger, as_of: date) -> None:
        """Write the initial extract, unless the table already exists."""
        if not self.table.exists():
            df = extract(ledger, as_of, self.rules).withColumns(
                {"row_state": F.lit("inserted"), "batch": F.lit(0)}
            )
            self.table.replace(df, as_of=as_of.isoformat(), batch=0)

    def refresh(
        self, ledger: Ledger, as_of: date, changed: DataFrame | None = None
    ) -> None:
        """Sync the table with the extract for ``as_of``, writing only the rows that differ.

        ``changed`` lists the ``statement_no`` of every statement whose data has changed since the last refresh.
        Only those are recomputed, along with any that enter or leave the report as the date advances. Omit it
        for a full recompute, for example after a change to clients, lots or auctions.
        """
        metadata = self.table.notes()
        last_as_of = date.fromisoformat(metadata["as_of"])
        batch = metadata["batch"] + 1
        existing = self.table.read().select(*REPORT_COLUMNS)
        if changed is not None and last_as_of <= as_of:
            new_sales = ledger.auctions.where(
                (F.col("sale_date") > last_as_of) & (F.col("sale_date") <= as_of)
            )
            new_keys = ledger.statements.join(new_sales, "sale_id", "left_semi").select(
                "statement_no"
            )
            expired_keys = existing.where(
                ~is_within_lookback(as_of, self.rules)
            ).select("statement_no")
            affected = KeyFilter(
                changed.select("statement_no").union(new_keys).union(expired_keys),
                "statement_no",
            )
            ledger = ledger.replacing(
                vendor_statements=affected.pick(ledger.statements)
            )
            existing = affected.pick(existing)

        differences = materialize(
            diff_by_key(existing, extract(ledger, as_of, self.rules), PAYMENT_DAY_KEY)
        )
        row_state = (
            F.when(F.col("old").isNull(), "inserted")
            .otherwise("updated")
            .alias("row_state")
        )
        upserts = differences.where(F.col("new").isNotNull()).select(
            "new.*", row_state, F.lit(batch).alias("batch")
        )
        self.table.merge(
            upserts,
            differences.where(F.col("new").isNull()),
            as_of=as_of.isoformat(),
            batch=batch,
        )

    def read(self) -> DataFrame:
        is_latest_batch = F.col("batch") == self.table.notes()["batch"]
        row_state = (
            F.when(is_latest_batch, F.col("row_state"))
            .otherwise("unchanged")
            .alias("row_state")
        )
        return self.table.read().select(*REPORT_COLUMNS, row_state)


def paid_statements_refresh(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = NEXT_REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the extract for ``previous``, refresh it to ``as_of`` with later payments and edits, and return it.

    The result matches a full recompute. ``row_state`` indicates whether the refresh inserted a row, updated it or
    left it unchanged.
    """
    ledger = Ledger(spark, source)
    store = ExtractStore(
        spark, location or new_scratch_path(spark, "paid-statements"), rules
    )
    store.start_from(ledger.entered_by(previous), previous)
    newly_paid_keys = ledger.payments.where(entry_date() > previous).select(
        "statement_no"
    )
    edited_ledger = ledger.replacing(
        vendor_statements=apply_edits(ledger.statements, ledger.edits)
    )
    store.refresh(
        edited_ledger,
        as_of,
        changed=newly_paid_keys.union(ledger.edits.select("statement_no")),
    )
    return store.read()


class PaymentTotalsStore:
    """Totals per statement and payment day, updated incrementally from payment batches numbered from 0."""

    def __init__(
        self, spark: SparkSession, location: str, rules: ReportRules = DEFAULT_RULES
    ):
        self.table = KeyedTable(spark, location, PAYMENT_DAY_KEY)
        self.rules = rules

    def add(self, payments: DataFrame, batch: int) -> None:
        """Add a batch to the totals for its keys. Idempotent: an already applied batch is skipped."""
        if self.table.has_batch(batch):
            return
        if batch > 0 and not self.table.has_batch(batch - 1):
            raise ValueError(f"Batch {batch} came before batch {batch - 1}")
        batch_totals = aggregate_totals_by_kind(payments, rules=self.rules)
        existing = (
            self.table.read(KeyFilter(payments, *PAYMENT_DAY_KEY))
            if batch > 0
            else batch_totals.limit(0)
        )
        previous_totals = existing.select(
            *PAYMENT_DAY_KEY, F.struct(*KIND_TOTALS.values()).alias("earlier")
        )
        total_exprs = (
            F.coalesce(
                F.col("earlier")[name] + F.col(name), F.col("earlier")[name], name
            )
            .cast(TOTAL_TYPE)
            .alias(name)
            for name in KIND_TOTALS.values()
        )
        upserts = join_lookup(batch_totals, previous_totals, PAYMENT_DAY_KEY).select(
            *PAYMENT_DAY_KEY,
            *total_exprs,
            F.col("earlier").isNotNull().alias("was_stored"),
            F.col("earlier.bank_transfer").alias("previous_transfer"),
            F.lit(batch).alias("batch"),
        )
        self.table.merge(upserts, batch=batch)

    def read(self) -> DataFrame:
        return self.table.read().select(*PAYMENT_DAY_KEY, *KIND_TOTALS.values())

    def last_touched(self) -> DataFrame:
        """Return the rows upserted by the latest batch, with their previous transfer totals."""
        return (
            self.table.read()
            .where(F.col("batch") == self.table.notes()["batch"])
            .drop("batch")
        )


def payment_totals_refresh(
    spark: SparkSession,
    source: str,
    *,
    previous: date = PREVIOUS_REPORT_DATE,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the totals of payments entered by ``previous``, merge in later payments, and return the upserted rows.

    Payments are often back-dated, so a batch can update historical totals. ``was_stored`` and ``previous_transfer``
    show each row's state before the merge.
    """
    payments = Ledger(spark, source).payments
    store = PaymentTotalsStore(
        spark, location or new_scratch_path(spark, "payment-totals"), rules
    )
    store.add(payments.where(entry_date() <= previous), batch=0)
    store.add(payments.where(entry_date() > previous), batch=1)
    return store.last_touched()
