"""Open vendor balances, maintained incrementally from a stream of statement edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.functions.money import sum_or_zero
from lotledger.operators.edits import EDIT_ORDER, statements_as_edits, get_newer_edits
from lotledger.operators.joins import KeyFilter
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import KeyedTable
from lotledger.streaming.job import ForeachBatchJob

_STATE_COLUMNS = (
    "statement_no",
    *EDIT_ORDER,
    "is_deleted",
    "vendor_ref",
    "total",
    "left_to_pay",
)


class VendorBalancesJob(ForeachBatchJob):
    """Bootstraps vendor balances from the ledger's statements, then applies statement updates and deletes.

    Each micro-batch retracts the previous values of its statements and adds the new ones. Balances are committed
    before statement state, so a retry can still read the values it needs to retract.
    """

    follows = "statement_edits"

    def __init__(self, ledger: Ledger, location: str | None = None):
        super().__init__(ledger, location)
        self.states = KeyedTable(
            self.spark, f"{self.location}/statements", ["statement_no"]
        )
        self.balances = KeyedTable(
            self.spark, f"{self.location}/balances", ["vendor_ref"]
        )

    def start(self, files_per_batch: int | None = None, **trigger) -> StreamingQuery:
        if not self.states.exists():
            self.states.replace(
                statements_as_edits(self.ledger.statements).select(*_STATE_COLUMNS)
            )
        if not self.balances.exists():
            self.balances.replace(
                _sum_by_vendor(_compute_balance_deltas(self.states.read(), sign=1))
            )
        return super().start(files_per_batch, **trigger)

    def add(self, batch_df: DataFrame, batch: int) -> None:
        if self.states.has_batch(batch):
            return
        edits = materialize(
            get_newer_edits(self.states.read, batch_df.select(*_STATE_COLUMNS))
        )
        if not self.balances.has_batch(batch):
            deltas = _compute_balance_deltas(edits, sign=1).union(
                _compute_balance_deltas(edits.select("replaced.*"), sign=-1)
            )
            existing = self.balances.read(KeyFilter(deltas, "vendor_ref"))
            updated = materialize(_sum_by_vendor(deltas.unionByName(existing)))
            has_statements = F.col("statements") > 0
            self.balances.merge(
                updated.where(has_statements),
                updated.where(~has_statements),
                batch=batch,
            )
        self.states.merge(edits, batch=batch)

    def read(self) -> DataFrame:
        return self.balances.read()


def _compute_balance_deltas(states: DataFrame, sign: int) -> DataFrame:
    return states.where(~F.col("is_deleted")).select(
        "vendor_ref",
        F.lit(sign).alias("statements"),
        F.when(F.col("left_to_pay") > 0, sign).alias("open_statements"),
        *((F.col(column) * sign).alias(column) for column in ("total", "left_to_pay")),
    )


def _sum_by_vendor(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("vendor_ref").agg(
        *(
            sum_or_zero(column, "bigint").alias(column)
            for column in ("statements", "open_statements")
        ),
        *(sum_or_zero(column).alias(column) for column in ("total", "left_to_pay")),
    )


def vendor_balance_stream(
    spark: SparkSession, source: str, *, location: str | None = None
) -> DataFrame:
    """Update each vendor's open balance from statement edits, tolerating out-of-order and duplicate delivery."""
    return VendorBalancesJob(Ledger(spark, source), location).catch_up()
