"""The main extract: recent statements paid by bank transfer, one row per statement and payment day."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import round_to_pennies
from lotledger.functions.payments import is_entered_by, is_transfer
from lotledger.functions.text import clean_notes
from lotledger.operators.filters import (
    has_bank_transfer,
    has_positive_total,
    is_sale_held,
    is_within_lookback,
)
from lotledger.operators.joins import Measured, within_key_ranges
from lotledger.operators.lots import (
    join_line_statement,
    net_total,
    compute_statement_proceeds,
)
from lotledger.operators.parents import join_client, join_sale, join_vat_rate
from lotledger.operators.payments import daily_transfers
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize, run_concurrently
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY, PAYMENT_DAY_KEY, REPORT_COLUMNS

REPORT_ORDER = ("sale_date", "sale_no", "statement_no", "pay_date")

# Skew detection: the maximum lines per lot for a single task, and the fraction of lines sampled to check it.
MAX_LINES_PER_LOT = 1_000_000
_PROBED_SHARE = 0.001


def get_reportable_statements(
    ledger: Ledger, start_date: date, end_date: date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the statements eligible for reports from ``start_date`` to ``end_date``, with their date and auction."""
    recent = ledger.statements_dated_after(
        start_date - timedelta(rules.lookback_days)
    ).where(has_positive_total())
    return join_sale(recent, ledger.auctions).where(is_sale_held(end_date, rules))


def get_reported_transfers(
    ledger: Ledger, as_of: date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the extract rows without vendor names or net totals, which avoids reading clients, lines and lots."""
    statements = get_reportable_statements(ledger, as_of, as_of, rules)
    return statements.join(daily_transfers(ledger.payments, rules), "statement_no")


def extract(
    ledger: Ledger, as_of: date, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return the 13 report columns as of the given date: typed, unrounded and unsorted."""
    return ReportPeriod(ledger, [as_of], rules).extract(as_of, ledger.payments)


class ReportPeriod:
    """Builds extracts for one or more report days from a single pass over statements, clients, lines and lots.

    Reportable statements are selected first. Lines, lots and payments are filtered to those statements before
    aggregation, so the expensive steps scale with the lookback window rather than the full history.

    ``statements`` has the eleven report columns that do not depend on payments. If the ledger holds multiple
    versions of a statement, ``versions`` names the columns that identify a version; these are also retained.
    """

    def __init__(
        self,
        ledger: Ledger,
        days: Sequence[date],
        rules: ReportRules = DEFAULT_RULES,
        versions: Sequence[str] = (),
    ):
        self.ledger = ledger
        self.rules = rules
        reportable = get_reportable_statements(
            ledger, min(days), max(days), rules
        ).drop("statement_date_text")
        self._scope = StatementScope(reportable, versions)

        keys = ["statement_no", *versions]
        lots, evenly_spread = run_concurrently(
            ledger.spark,
            lambda: join_vat_rate(self._scope.lots(ledger.lots), ledger.vat_rates),
            lambda: self._scope.is_evenly_spread(ledger.lines, rules),
        )
        proceeds = compute_statement_proceeds(
            self._scope.lines(ledger.lines, rules),
            lots,
            keys,
            evenly_spread=evenly_spread,
        )
        derived = {
            "amount": F.col("total"),
            "notes": clean_notes("notes"),
            "net_total": net_total(F.col("proceeds")),
        }
        self.statements = (
            join_client(self._scope.statements, ledger.clients)
            .join(self._scope.per_statement(proceeds), keys, "left")
            .withColumns(derived)
            .select(
                *(
                    column
                    for column in REPORT_COLUMNS
                    if column not in ("pay_date", "bank_transfer")
                ),
                *versions,
            )
        )

    def materialized(self) -> "ReportPeriod":
        """Materialize ``statements`` for reuse across multiple extracts."""
        self.statements = materialize(self.statements)
        return self

    def extract(
        self, day: date, payments: DataFrame, version_filter: Column | None = None
    ) -> DataFrame:
        """Build the extract as of a day in the period, from ``payments`` and statements matching ``version_filter``."""
        statements = (
            self.statements
            if version_filter is None
            else self.statements.where(version_filter)
        )
        transfers = daily_transfers(self.relevant_payments(payments), self.rules)
        return (
            statements.where(self._is_shown(day))
            .join(transfers, "statement_no")
            .select(*REPORT_COLUMNS)
        )

    def run_on(self, day: date) -> DataFrame:
        """Build the end-of-day extract for a day in the period, using only payments entered by then."""
        return self.extract(day, self.ledger.entered_by(day).payments)

    def new_since(self, previous: date, day: date) -> DataFrame:
        """Return the rows of ``run_on(day)`` whose displayed values match no row of ``run_on(previous)``.

        Payments are scanned once. Within one ledger snapshot, only a row's transfer total and whether it is
        reported can differ between runs.
        """
        totals = (
            F.sum(F.when(is_entered_by(cutoff), F.col("amount"))).alias(name)
            for name, cutoff in (("bank_transfer", day), ("before", previous))
        )
        transfers = self.relevant_payments(self.ledger.payments).where(
            is_transfer(rules=self.rules)
        )
        joined = self.statements.join(
            transfers.groupBy(*PAYMENT_DAY_KEY).agg(*totals), "statement_no"
        )
        prior_total = F.when(
            self._is_shown(previous) & (F.col("before") != 0),
            round_to_pennies("before"),
        )
        is_new = (
            self._is_shown(day)
            & has_bank_transfer()
            & ~round_to_pennies("bank_transfer").eqNullSafe(prior_total)
        )
        return joined.where(is_new).select(*REPORT_COLUMNS)

    def relevant_payments(self, payments: DataFrame) -> DataFrame:
        """Pre-filter payments to the period's statements. The result may still include other payments."""
        return self._scope.payments(payments)

    def _is_shown(self, day: date) -> Column:
        return is_within_lookback(day, self.rules) & is_sale_held(day, self.rules)


class StatementScope:
    """Materializes ``statements`` and uses their keys to prune scans of the large tables without a shuffle.

    Small key sets are broadcast and filter exactly. Otherwise, key ranges act as a coarse filter and
    downstream joins drop the remaining unmatched rows.
    """

    def __init__(self, statements: DataFrame, versions: Sequence[str] = ()):
        key_columns = ["statement_no", "sale_id", *versions]
        measured = Measured.of(statements, *key_columns)
        self.statements = measured.rows
        self.keys = measured.rows.select(*key_columns)
        self.ranges = (
            None if measured.is_small else within_key_ranges(self.keys, "statement_no")
        )

    def lines(self, lines: DataFrame, rules: ReportRules) -> DataFrame:
        if self.ranges is None:
            return join_line_statement(lines, F.broadcast(self.keys), "inner", rules)
        return join_line_statement(lines.where(self.ranges), self.keys, "inner", rules)

    def is_evenly_spread(self, lines: DataFrame, rules: ReportRules) -> bool:
        """Check by sampling that no lot has too many lines for one task. This only affects the join strategy.

        A small scope is not worth sampling, so it always uses the skew-tolerant join.
        """
        if self.ranges is None:
            return False
        per_lot = self.lines(
            lines.where(self.ranges).sample(_PROBED_SHARE, seed=0), rules
        ).groupBy(*LOT_KEY)
        return (
            per_lot.count()
            .where(F.col("count") > MAX_LINES_PER_LOT * _PROBED_SHARE)
            .isEmpty()
        )

    def payments(self, payments: DataFrame) -> DataFrame:
        if self.ranges is None:
            return payments.join(F.broadcast(self.keys), "statement_no", "left_semi")
        return payments.where(self.ranges)

    def per_statement(self, totals: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``totals`` (one value per key) if the key set is small enough to broadcast."""
        return F.broadcast(totals) if self.ranges is None else totals

    def lots(self, lots: DataFrame) -> DataFrame:
        sale_ids = self.keys.select("sale_id")
        if self.ranges is not None:
            measured = Measured.of(sale_ids.distinct())
            sale_ids = measured.rows
            if not measured.is_small:
                return lots.where(within_key_ranges(sale_ids, "sale_id"))
        return lots.join(F.broadcast(sale_ids), "sale_id", "left_semi")
