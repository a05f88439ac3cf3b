"""Replay multiple report runs in a single pass over the ledger.

Between runs, only two things change for a statement's payment day: the transfers entered to date, and whether
the statement is reportable. Its history can therefore be stored as a few *intervals*, ranges of consecutive runs
in which its row is unchanged. Processing intervals keeps the cost independent of the number of runs.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.money import round_to_pennies
from lotledger.functions.payments import entry_date, is_transfer
from lotledger.operators.cells import format_report_cells, find_new_rows
from lotledger.operators.extract import ReportPeriod
from lotledger.operators.filters import is_standing_sale
from lotledger.operators.joins import Measured
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import PAYMENT_DAY_KEY, REPORT_COLUMNS


@dataclass(frozen=True)
class Schedule:
    """The requested runs, ordered by date and then id, and identified by a zero-based index.

    Runs on the same date see the same ledger, so changes only occur at a date's first run. ``calendar`` has one row
    per ``day``, from the first run date through the day after the last. Each row holds the first ``run`` on or after
    that day, its ``run_id`` and ``run_date``, and the previous run's date as ``date_before``. The last row is an
    end-of-schedule sentinel whose ``run`` equals the number of runs.
    """

    calendar: DataFrame
    count: int
    first_day: date
    last_day: date

    @classmethod
    def of(cls, runs: DataFrame) -> "Schedule":
        """Build a schedule from ``runs``. If empty, both date bounds are ``date.max``, so almost no data is read."""
        daily_runs = materialize(
            runs.groupBy("run_date").agg(
                F.min("run_id").alias("run_id"), F.count("*").alias("runs")
            )
        )
        count, first_day, last_day = daily_runs.agg(
            F.sum("runs"), F.min("run_date"), F.max("run_date")
        ).first()
        sentinel = daily_runs.where(F.col("run_date") == last_day).select(
            F.date_add("run_date", 1).alias("run_date")
        )
        # This unpartitioned window has at most one row per calendar day, regardless of the number of runs.
        preceding_window = Window.orderBy("run_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        calendar = (
            daily_runs.unionByName(sentinel, allowMissingColumns=True)
            .withColumn(
                "run", F.coalesce(F.sum("runs").over(preceding_window), F.lit(0))
            )
            .withColumn("date_before", F.max("run_date").over(preceding_window))
            .withColumn(
                "day",
                F.explode(
                    F.sequence(
                        F.coalesce(F.date_add("date_before", 1), "run_date"), "run_date"
                    )
                ),
            )
            .drop("runs")
        )
        return cls(
            Measured.of(calendar).for_join,
            count or 0,
            first_day or date.max,
            last_day or date.max,
        )

    def __len__(self) -> int:
        return self.count

    def with_first_runs(self, df: DataFrame, **date_cols: Column) -> DataFrame:
        """Add a struct column per keyword argument, with the calendar fields of the first run on or after its date.

        The structs are ordered by ``run``. Null dates and dates after the last run map to the end-of-schedule sentinel.
        """
        sentinel_date = F.date_add(F.lit(self.last_day), 1)
        for name, date_col in date_cols.items():
            run_lookup = self.calendar.select(
                "day", F.struct("run", "run_id", "run_date", "date_before").alias(name)
            )
            clamped_date = F.greatest(
                F.least(date_col, sentinel_date), F.lit(self.first_day)
            )
            df = df.withColumn("day", clamped_date).join(run_lookup, "day").drop("day")
        return df


def build_report_intervals(
    statements: DataFrame,
    payments: DataFrame,
    schedule: Schedule,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the run intervals for each payment day of the reportable ``statements``, preserving their columns.

    An interval has a constant rounded ``bank_transfer`` from run ``opened`` (inclusive) to run ``closed`` (exclusive).
    ``is_new`` means the preceding run had no identical row, and ``is_gone`` means the following run has none.
    A payment day has at most one interval per calendar day, which bounds the window partition size.
    """
    run_window = Window.partitionBy(*PAYMENT_DAY_KEY).orderBy("seen_from.run")
    transfers_by_run = (
        schedule.with_first_runs(
            payments.where(is_transfer(rules=rules)), seen_from=entry_date()
        )
        .groupBy(*PAYMENT_DAY_KEY, "seen_from")
        .agg(F.sum("amount").alias("entered"))
    )
    statements_with_bounds = schedule.with_first_runs(
        statements,
        held_from=F.when(is_standing_sale(rules), schedule.first_day).otherwise(
            F.col("sale_date")
        ),
        too_old_from=F.date_add("statement_date", rules.lookback_days),
    )
    intervals = (
        statements_with_bounds.join(transfers_by_run, "statement_no")
        .withColumns(
            {
                "transferred": F.sum("entered").over(run_window),
                "opened": F.greatest("seen_from", "held_from"),
                "closed": F.least(F.lead("seen_from").over(run_window), "too_old_from"),
            }
        )
        .where(
            (F.col("transferred") != 0) & (F.col("opened.run") < F.col("closed.run"))
        )
        .withColumn("bank_transfer", round_to_pennies("transferred"))
    )
    start_state = F.struct("opened.run", "bank_transfer")
    end_state = F.struct("closed.run", "bank_transfer")
    return intervals.withColumns(
        {
            "is_new": ~start_state.eqNullSafe(F.lag(end_state).over(run_window)),
            "is_gone": ~end_state.eqNullSafe(F.lead(start_state).over(run_window)),
        }
    ).drop("seen_from", "held_from", "too_old_from", "entered", "transferred")


class Replay:
    """Report output for every run in a schedule, computed from a single read of the ledger."""

    def __init__(
        self, ledger: Ledger, schedule: Schedule, rules: ReportRules = DEFAULT_RULES
    ):
        self.schedule = schedule
        period = ReportPeriod(ledger, [schedule.first_day, schedule.last_day], rules)
        payments = period.relevant_payments(ledger.payments)
        self.spells = materialize(
            build_report_intervals(period.statements, payments, schedule, rules)
        )

    def new_rows(self, baseline: DataFrame | None = None) -> DataFrame:
        """Return each run's new report rows with its id and date. The first run is compared with ``baseline``."""
        run_index = F.col("opened.run")
        new_df = format_report_cells(self.spells.where("is_new"))
        if baseline is not None:
            new_df = find_new_rows(new_df.where(run_index == 0), baseline).unionByName(
                new_df.where(run_index > 0)
            )
        return new_df.select("opened.run_id", "opened.run_date", *REPORT_COLUMNS)

    def last_snapshot(self) -> DataFrame:
        """Return the full formatted snapshot of the last run."""
        return format_report_cells(
            self.spells.where(F.col("closed.run") == len(self.schedule))
        ).select(*REPORT_COLUMNS)
