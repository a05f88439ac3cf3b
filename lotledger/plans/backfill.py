"""Backfill a list of report dates in one batch, comparing each run with the previous one."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.functions.money import ROUNDED_AMOUNT_TYPE, coalesce_zero
from lotledger.functions.text import sale_type
from lotledger.operators.extract import StatementScope, get_reportable_statements
from lotledger.operators.joins import join_lookup
from lotledger.operators.replay import Replay, Schedule, build_report_intervals
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import PAYMENT_DAY_KEY
from lotledger.sources.snapshots import Baseline
from lotledger.sources.tables import Table


def report_backfill(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill all requested runs, starting without a baseline, and return per-run metrics.

    Writes the ``new_rows`` table, partitioned by run, and the last run's snapshot as ``baseline`` under ``location``.
    The daily job resumes from that baseline when given ``location`` as its state.
    """
    ledger = Ledger(spark, source)
    location = location or new_scratch_path(spark, "backfill")
    replay = Replay(ledger, Schedule.of(ledger.runs), rules)
    Table(spark, f"{location}/new_rows").replace(
        replay.new_rows().hint("rebalance", "run_id"), partition_by=["run_id"]
    )
    if replay.schedule:
        Baseline(spark, f"{location}/baseline").promote(
            replay.last_snapshot(), replay.schedule.last_day
        )
    return _compute_run_metrics(ledger.runs, replay)


def _compute_run_metrics(runs: DataFrame, replay: Replay) -> DataFrame:
    """Compute the snapshot size and change metrics for each run.

    Intervals open and close only at a date's first run. Snapshot size is the running total of opens minus closes.
    """

    def build_event(boundary_col: str, delta: int, flag_col: str) -> Column:
        return F.struct(
            f"{boundary_col}.run_id",
            F.lit(delta).alias("change"),
            F.col(flag_col).alias("is_noticed"),
        )

    is_new, is_removed = (
        F.col("is_noticed") & (F.col("change") == delta) for delta in (1, -1)
    )
    events = F.inline(
        F.array(
            build_event("opened", 1, "is_new"), build_event("closed", -1, "is_gone")
        )
    )
    changes = (
        replay.spells.select(events, "bank_transfer", sale_type().alias("sale_type"))
        .groupBy("run_id")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(is_new).alias("new_rows"),
            F.count_if(is_removed).alias("gone_rows"),
            F.sum(F.when(is_new, F.col("bank_transfer"))).alias("new_transfer"),
            F.count_distinct(F.when(is_new, F.col("sale_type"))).alias("sale_types"),
        )
    )
    metrics = materialize(runs.join(changes, "run_id", "left"))
    # This unpartitioned window has at most one row per calendar day.
    sizes = metrics.groupBy("run_date").agg(
        F.sum(F.sum("change")).over(Window.orderBy("run_date")).alias("size")
    )
    return join_lookup(metrics, sizes, ["run_date"]).select(
        "run_id",
        "run_date",
        coalesce_zero("size", "bigint").alias("snapshot_rows"),
        coalesce_zero("new_rows", "bigint").alias("new_rows"),
        coalesce_zero("gone_rows", "bigint").alias("gone_rows"),
        coalesce_zero("new_transfer", ROUNDED_AMOUNT_TYPE).alias("new_transfer"),
        coalesce_zero("sale_types", "bigint").alias("sale_types"),
    )


def transfer_report_history(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return when each statement and payment day appeared in the requested runs, and how often it was reported.

    A row is reported when it first appears, when its rounded transfer changes, and when it reappears after a gap.
    More than one report means that a department was notified of the same payment day again.
    """
    ledger = Ledger(spark, source)
    schedule = Schedule.of(ledger.runs)
    statements = get_reportable_statements(
        ledger, schedule.first_day, schedule.last_day, rules
    )
    scope = StatementScope(
        statements.select(
            "statement_no", "sale_id", "sale_no", "sale_date", "statement_date"
        )
    )
    return (
        build_report_intervals(
            scope.statements, scope.payments(ledger.payments), schedule, rules
        )
        .groupBy(*PAYMENT_DAY_KEY)
        .agg(
            F.min("opened.run_date").alias("first_run_date"),
            F.max("closed.date_before").alias("last_run_date"),
            F.sum(F.col("closed.run") - F.col("opened.run")).alias("runs_present"),
            F.count_if("is_new").alias("times_reported"),
            F.min_by("bank_transfer", "opened.run").alias("first_transfer"),
            F.max_by("bank_transfer", "opened.run").alias("last_transfer"),
        )
    )
