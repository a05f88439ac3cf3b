"""The daily snapshot comparison, driven by a stream of run requests."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.operators.replay import Replay, Schedule
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import REPORT_COLUMNS
from lotledger.sources.snapshots import Baseline, write_snapshot
from lotledger.streaming.job import ForeachBatchJob

_FEED_SCHEMA = ", ".join(
    [
        "run_id bigint",
        "run_date date",
        *(f"{column} string" for column in REPORT_COLUMNS),
    ]
)


class ReportFeedJob(ForeachBatchJob):
    """Appends each requested run's new rows to a feed.

    All runs in a micro-batch share one fresh read of the ledger. Their rows are written first, then the last run's
    snapshot, and both are committed atomically. A retry therefore still sees the previous run's baseline.
    """

    follows = "report_runs"

    def __init__(
        self,
        ledger: Ledger,
        location: str | None = None,
        rules: ReportRules = DEFAULT_RULES,
    ):
        super().__init__(ledger, location, rules)
        self.baseline = Baseline(self.spark, f"{self.location}/baseline")

    def add(self, batch_df: DataFrame, batch: int) -> None:
        versions = self.baseline.versions
        if versions.has_batch(batch) or not (schedule := Schedule.of(batch_df)):
            return
        replay = Replay(self.ledger.reopened(), schedule, self.rules)
        with versions.draft(
            as_of=schedule.last_day.isoformat(), batch=batch
        ) as version:
            replay.new_rows(self.baseline.read()).write.parquet(
                versions.path(version.name, "feed")
            )
            write_snapshot(replay.last_snapshot(), version.path)

    def read(self) -> DataFrame:
        return self.baseline.versions.read_all("feed", _FEED_SCHEMA)


def incremental_feed(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Append each requested run's new rows to the feed exactly once, and return the feed.

    Each run covers the payments entered as of its run date and is compared only with the previous run, so a row
    that disappears and later reappears is emitted again.
    """
    return ReportFeedJob(Ledger(spark, source), location, rules).catch_up()
