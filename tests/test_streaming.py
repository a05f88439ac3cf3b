"""Tests that streaming jobs match their batch results regardless of arrival order, batch boundaries or restarts."""

import itertools
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from lotledger.crosscheck import crosscheck_sql
from lotledger.sources.ledger import Ledger
from lotledger.sources.versions import Folder
from lotledger.streaming.alerts import (
    OverpaymentAlertsJob,
    QuickReversalsJob,
    overpayment_alerts_stream,
    quick_reversals_stream,
)
from lotledger.streaming.balances import VendorBalancesJob, vendor_balance_stream
from lotledger.streaming.feed import ReportFeedJob, incremental_feed
from lotledger.streaming.intake import PaymentIngestionJob, payment_intake_stream
from lotledger.streaming.running_totals import (
    PaymentTotalsJob,
    TransferWindowsJob,
    payment_totals_stream,
    transfer_windows_stream,
)
from tests.support.compare import (
    assert_matches_sql,
    to_multiset,
    collect_normalized_rows,
)
from tests.support.ledgers import (
    make_edge_case_tables,
    payment,
    make_small_tables,
    write_table,
)

STREAMS = {
    ReportFeedJob: incremental_feed,
    PaymentIngestionJob: payment_intake_stream,
    PaymentTotalsJob: payment_totals_stream,
    TransferWindowsJob: transfer_windows_stream,
    VendorBalancesJob: vendor_balance_stream,
    OverpaymentAlertsJob: overpayment_alerts_stream,
    QuickReversalsJob: quick_reversals_stream,
}


class StreamHarness:
    """Run a streaming job against a ledger, writing its source table one file at a time."""

    def __init__(self, spark, job_class, source, location):
        self.source = source
        self.new_job = lambda: job_class(Ledger(spark, source), str(location))
        self.table = job_class.follows
        self.numbers = itertools.count()

    def deliver(self, rows):
        file_index = next(self.numbers)
        path = Path(self.source) / f"{self.table}.parquet" / f"{file_index}.parquet"
        write_table(path, self.table, rows)
        os.utime(path, (1_700_000_000 + file_index,) * 2)
        return self

    def catch_up(self):
        return self.new_job().catch_up(files_per_batch=1)


@pytest.fixture
def trial(spark, make_ledger, tmp_path):
    return lambda job_class, tables: StreamHarness(
        spark, job_class, make_ledger(**{**tables, job_class.follows: None}), tmp_path
    )


def crash_at_next_commit(patch, after_commit):
    original_claim = Folder.claim

    def failing_claim(folder, name, record):
        if after_commit:
            original_claim(folder, name, record)
        raise OSError("stop made up for the test")

    patch.setattr(Folder, "claim", failing_claim)


@pytest.mark.parametrize("job", STREAMS)
def test_stream_matches_batch_result_after_crashes_and_restarts(
    trial, monkeypatch, job
):
    tables = make_edge_case_tables()
    rows = tables[job.follows]
    if job is ReportFeedJob:
        rows = sorted(rows, key=lambda run: run[::-1])
    split_points = len(rows) * 2 // 7, len(rows) * 4 // 7
    harness = trial(job, tables)
    harness.deliver(rows[: split_points[0]]).catch_up()
    for after_commit, batch in (
        (True, rows[split_points[0] : split_points[1]]),
        (False, rows[split_points[1] :]),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stop made up"
        ):
            crash_at_next_commit(patch, after_commit)
            harness.deliver(batch).catch_up()
    assert_matches_sql(
        harness.deliver([]).catch_up(), harness.source, crosscheck_sql(STREAMS[job])
    )


def test_ingestion_preserves_all_rows_unchanged(trial):
    tables = make_edge_case_tables()
    harness = trial(PaymentIngestionJob, tables).deliver(tables["statement_payments"])
    harness.catch_up()
    job = harness.new_job()
    assert to_multiset(job.accepted()) + to_multiset(
        job.quarantine().drop("status")
    ) == to_multiset(job.ledger.payments)


def test_late_payments_update_then_retract_alert(trial):
    def make_payment(amount, day):
        return 102, None, None, amount, f"2024-06-{day}T00:00"

    harness = trial(OverpaymentAlertsJob, make_small_tables())
    batches = [
        [make_payment(90, 10), make_payment(5, 20)],
        [make_payment(1, 15), make_payment(-50, 25)],
        [make_payment(-6, 12)],
    ]
    alerts = [
        [
            (row.alert_at.day, row.paid_final)
            for row in harness.deliver(batch).catch_up().collect()
        ]
        for batch in batches
    ]
    assert alerts == [[(20, 95)], [(15, 46)], []]


def test_vendor_balance_is_removed_when_no_statements_remain(trial):
    reassignment = (2, "2024-07-02T00:00", False, 101, 1, 12, None, 500, 7, None, 0, 0)
    stale_delete = (1, "2024-07-01T00:00", True, 101, *[None] * 8)
    harness = (
        trial(VendorBalancesJob, make_small_tables())
        .deliver([reassignment])
        .deliver([stale_delete, reassignment])
    )
    assert to_multiset(
        harness.catch_up().where("vendor_ref IN (11, 12)")
    ) == to_multiset([(12, 2, 1, 590, 7)])


def test_batch_reads_only_stored_events_near_its_event_times(trial):
    days = ["2023-01-01", "2023-01-02", "2023-09-09", "2024-06-04", "2024-06-05"]
    initial_payments = [
        payment(statement_no, (-1) ** n, day)
        for n, day in enumerate(days)
        for statement_no in (1, 2)
    ]
    harness = trial(QuickReversalsJob, {}).deliver(initial_payments)
    harness.catch_up()
    job = harness.new_job()
    oldest_and_newest_df = job.events.read().where(
        "statement_no = 1 AND amount > 0 AND month(entered_at) != 9"
    )
    nearby_events = collect_normalized_rows(
        job.earlier_events(oldest_and_newest_df).select("statement_no", "entered_at")
    )
    assert nearby_events == [(1, day) for day in days if day != "2023-09-09"]

    late_payments = [
        payment(1, 1, "2022-12-31"),
        payment(1, -1, "2024-06-07"),
        initial_payments[0],
    ]
    assert collect_normalized_rows(
        harness.deliver(late_payments)
        .catch_up()
        .where("statement_no = 1")
        .select("paid_at", "reversed_at")
    ) == [
        ("2022-12-31", "2023-01-02"),
        ("2023-01-01", "2023-01-02"),
        ("2024-06-05", "2024-06-07"),
    ]
