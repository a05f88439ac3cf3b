"""Tests for replaying report runs, checked against hand-calculated results."""

from datetime import date, timedelta
from pathlib import Path

import pytest

from lotledger.plans.backfill import report_backfill, transfer_report_history
from lotledger.streaming.feed import incremental_feed
from tests.support.compare import collect_normalized_rows, get_explain_plan
from tests.support.ledgers import payment, make_small_tables, statement, write_table

# Statement 1's transfer appears on 2 June, changes on the 3rd, nets to zero on the 5th and reappears on the 7th.
# Statement 2 is excluded until its auction on 10 June, and leaves the lookback window on the 12th.
PAYMENT_AMOUNTS_BY_DAY = {"02": 10, "03": 5, "04": "0.001", "05": "-15.001", "07": 15}
REPLAY_TABLES = {
    "auctions": make_small_tables()["auctions"],
    "vendor_statements": [statement(1, sale=3), statement(2, day="15/12/2023", sale=2)],
    "statement_payments": [
        *(
            payment(1, amount, "2024-06-02", entered=f"2024-06-{day}")
            for day, amount in PAYMENT_AMOUNTS_BY_DAY.items()
        ),
        payment(2, 7, "2024-01-01"),
    ],
}
# For each date with changes: (snapshot rows, new rows, removed rows, new transfer total, sale type count).
EXPECTED_CHANGES = {
    "2024-06-02": (1, 1, 0, 10, 1),
    "2024-06-03": (1, 1, 1, 15, 1),
    "2024-06-05": (0, 0, 1, 0, 0),
    "2024-06-07": (1, 1, 0, 15, 1),
    "2024-06-10": (2, 1, 0, 7, 1),
    "2024-06-12": (1, 0, 1, 0, 0),
}


def make_three_runs_per_day(days: int) -> list[tuple[int, str]]:
    """Return (run_id, run_date) pairs in chronological order, ending on 30 June 2024."""
    return [
        (run_id, str(date(2024, 7, 1) - timedelta(days - run_id // 3)))
        for run_id in range(3 * days)
    ]


@pytest.mark.parametrize("days", [30, 2000])
def test_replays_any_number_of_runs(worked, days):
    runs = make_three_runs_per_day(days)
    expected = []
    snapshot_size = 0
    for run_id, run_date in runs:
        metrics = (
            EXPECTED_CHANGES[run_date]
            if run_date in EXPECTED_CHANGES and run_id % 3 == 0
            else (snapshot_size, 0, 0, 0, 0)
        )
        expected.append((run_id, run_date, *metrics))
        snapshot_size = metrics[0]
    assert worked(report_backfill, **REPLAY_TABLES, report_runs=runs) == expected
    assert worked(transfer_report_history, **REPLAY_TABLES, report_runs=runs) == [
        (1, "2024-06-02", "2024-06-02", "2024-06-30", 3 * 27, 3, 10, 15),
        (2, "2024-01-01", "2024-06-10", "2024-06-11", 3 * 2, 1, 7, 7),
    ]


def test_plan_size_does_not_grow_with_run_count(spark, make_ledger):
    few_runs_plan_size, many_runs_plan_size = (
        len(
            get_explain_plan(
                transfer_report_history(
                    spark,
                    make_ledger(
                        **REPLAY_TABLES, report_runs=make_three_runs_per_day(days)
                    ),
                )
            )
        )
        for days in (9, 2000)
    )
    assert many_runs_plan_size < 1.1 * few_runs_plan_size


def test_incremental_feed_resumes_after_large_batch(spark, make_ledger, tmp_path):
    source = make_ledger(**REPLAY_TABLES, report_runs=None)
    runs = make_three_runs_per_day(2000)
    for name, batch in (("first", runs[:-71]), ("second", runs[-71:])):
        write_table(
            Path(source) / "report_runs.parquet" / f"{name}.parquet",
            "report_runs",
            batch,
        )
        feed_df = incremental_feed(spark, source, location=str(tmp_path))
    assert collect_normalized_rows(
        feed_df.select("run_id", "run_date", "statement_no", "bank_transfer")
    ) == [
        (5913, "2024-06-02", "1", "10.00"),
        (5916, "2024-06-03", "1", "15.00"),
        (5928, "2024-06-07", "1", "15.00"),
        (5937, "2024-06-10", "2", "7.00"),
    ]
