"""Tests that the models outperform naive baselines on holdout data without data leakage."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from lotledger.models.anomalies import payment_anomaly_scores
from lotledger.models.commission import commission_model
from lotledger.models.forecast import transfer_forecast
from lotledger.models.late_payments import late_payment_model
from lotledger.models.segments import vendor_segments
from lotledger.rules import TRAINING_END
from tests.support.compare import to_multiset, sql_rows
from tests.support.ledgers import read_tables

LATENESS_SQL = """
    SELECT statement_no, statement_date, NOT EXISTS (
        SELECT 1 FROM payments WHERE statement_no = s.statement_no AND amount > 0 AND pay_date <= statement_date + 14
    ) FROM statements s WHERE total > 0 AND statement_date <= DATE '2024-05-31'"""
CHARGED_LOTS_SQL = """
    SELECT DISTINCT sale_id, lot_no, hammer_ex_vat, commission_ex_vat, sale_date < DATE '2024-03-01'
    FROM auction_lots JOIN auctions USING (sale_id)
    WHERE hammer_ex_vat > 0.005 AND commission_ex_vat IS NOT NULL AND sale_date IS NOT NULL"""
VENDOR_FEATURES_SQL = """
    SELECT vendor_ref, ln(count(*)), ln(1 + avg(total)), coalesce(sum(by_transfer) / sum(entries), 0),
        count(*) FILTER (left_to_pay > 0) / count(*)
    FROM vendor_statements LEFT JOIN (
        SELECT statement_no, count(*) AS entries, count(*) FILTER (pay_kind = 'transfer') AS by_transfer
        FROM payments GROUP BY statement_no
    ) USING (statement_no)
    WHERE total > 0 AND vendor_ref IS NOT NULL GROUP BY vendor_ref"""


@pytest.fixture(params=["messy", "small", "empty"])
def odd_source(request, messy_ledger, small_ledger, make_ledger):
    return {"messy": messy_ledger, "small": small_ledger, "empty": make_ledger()}[
        request.param
    ]


def run_and_check_late_predictions(spark, source):
    rows = late_payment_model(spark, source).collect()
    outcomes = sql_rows(source, LATENESS_SQL)
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        [row for row in outcomes if row[1] >= TRAINING_END]
    )
    assert all(0 <= row.late_probability <= 1 for row in rows)
    return rows, [
        is_late
        for _, statement_date, is_late in outcomes
        if statement_date < TRAINING_END
    ]


def test_late_payment_model_beats_baseline_without_data_leakage(
    spark, test_data, make_ledger
):
    rows, training_labels = run_and_check_late_predictions(
        spark, str(test_data / "sf0.01")
    )
    labels, predicted = np.array([row[2:] for row in rows]).T
    assert np.mean((predicted - labels) ** 2) <= 0.85 * np.mean(
        (np.mean(training_labels) - labels) ** 2
    )

    tables = read_tables(test_data / "sf0.01")
    holdout_predictions = {row.statement_no: row.late_probability for row in rows}
    tables["statement_payments"] = [
        row for row in tables["statement_payments"] if row[0] not in holdout_predictions
    ]
    tables["vendor_statements"] = [
        (*row[:5], None, *row[6:]) for row in tables["vendor_statements"]
    ]
    rerun_df = late_payment_model(spark, make_ledger(**tables))
    assert (
        dict(rerun_df.select("statement_no", "late_probability").collect())
        == holdout_predictions
    )


def test_late_payment_model_handles_edge_case_ledgers(spark, odd_source):
    run_and_check_late_predictions(spark, odd_source)


def run_and_check_commissions(spark, source):
    rows = commission_model(spark, source).collect()
    lots = sql_rows(source, CHARGED_LOTS_SQL)
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        [lot[:4] for lot in lots if not lot[4]]
    )
    assert all(math.isfinite(row.expected_commission) for row in rows)
    return rows, [lot[2:4] for lot in lots if lot[4]]


def test_commission_model_beats_baseline_without_data_leakage(
    spark, test_data, make_ledger
):
    rows, training_rows = run_and_check_commissions(spark, str(test_data / "sf0.01"))
    hammer, actual, predicted = np.array([row[2:] for row in rows], dtype=float).T
    total_hammer, total_commission = np.array(training_rows, dtype=float).sum(axis=0)
    assert (
        np.abs(predicted - actual).mean()
        <= 0.75 * np.abs(hammer * total_commission / total_hammer - actual).mean()
    )

    tables = read_tables(test_data / "sf0.01")
    holdout_sale_ids = {row.sale_id for row in rows}
    tables["auction_lots"] = [
        (
            (*lot[:4], lot[4] and lot[4] * 3, 0, lot[6])
            if lot[0] in holdout_sale_ids
            else lot
        )
        for lot in tables["auction_lots"]
    ]
    rerun_df = commission_model(spark, make_ledger(**tables)).drop("commission_ex_vat")
    assert to_multiset(rerun_df) == to_multiset([(*row[:3], row[4]) for row in rows])


def test_commission_model_recovers_known_fee_schedule(spark, make_ledger):
    auctions = [
        (1, "AA1", "2024-01-01"),
        (2, "BB1", "2024-01-01"),
        (3, "AA2", "2024-04-01"),
        (4, "BB2", "2024-04-01"),
    ]
    statements, lines, lots = [], [], []
    for sale_id, sale_no, _ in auctions:
        for vendor, factor in enumerate([1, 1, 0.5]):
            statement_no = 10 * sale_id + vendor
            statements.append((statement_no, sale_id, vendor, *[None] * 6))
            for lot_no, hammer in enumerate([10, 20, 1000, 3000, 7000], 100 * vendor):
                lines.append((statement_no, lot_no, hammer))
                fee = max(5, hammer * factor / (10 if "AA" in sale_no else 5))
                lots.append((sale_id, lot_no, hammer, 0, fee, 0, 1))
    source = make_ledger(
        auctions=auctions,
        vendor_statements=statements,
        statement_lines=lines,
        auction_lots=lots,
    )
    rows = commission_model(spark, source).collect()
    assert [row.expected_commission for row in rows] == pytest.approx(
        [float(row.commission_ex_vat) for row in rows]
    )


@pytest.mark.parametrize("rate", [12.5, -0.25, 0.00002])
def test_commission_model_recovers_extreme_and_negative_rates(spark, make_ledger, rate):
    auctions = [(1, "AA1", "2024-01-01"), (2, "AA2", "2024-04-01")]
    lots = [
        (sale_id, n, n * 1000, 0, round(n * 1000 * rate, 4), 0, 1)
        for sale_id in (1, 2)
        for n in (1, 2, 3)
    ]
    rows = sorted(
        commission_model(
            spark, make_ledger(auctions=auctions, auction_lots=lots)
        ).collect()
    )
    assert [row.expected_commission for row in rows] == pytest.approx(
        [n * 1000 * rate for n in (1, 2, 3)]
    )


def test_commission_model_handles_edge_case_ledgers(spark, odd_source):
    run_and_check_commissions(spark, odd_source)


def run_and_check_forecast(spark, source):
    rows = sorted(transfer_forecast(spark, source).collect())
    daily_totals = dict(
        sql_rows(
            source, "SELECT pay_date, sum(amount) FROM transfers GROUP BY pay_date"
        )
    )
    days = [date(2024, 6, day) for day in range(1, 29)]
    assert [row[:2] for row in rows] == [
        (day, daily_totals.get(day) or 0) for day in days
    ]
    assert all(math.isfinite(row.forecast) for row in rows)
    return rows


def test_forecast_beats_constant_baseline(spark, test_data):
    source = str(test_data / "sf0.1")
    actual, forecast = np.array(
        [row[1:] for row in run_and_check_forecast(spark, source)], dtype=float
    ).T
    [(baseline,)] = sql_rows(
        source,
        """SELECT sum(amount) / 28 FROM transfers
           WHERE entry_date < DATE '2024-06-01' AND pay_date BETWEEN DATE '2024-05-04' AND DATE '2024-05-31'""",
    )
    assert (
        np.abs(forecast - actual).mean()
        <= 0.8 * np.abs(float(baseline) - actual).mean()
    )


def test_forecast_ignores_payments_entered_after_cutoff(spark, test_data, make_ledger):
    payments = read_tables(test_data / "sf0.01")["statement_payments"]
    pre_cutoff_source = make_ledger(
        statement_payments=[row for row in payments if row[4] < datetime(2024, 6, 1)]
    )
    forecasts = (
        transfer_forecast(spark, source).drop("actual")
        for source in (str(test_data / "sf0.01"), pre_cutoff_source)
    )
    assert to_multiset(next(forecasts)) == to_multiset(next(forecasts))


def test_forecast_fits_weekday_seasonality_on_full_history_and_level_on_recent_weeks(
    spark, make_ledger
):
    daily_totals = {
        "2020-01-06": 1,
        "2020-01-13": 1,
        "2024-05-21": 900,
        "2024-05-28": 100,
    }
    source = make_ledger(
        statement_payments=[
            (1, day, "bacs", amount, day) for day, amount in daily_totals.items()
        ]
    )
    for level_weeks, level in ((1, 100), (2, 500)):
        rows = sorted(
            transfer_forecast(
                spark, source, horizon_days=5, level_weeks=level_weeks
            ).collect()
        )
        assert [row.forecast for row in rows] == [0, 0, level / 2, level / 2, 0]


def test_forecast_handles_edge_case_ledgers(spark, odd_source):
    run_and_check_forecast(spark, odd_source)


def run_and_check_segments(spark, source):
    rows = np.array(sorted(vendor_segments(spark, source).collect())).reshape(-1, 6)
    assert rows[:, :5] == pytest.approx(
        np.array(sorted(sql_rows(source, VENDOR_FEATURES_SQL))).reshape(-1, 5)
    )
    assert set(rows[:, 5]) <= set(range(5))
    return rows[:, 1:5], rows[:, 5].astype(int)


def test_segments_have_low_within_cluster_variance(spark, test_data):
    features, segments = run_and_check_segments(spark, str(test_data / "sf0.01"))
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        )
        >= 0.9
    )
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.55 * (
        scaled_features**2
    ).sum()


def test_segmentation_handles_edge_case_ledgers(spark, odd_source):
    run_and_check_segments(spark, odd_source)


def run_and_check_ranking(spark, source):
    rows = payment_anomaly_scores(spark, source).collect()
    ranked_transfers = [
        (r.statement_no, r.pay_date, r.pay_type, r.amount, r.entered_at)
        for r in rows
        for _ in range(r.copies)
    ]
    assert to_multiset(ranked_transfers) == to_multiset(
        sql_rows(source, "SELECT * EXCLUDE (entry_date, pay_kind) FROM transfers")
    )
    assert [row.review_rank for row in rows] == list(range(1, len(rows) + 1))
    assert [row.anomaly_score for row in rows] == sorted(
        (row.anomaly_score for row in rows), reverse=True
    )
    return rows


def test_injected_fraudulent_payments_rank_near_top(spark, test_data, make_ledger):
    tables = read_tables(test_data / "sf0.01")
    normal_payments = [
        row
        for row in tables["statement_payments"]
        if None not in row and row[2] == "bacs" and row[3] > 0
    ]
    # Inject synthetic fraud: amounts inflated 100x, and duplicates entered at night months later.
    inflated_payments = [
        (*row[:3], row[3] * 100, row[4] + timedelta(microseconds=1))
        for row in normal_payments[::200]
    ]
    off_hours_duplicates = [
        (*row[:4], row[4].replace(hour=3, microsecond=1) + timedelta(days=200))
        for row in normal_payments[7::200]
    ]
    tables["statement_payments"] += inflated_payments + off_hours_duplicates
    rows = run_and_check_ranking(spark, make_ledger(**tables))
    ranks = [row.review_rank for row in rows if row.entered_at.microsecond == 1]
    assert len(ranks) == len(inflated_payments + off_hours_duplicates)
    assert np.mean(np.array(ranks) <= 0.1 * len(rows)) >= 0.9


def test_anomaly_scoring_handles_edge_case_ledgers(spark, odd_source):
    run_and_check_ranking(spark, odd_source)
