"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from lotledger.operators.extract import extract, get_reportable_statements
from lotledger.operators.joins import (
    MAX_BROADCAST_BYTES_SETTING,
    KeyFilter,
    broadcast_if_small,
    join_lookup,
    within_key_ranges,
)
from lotledger.plans.departments import top_vendors
from lotledger.plans.reports import master_report
from lotledger.plans.totals import vat_liability_split
from lotledger.rules import REPORT_DATE
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import AppendTable, KeyedTable
from lotledger.streaming.running_totals import ROCKSDB_STATE_SETTINGS, PaymentTotalsJob
from tests.support.compare import get_explain_plan
from tests.support.frames import create_df
from tests.support.settings import session_settings

LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_to_aggregated_lookup_splits_skewed_partition(spark, how):
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id)")
    )
    lookup_df = skewed_df.where("key % 3 = 0").groupBy("key").count()
    with session_settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        result_df = (
            join_lookup(skewed_df, lookup_df, ["key"], how).groupBy("key").sum("id")
        )
        result_df.collect()
        assert "skew=true" in get_explain_plan(result_df)


def test_broadcasts_only_tables_within_size_threshold(spark):
    wide_row_df = spark.range(1).withColumn("notes", F.lit("x" * 80))
    with session_settings(
        spark, {**LOW_SKEW_THRESHOLD_SETTINGS, MAX_BROADCAST_BYTES_SETTING: "80"}
    ):
        tables = map(
            broadcast_if_small, [spark.range(10), spark.range(11), wide_row_df]
        )
        assert [
            "Broadcast" in get_explain_plan(spark.range(99).join(table, "id"))
            for table in tables
        ] == [True, False, False]


def test_filters_are_pushed_down_and_dates_are_parsed_once(spark, small_ledger):
    plan = get_explain_plan(
        get_reportable_statements(Ledger(spark, small_ledger), REPORT_DATE, REPORT_DATE)
    )
    assert "GreaterThan(total,0.0000)" in plan
    assert plan.count("January") == 1


def test_large_extract_pushes_down_key_range_filters(spark, small_ledger, cluster_like):
    pushed_filters = "".join(
        re.findall(
            "PushedFilters.*",
            get_explain_plan(extract(Ledger(spark, small_ledger), REPORT_DATE)),
        )
    )
    assert pushed_filters.count("GreaterThanOrEqual(statement_no,100)") == 2
    assert "LessThanOrEqual(sale_id,5)" in pushed_filters


@pytest.mark.parametrize("outliers", [[], [-(2**63), 2**63 - 1]])
def test_key_ranges_include_all_keys_and_exclude_large_gaps(spark, outliers):
    keys = [
        1,
        *range(10**6, 10**6 + 900, 3),
        *(2**power for power in range(21, 62)),
        *outliers,
    ]
    keys_df = create_df(spark, [(key,) for key in [None, *keys]], "key bigint")
    probe_df = create_df(
        spark, [(key,) for key in [*keys, 3 * 2**59, 3 * 2**55]], "key bigint"
    )
    assert [
        row.key for row in probe_df.where(within_key_ranges(keys_df, "key")).collect()
    ] == keys
    assert probe_df.where(within_key_ranges(keys_df.limit(0), "key")).isEmpty()


def test_scans_prune_unused_columns(spark, small_ledger):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_explain_plan(vat_liability_split(spark, small_ledger)),
    )
    assert sorted(re.findall(r"(\w+):", scan) for scan in scans) == [
        ["sale_id", "lot_no", "hammer_ex_vat", "hammer_vat"],
        ["statement_no", "lot_no", "hammer"],
        ["statement_no", "sale_id"],
    ]


def test_rank_limit_is_applied_before_shuffle(spark, small_ledger):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_explain_plan(top_vendors(spark, small_ledger)),
    )


def test_streaming_uses_rocksdb_state_store_without_changing_session_settings(
    spark, small_ledger
):
    query = PaymentTotalsJob(Ledger(spark, small_ledger)).start(availableNow=True)
    query.awaitTermination()
    assert any(
        metric.startswith("rocksdb")
        for metric in query.lastProgress.stateOperators[0].customMetrics
    )
    assert [spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS] == [None, None]


def test_batch_key_filter_is_pushed_down_to_every_scan(spark, small_ledger, tmp_path):
    ledger = Ledger(spark, small_ledger)
    state_table = KeyedTable(spark, str(tmp_path / "states"), ["statement_no"])
    history_table = AppendTable(
        spark, str(tmp_path / "history"), order=["statement_no"]
    )
    for batch_id in range(3):
        state_table.merge(ledger.statements)
        history_table.append(ledger.payments, batch_id)
    key_filter = KeyFilter(
        create_df(spark, [(101,), (109,), (None,)], "statement_no bigint"),
        "statement_no",
    )
    for df in (
        key_filter.pick(ledger.statements),
        key_filter.pick(history_table.read()),
        state_table.read(key_filter),
    ):
        scans = re.findall("PushedFilters.*", get_explain_plan(df))
        assert len(scans) == get_explain_plan(df).count("ReadSchema")
        assert all("LessThanOrEqual(statement_no,101)" in scan for scan in scans)
        assert {row.statement_no for row in df.collect()} == {101, 109}


def test_master_report_stays_within_spark_job_limit(spark, small_ledger):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "master")
    try:
        master_report(spark, small_ledger)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("master")) <= 30
