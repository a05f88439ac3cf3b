"""Tests for atomic table writes and the jobs that persist their results to these tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lotledger.operators.extract import extract
from lotledger.plans.edits import StatementStore
from lotledger.plans.orphans import ledger_orphans
from lotledger.plans.refresh import (
    ExtractStore,
    PaymentTotalsStore,
    paid_statements_refresh,
)
from lotledger.plans.totals import payment_totals
from lotledger.rules import REPORT_DATE
from lotledger.session import new_scratch_path
from lotledger.sources import tables
from lotledger.sources.ledger import Ledger
from lotledger.sources.tables import AppendTable, KeyedTable, Table
from lotledger.sources.versions import ConcurrentWriteError, VersionLog
from tests.support.compare import to_multiset, sql_rows
from tests.support.frames import create_df
from tests.support.ledgers import make_small_tables

SCHEMA = "key int, value string"


def test_merges_match_dict_semantics_across_partial_and_full_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 3)
    rng, expected = random.Random(5), {}
    table = KeyedTable(spark, str(tmp_path), ["key"])
    for batch_id in range(9):
        keys = rng.sample([None, *range(8)], 5)
        upserts = [(key, rng.choice([None, str(batch_id)])) for key in keys[:3]]
        table.merge(
            create_df(spark, upserts, SCHEMA),
            create_df(spark, [(key,) for key in keys[3:]], "key int"),
            batch=batch_id,
        )
        expected = {
            key: value
            for key, value in [*expected.items(), *upserts]
            if key not in keys[3:]
        }
        assert to_multiset(table.read()) == to_multiset(list(expected.items()))
    active_dirs = {
        Path(file.removeprefix("file://")).parent for file in table.read().inputFiles()
    }
    assert (
        set(map(Path, table.superseded()))
        == set(tmp_path.glob("*/data")) - active_dirs
        != set()
    )
    table.compact()
    assert to_multiset(table.read()) == to_multiset(list(expected.items()))
    assert table.has_batch(8) and not table.has_batch(9)


def test_failed_write_leaves_table_and_unrelated_files_unchanged(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("not the table's")
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_df(spark, [(1, "a")], SCHEMA))
    files_before = sorted(tmp_path.rglob("*"))
    failing_df = spark.range(9).select(
        F.col("id").alias("key"), F.assert_true(F.col("id") < 8, "stop").alias("value")
    )
    with pytest.raises(Exception, match="stop"):
        table.merge(failing_df)
    assert (to_multiset(table.read()), sorted(tmp_path.rglob("*"))) == (
        to_multiset([(1, "a")]),
        files_before,
    )


def test_append_is_idempotent_per_batch(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 0, 2):
        table.append(create_df(spark, [(batch_id, "a")], SCHEMA), batch_id)
    assert to_multiset(table.read()) == to_multiset([(0, "a"), (1, "a"), (2, "a")])


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    with pytest.raises(ConcurrentWriteError), version_log.draft(
        writer="slow"
    ), version_log.draft(writer="quick"):
        pass
    assert version_log.latest().notes == {"writer": "quick"}


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_clusters(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "trial")


def test_orphans_are_quarantined_with_full_record_and_link_name(
    spark, small_ledger, tmp_path
):
    ledger_orphans(spark, small_ledger, location=str(tmp_path))
    orphans_df = (
        Table(spark, str(tmp_path))
        .read()
        .select("link", "statement.statement_no", "lot.hammer_ex_vat")
    )
    expected = [
        ("statement_auction", 111, None),
        ("statement_vendor", 103, None),
        ("lot_vat_rate", None, 50),
    ]
    assert to_multiset(orphans_df) == to_multiset(expected)


def test_merging_edits_is_order_independent_and_idempotent(
    spark, messy_ledger, tmp_path
):
    ledger = Ledger(spark, messy_ledger)
    store = StatementStore(spark, str(tmp_path))
    store.start_from(ledger.statements)
    for day in (3, 1, 2, 1):
        store.merge(ledger.edits.where(F.dayofmonth("edited_at") == day))
    assert to_multiset(store.read()) == to_multiset(
        sql_rows(messy_ledger, "SELECT * FROM merged_statements")
    )


def test_incremental_payment_totals_match_full_totals_and_ignore_replays(
    spark, messy_ledger, tmp_path
):
    payments_df = Ledger(spark, messy_ledger).payments
    store = PaymentTotalsStore(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 0):
        store.add(
            payments_df.where(F.dayofmonth("entered_at") % 3 == batch_id), batch_id
        )
    assert to_multiset(store.read()) == to_multiset(payment_totals(spark, messy_ledger))
    with pytest.raises(ValueError, match="before batch 3"):
        store.add(payments_df, 4)


def test_refresh_is_idempotent(spark, messy_ledger, tmp_path):
    initial_rows = to_multiset(
        paid_statements_refresh(spark, messy_ledger, location=str(tmp_path)).drop(
            "row_state"
        )
    )
    rerun_df = paid_statements_refresh(spark, messy_ledger, location=str(tmp_path))
    assert (
        to_multiset(rerun_df.where("row_state = 'unchanged'").drop("row_state"))
        == initial_rows
        == to_multiset(rerun_df.drop("row_state"))
    )


def test_full_refresh_picks_up_dimension_table_changes(
    spark, small_ledger, make_ledger, tmp_path
):
    store = ExtractStore(spark, str(tmp_path))
    store.start_from(Ledger(spark, small_ledger), REPORT_DATE)
    updated_tables = make_small_tables()
    updated_tables["client_accounts"][2] = (12, "Park Ltd", None, None, None, "J PARK")
    del updated_tables["auctions"][2]
    ledger = Ledger(spark, make_ledger(**updated_tables))
    store.refresh(ledger, REPORT_DATE)
    assert to_multiset(store.read().drop("row_state")) == to_multiset(
        extract(ledger, REPORT_DATE)
    )
    assert to_multiset(
        store.read().where("row_state != 'unchanged'").select("statement_no")
    ) == to_multiset([(102,)])


def test_only_one_concurrent_writer_commits_a_version(spark, tmp_path):
    commit_barrier = Barrier(6)

    def try_commit(writer_id):
        with suppress(ConcurrentWriteError):
            with VersionLog(spark, str(tmp_path)).draft(writer=writer_id):
                commit_barrier.wait()
            return writer_id

    with ThreadPoolExecutor(6) as pool:
        [winner] = filter(None, pool.map(try_commit, range(1, 7)))
    version_log = VersionLog(spark, str(tmp_path))
    assert (
        version_log.count(),
        version_log.latest().notes,
        version_log.abandoned(),
    ) == (1, {"writer": winner}, [])


def get_input_dirs(df):
    return {file.rpartition("/")[0] for file in df.inputFiles()}


def test_compaction_limits_input_dirs_without_rewriting_large_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 4)
    append_table = AppendTable(spark, str(tmp_path / "appended"), order=["id"])
    keyed_table = KeyedTable(spark, str(tmp_path / "keyed"), ["id"])
    for table, write_batch in (
        (append_table, append_table.append),
        (keyed_table, keyed_table.merge),
    ):
        write_batch(spark.range(-100_000, 1), batch=0)
        base_dirs = get_input_dirs(table.read())
        for batch_id in range(1, 15):
            write_batch(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch=batch_id
            )
            assert (
                base_dirs < get_input_dirs(table.read())
                and len(get_input_dirs(table.read())) <= 5
            )
        assert table.read().where("id >= 0").agg(F.count("*"), F.sum("id")).first() == (
            15,
            105,
        )
        assert table.has_batch(14) and not table.has_batch(15)


def test_deltas_larger_than_base_trigger_full_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    for num_rows in (1, 1000, 10):
        table.merge(spark.range(num_rows))
    assert (len(get_input_dirs(table.read())), table.read().count()) == (1, 1000)
