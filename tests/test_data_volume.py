"""Tests that the daily job avoids unnecessary shuffles and writes without changing its results."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lotledger.operators import extract as extract_module
from lotledger.operators.cells import find_new_rows
from lotledger.operators.extract import extract
from lotledger.rules import REPORT_DATE
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import REPORT_COLUMNS
from tests.support.compare import to_multiset, get_explain_plan
from tests.support.ledgers import lot, payment, make_small_tables, statement
from tests.support.settings import CLUSTER_LIKE_SETTINGS, session_settings
from tests.test_snapshots import cells, row_of


@pytest.mark.parametrize("settings", [{}, CLUSTER_LIKE_SETTINGS])
@pytest.mark.parametrize("is_materialized", [False, True])
def test_change_in_any_column_marks_row_as_new(spark, settings, is_materialized):
    num_cols = len(REPORT_COLUMNS)
    existing_rows = [
        row_of(""),
        ("ab", "c", *row_of("")[2:]),
        *(row_of(str(n)) for n in range(200)),
    ]
    new_rows = [
        ("a", "bc", *row_of("")[2:]),
        *(tuple("x" * (i == n) for i in range(num_cols)) for n in range(num_cols)),
    ] * 20
    with session_settings(spark, settings):
        current_df = materialize(
            cells(spark, existing_rows + new_rows + existing_rows).repartition(3)
        )
        assert to_multiset(
            find_new_rows(
                current_df,
                cells(spark, existing_rows * 2),
                is_materialized=is_materialized,
            )
        ) == to_multiset(new_rows)


def test_snapshot_comparison_does_not_shuffle_text_columns(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        current_df = materialize(cells(spark, [row_of("a"), row_of("b")]))
        new_rows_df = find_new_rows(current_df, current_df, is_materialized=True)
        assert "hashpartitioning" not in get_explain_plan(new_rows_df)
        assert new_rows_df.isEmpty()


@pytest.mark.parametrize(("most_lines", "shuffles"), [(1_000_000, 2), (1_000, 3)])
def test_lots_are_shuffled_once_unless_max_lines_per_lot_is_exceeded(
    spark, make_ledger, cluster_like, monkeypatch, most_lines, shuffles
):
    monkeypatch.setattr(extract_module, "MAX_LINES_PER_LOT", most_lines)
    tables = make_small_tables() | {
        "vendor_statements": [statement(n) for n in (1, 2, 3, 4)],
        "statement_payments": [payment(n, 5) for n in (1, 2, 3, 4)],
        "statement_lines": [
            (1, 0, 50),
            (2, None, 50),
            (3, 0, 0),
            *[(4, 7, 50)] * 20_000,
        ],
        "auction_lots": [lot(0, 10), lot(None, 20), lot(7, 1), lot(7, 2)],
    }
    result_df = extract(Ledger(spark, make_ledger(**tables)), REPORT_DATE).select(
        "statement_no", "net_total"
    )
    assert (
        len(
            re.findall(
                r"Arguments: hashpartitioning\(.*lot_no", get_explain_plan(result_df)
            )
        )
        == shuffles
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 10), (2, 20), (3, None), (4, 60_000)]
    )
