"""Tests for writing, reading and comparing snapshots. The edge-case cell values are synthetic."""

import csv
import io

import pytest
from hypothesis import strategies as st

from lotledger.operators.cells import find_new_rows
from lotledger.sources.schemas import REPORT_COLUMNS
from tests.support.compare import to_multiset
from tests.support.frames import create_df

CSV_EDGE_CASES = [
    " a ",
    "",
    "NULL",
    "a,b",
    '"',
    '""',
    '\\"',
    "\\",
    "x\ny",
    "x\r\ny",
    "\r",
    "#é👍",
    "\ufeff\x00",
]
cell = st.text(
    st.sampled_from(' ,"\\\r\n\t#a') | st.characters(codec="utf-8"), max_size=6
)


def cells(spark, rows):
    return create_df(
        spark, rows, ", ".join(f"{column} string" for column in REPORT_COLUMNS)
    )


def row_of(text):
    return (text,) * len(REPORT_COLUMNS)


def test_find_new_rows_keeps_new_duplicates_and_excludes_existing_rows(spark):
    current_df = cells(spark, list(map(row_of, ["a", "a", "b", "b", "A", "a "])))
    assert to_multiset(
        find_new_rows(current_df, cells(spark, [row_of("a")]))
    ) == to_multiset(list(map(row_of, ["b", "b", "A", "a "])))
    assert find_new_rows(current_df, current_df).isEmpty()
    assert to_multiset(find_new_rows(current_df, None)) == to_multiset(current_df)
