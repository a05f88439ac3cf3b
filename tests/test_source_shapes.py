"""Tests for the daily job on source schema variants: no entry timestamps, string IDs and timestamp payment dates."""

import json
import re

import pytest
from lotledger.operators.extract import extract
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import (
    ID_COLUMN_ENTITIES,
    LEDGER_TABLES,
    SchemaMismatchError,
)
from tests.support.ledgers import payment

STRING_ID_EXPRESSIONS = {name: f"concat({name}, 'A')" for name in ID_COLUMN_ENTITIES}


@pytest.fixture
def reshaped(spark, tmp_path_factory):
    """Return a function that copies a ledger, overriding columns with SQL expressions (``None`` drops the column)."""

    def copy_ledger(source, **overrides):
        output_dir = tmp_path_factory.mktemp("reshaped")
        for name in (*LEDGER_TABLES, "report_routes"):
            df = Ledger(spark, source).table(name)
            expressions = {
                column: overrides.get(column, column) for column in df.columns
            }
            projected_df = df.selectExpr(
                *(f"{expr} AS {column}" for column, expr in expressions.items() if expr)
            )
            projected_df.write.parquet(f"{output_dir}/{name}.parquet")
        return str(output_dir)

    return copy_ledger


def test_inconsistent_id_types_raise_schema_mismatch(spark, small_ledger, reshaped):
    with pytest.raises(SchemaMismatchError, match="Each vendor"):
        Ledger.as_stored(
            spark,
            reshaped(small_ledger, client_ref=STRING_ID_EXPRESSIONS["client_ref"]),
            LEDGER_TABLES,
        )
