"""Helpers for comparing results regardless of row order."""

from collections import Counter
from configparser import ConfigParser
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb

from lotledger.crosscheck import with_ledger_ctes
from lotledger.sources.schemas import SCHEMAS

RESULT_SCHEMAS = ConfigParser()
RESULT_SCHEMAS.read_string(Path(__file__).with_name("result_shapes.ini").read_text())


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Convert a DataFrame or list of rows to a Counter of tuples."""
    return Counter(
        map(_to_hashable, rows if isinstance(rows, list) else rows.collect())
    )


def _normalize_value(value):
    if isinstance(value, tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, date):
        return value.isoformat().removesuffix("T00:00:00")
    return float(value) if isinstance(value, Decimal) else value


def collect_normalized_rows(df) -> list[tuple]:
    """Collect sorted rows (nulls first), with decimals as floats and dates as ISO strings to simplify test literals."""
    rows = (_normalize_value(_to_hashable(row)) for row in df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(source_dir, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the ledger in ``source_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def sql_rows(source_dir, query: str) -> list[tuple]:
    """Run a query with the shared ledger CTEs in scope and return its rows."""
    return run_sql(source_dir, with_ledger_ctes(query))[1]


def assert_schema_and_unique_keys(job_name: str, df, rows: Counter) -> None:
    """Assert that ``df`` matches the job's expected schema and that any declared key is unique in ``rows``."""
    schema_spec = RESULT_SCHEMAS[job_name]
    assert ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes) == " ".join(
        schema_spec["columns"].split()
    )
    if "key" in schema_spec:
        key_indices = [
            df.columns.index(name) for name in schema_spec["key"].split(", ")
        ]
        assert (
            len({tuple(row[index] for index in key_indices) for row in rows})
            == rows.total()
        )


def assert_matches_sql(df, source_dir, sql: str) -> Counter:
    """Assert that ``df`` matches the DuckDB result of ``sql`` and return its rows as a multiset for further checks."""
    columns, rows = run_sql(source_dir, sql)
    assert df.columns == columns
    actual = to_multiset(df)
    expected = to_multiset(rows)
    assert (
        list((actual - expected).items())[:3],
        list((expected - actual).items())[:3],
    ) == ([], [])
    return actual


def get_explain_plan(df) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
