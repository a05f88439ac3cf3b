"""Run stored, parameterized Spark SQL queries against the ledger."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from importlib import resources
from string import Formatter
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lotledger.functions.text import sale_type
from lotledger.operators.filters import is_standing_sale, with_statement_date
from lotledger.operators.payments import daily_transfers
from lotledger.rules import DEFAULT_RULES, REPORT_DATE, ReportRules
from lotledger.sources.ledger import Ledger


def run_parameterized_query(
    ledger: Ledger,
    query: str,
    args: dict[str, Any] | list[Any],
    *,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Run ``query`` with ``args`` bound to its ``:name`` or ``?`` markers. The query defines the output columns.

    Reference tables as ``{table_name}``. Statements gain a ``statement_date`` column, auctions gain
    ``sale_type`` and ``is_standing``, and ``{daily_transfers}`` provides transfer totals per statement and day.
    Escape literal braces by doubling them.
    """
    auction_columns = {"sale_type": sale_type(), "is_standing": is_standing_sale(rules)}
    view_builders = {
        "vendor_statements": lambda: with_statement_date(ledger.statements),
        "auctions": lambda: ledger.auctions.withColumns(auction_columns),
        "daily_transfers": lambda: daily_transfers(ledger.payments, rules),
    }
    table_names = {name for _, name, _, _ in Formatter().parse(query) if name}
    views = {
        name: view_builders[name]() if name in view_builders else ledger.table(name)
        for name in table_names
    }
    return ledger.spark.sql(query, args=args, **views)


def lookback_query(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    lookbacks: Sequence[int] = (30, 180, 365),
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize paid statements by sale type, running the stored query once per lookback cutoff."""
    ledger = Ledger(spark, source)
    query = (
        resources.files(__package__) / "stored" / "paid_by_sale_type.sql"
    ).read_text("utf-8")
    param_sets = (
        {"as_of": as_of, "cutoff": as_of - timedelta(days=days)} for days in lookbacks
    )
    return reduce(
        DataFrame.union,
        (
            run_parameterized_query(ledger, query, params, rules=rules)
            for params in param_sets
        ),
    )
