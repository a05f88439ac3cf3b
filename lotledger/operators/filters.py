"""The four conditions under which the report shows a statement's payments of one day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import lookback_cutoff, parse_uk_date
from lotledger.functions.text import is_one_of
from lotledger.rules import DEFAULT_RULES, ReportRules


def with_statement_date(statements: DataFrame) -> DataFrame:
    """Add ``statement_date``, which is null where the typed text names no date.

    Exploding a one-element array parses each text once. As a plain column, the parse would be copied into
    every filter on the date.
    """
    return statements.withColumn(
        "statement_date", F.explode_outer(F.array(parse_uk_date()))
    )


def has_positive_total() -> Column:
    """The statement owes the vendor something."""
    return F.col("total") > 0


def is_standing_sale(rules: ReportRules = DEFAULT_RULES) -> Column:
    """The auction sells all year, whatever its date."""
    return is_one_of("sale_no", rules.standing_sales)


def is_sale_held(as_of: date, rules: ReportRules = DEFAULT_RULES) -> Column:
    """The auction has taken place by ``as_of``, or is a standing one."""
    return (F.col("sale_date") <= as_of) | is_standing_sale(rules)


def is_within_lookback(as_of: date, rules: ReportRules = DEFAULT_RULES) -> Column:
    """The statement is dated after the lookback's cutoff. There is no upper bound."""
    return F.col("statement_date") > lookback_cutoff(F.lit(as_of), rules.lookback_days)


def has_bank_transfer() -> Column:
    """The day's transfers do not cancel out. A negative total counts."""
    return F.col("bank_transfer") != 0


def filter_payable_statements(statements: DataFrame) -> DataFrame:
    """The statements that owe the vendor something and have a readable date, with ``statement_date``."""
    return with_statement_date(statements.where(has_positive_total())).where(
        F.col("statement_date").isNotNull()
    )
