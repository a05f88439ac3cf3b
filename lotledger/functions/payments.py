"""Column expressions for classifying and filtering payments."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.functions.text import is_one_of
from lotledger.rules import DEFAULT_RULES, ReportRules


def payment_kind(
    pay_type: Column | str = "pay_type", rules: ReportRules = DEFAULT_RULES
) -> Column:
    """Classify a payment type as ``cheque``, ``contra``, ``untyped`` (null) or ``transfer`` (any other, even empty)."""
    return (
        F.when(F.isnull(pay_type), "untyped")
        .when(is_transfer(pay_type, rules), "transfer")
        .when(is_one_of(pay_type, rules.cheque_types), "cheque")
        .otherwise("contra")
    )


def is_transfer(
    pay_type: Column | str = "pay_type", rules: ReportRules = DEFAULT_RULES
) -> Column:
    """Check whether a payment is a bank transfer. Returns null if the payment type is null."""
    return ~is_one_of(pay_type, rules.cheque_types + rules.contra_types)


def entry_date() -> Column:
    """Return the date a payment was entered in the ledger."""
    return F.col("entered_at").cast("date")


def is_entered_by(as_of: date) -> Column:
    """Check whether a payment was entered on or before ``as_of``. Always true if ``entered_at`` is null."""
    return F.isnull("entered_at") | (entry_date() <= as_of)
