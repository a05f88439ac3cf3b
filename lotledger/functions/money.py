"""Sum, round, format and parse monetary amounts as exact decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types for stored amounts, their sums, and amounts rounded to pennies.
AMOUNT_TYPE = "decimal(19,4)"
TOTAL_TYPE = "decimal(29,4)"
ROUNDED_AMOUNT_TYPE = "decimal(29,2)"


def coalesce_zero(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Replace null with zero and cast the amount to ``data_type``."""
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def sum_or_zero(amount: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum a group's non-null amounts, returning zero if there are none."""
    return coalesce_zero(F.sum(amount), data_type)


def split_amount(amount_sql: str) -> tuple[Column, Column]:
    """Split a stored amount, given as a SQL expression, losslessly into whole pounds and ten-thousandths of a pound.

    Spark sums and shuffles integers several times faster than decimals of more than 18 digits. Below a hundred
    billion pounds a double is accurate to four decimal places, so the split itself also avoids decimal arithmetic.
    """
    approx = f"double({amount_sql})"
    pounds = f"bigint({approx})"
    fraction = f"if(abs({approx}) < 1e11, rint(({approx} - {pounds}) * 10000), double(({amount_sql} - {pounds}) * 10000))"
    return F.expr(pounds), F.expr(f"bigint({fraction})")


def combine_amount_parts(pounds: Column, ten_thousandths: Column) -> Column:
    """Combine the summed parts from ``split_amount`` into a decimal total."""
    return (pounds + ten_thousandths * Decimal("0.0001")).cast(TOTAL_TYPE)


def round_to_pennies(amount: Column | str) -> Column:
    """Round the amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(ROUNDED_AMOUNT_TYPE)


def format_money(amount: Column | str) -> Column:
    """Format an amount for snapshots, e.g. ``-1,234.50``.

    The amount is rounded first because ``format_number`` uses half-even rounding and can output ``-0.00``.
    That function is also slow, so it is only used for amounts that need more than one thousands separator.
    """
    text = round_to_pennies(amount).cast("string")
    width = F.octet_length(text)
    digits = width - text.startswith("-").cast("int") - len(".00")
    with_comma = F.overlay(text, F.lit(","), width - len("000.00") + 1, 0)
    return (
        F.when(digits <= 3, text)
        .when(digits <= 6, with_comma)
        .otherwise(F.format_number(F.round(amount, 2), 2))
    )


def parse_money(text: Column | str) -> Column:
    """Parse a formatted snapshot amount as a decimal, returning null for an empty string."""
    return F.when(
        F.length(text) > 0, F.replace(text, F.lit(",")).cast(ROUNDED_AMOUNT_TYPE)
    )
