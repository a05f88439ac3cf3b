"""Parse manually entered day-first dates and format dates for reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from lotledger.rules import DEFAULT_RULES

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
PAYMENT_DATE_WIDTH = 20

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r" (?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?"
_SLASH_DATE_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}(?:{_TIME_PATTERN})?\z"
_DASH_OR_DOT_DATE_PATTERN = rf"\A(\d\d?)([-.])(\d\d?)\2({_YEAR_PATTERN})\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_SHORT_MONTH_DATE_PATTERN = (
    rf"(?i)\A\d\d? (?:{'|'.join(name[:3] for name in MONTH_NAMES)}) {_YEAR_PATTERN}\z"
)
_LONG_MONTH_DATE_PATTERN = rf"(?i)\A\d\d? (?:{'|'.join(MONTH_NAMES)}) {_YEAR_PATTERN}\z"


def parse_uk_date(
    text: Column | str = "statement_date_text", strict: bool = False
) -> Column:
    """Parse a day-first date string. Invalid input returns null, or raises an error if ``strict``.

    After trimming spaces, the text must match ``d/m/yyyy`` (with an optional 24-hour time), ``d-m-yyyy``,
    ``d.m.yyyy``, ``d Mon yyyy``, ``d Month yyyy`` or ``yyyy-mm-dd``. The format is checked by regex before
    parsing, because a failed parse costs a JVM exception and Spark's parsers also accept other formats.
    """
    trimmed = F.trim(text)
    year_first = F.array_join(
        F.reverse(F.split(F.substring_index(trimmed, " ", 1), "/")), "-"
    )
    parsed = (
        F.when(trimmed.rlike(_SLASH_DATE_PATTERN), year_first.try_cast("date"))
        .when(
            trimmed.rlike(_DASH_OR_DOT_DATE_PATTERN),
            F.regexp_replace(trimmed, _DASH_OR_DOT_DATE_PATTERN, "$4-$3-$1").try_cast(
                "date"
            ),
        )
        .when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))
        .when(
            trimmed.rlike(_SHORT_MONTH_DATE_PATTERN),
            F.try_to_date(trimmed, "d MMM yyyy"),
        )
        .when(
            trimmed.rlike(_LONG_MONTH_DATE_PATTERN),
            F.try_to_date(trimmed, "d MMMM yyyy"),
        )
    )
    if not strict:
        return parsed
    return F.coalesce(
        parsed,
        F.when(
            trimmed.isNotNull(),
            F.raise_error(F.concat(F.lit("Unreadable date: "), trimmed)),
        ),
    )


def ends_in_month_before(
    cutoff: date, text: Column | str = "statement_date_text"
) -> Column:
    """Check, without parsing, whether the text ends in a ``/mm/yyyy`` earlier than the month of ``cutoff``.

    If a matching string is valid, ``parse_uk_date`` returns a date in that earlier month. Other strings need parsing.
    """
    has_slashes = (F.substring(text, -8, 1) == "/") & (F.substring(text, -5, 1) == "/")
    year_month = F.concat(F.substring(text, -4, 4), F.substring(text, -7, 2))
    return has_slashes & (year_month < f"{cutoff.year:04}{cutoff.month:02}")


def lookback_cutoff(
    as_of: Column | str, days: int = DEFAULT_RULES.lookback_days
) -> Column:
    """Return the exclusive lower bound on statement dates for a report on ``as_of``. Counts days, not months."""
    return F.date_sub(as_of, days)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def format_statement_date(date_col: Column | str) -> Column:
    """Format a statement date for reports, e.g. ``03 Sep 2024``."""
    return F.date_format(date_col, "dd MMM yyyy")


def format_payment_date(value: Column, data_type: DataType) -> Column:
    """Format a payment date for reports, e.g. ``2024-01-05``, or ``Jan  5 2024  9:30AM`` for timestamp types."""
    if isinstance(data_type, TimestampNTZType | TimestampType):
        date_parts = F.monthname(value), F.day(value), F.year(value)
        time_parts = (
            (F.hour(value) + 11) % 12 + 1,
            F.minute(value),
            F.when(F.hour(value) < 12, "AM").otherwise("PM"),
        )
        return F.when(
            value.isNotNull(),
            F.format_string("%s %2d %04d %2d:%02d%s", *date_parts, *time_parts),
        )
    return F.substring(value.cast("string"), 1, PAYMENT_DATE_WIDTH)
