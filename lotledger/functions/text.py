"""Clean and compare manually entered text. "Space" means U+0020 only, unless stated otherwise."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotledger.rules import DEFAULT_RULES, ReportRules

SALE_TYPE_LENGTH = 2


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def trim_or_empty(text: Column | str) -> Column:
    """Trim leading and trailing spaces, replacing null with an empty string."""
    return F.trim(coalesce_empty(text))


def clean_notes(text: Column | str) -> Column:
    """Flatten notes to one line by removing line feeds and replacing each carriage return with a space."""
    return F.replace(F.replace(text, F.lit("\n")), F.lit("\r"), F.lit(" "))


def is_on_hold(
    notes: Column | str = "notes", rules: ReportRules = DEFAULT_RULES
) -> Column:
    """Check whether a statement's payment is on hold: its notes contain a hold phrase with no later release phrase."""
    since_release = F.regexp_replace(
        coalesce_empty(notes),
        rf"(?is)\A.*{_build_phrase_pattern(rules.release_wordings)}",
        "",
    )
    return since_release.rlike(f"(?i){_build_phrase_pattern(rules.hold_wordings)}")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    alternatives = "|".join(
        r"\s+".join(map(re.escape, phrase.split())) for phrase in phrases
    )
    return rf"\b(?:{alternatives or '(?!)'})\b"


def is_one_of(text: Column | str, values: Sequence[str]) -> Column:
    """Check whether the text is in ``values``, ignoring case and trailing spaces to match the ledger database."""
    alternatives = "|".join(map(re.escape, values)) if values else "(?!)"
    return F.rlike(text, F.lit(rf"(?iu)\A(?:{alternatives}) *\z"))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for matching: lowercase, collapse spaces, tabs and newlines, and trim. Returns null if empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " ")), F.lit("")
    )


def account_name(
    company: Column | str = "company_name",
    title: Column | str = "title",
    first_name: Column | str = "first_name",
    surname: Column | str = "surname",
) -> Column:
    """Return the company name or, if blank, the person's full name. The full name is null if any part is null."""
    company_name = trim_or_empty(company)
    space = F.lit(" ")
    full_name = F.trim(F.concat(title, space, first_name, space, surname))
    return F.when(company_name == "", full_name).otherwise(company_name)


def sale_type(sale_no: Column | str = "sale_no") -> Column:
    """Extract the department prefix from a sale number, preserving case. Returns an empty string for null."""
    return F.substring(coalesce_empty(sale_no), 1, SALE_TYPE_LENGTH)
