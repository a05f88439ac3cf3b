"""The auction house's business rules and default job dates."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

# Amounts may include fractions of a penny; anything up to half a penny is treated as zero.
HALF_PENNY = Decimal("0.005")

LEDGER_START = date(2023, 1, 1)
TRAINING_END = date(2024, 3, 1)
PREVIOUS_REPORT_DATE = date(2024, 5, 31)
REPORT_DATE = date(2024, 6, 30)
NEXT_REPORT_DATE = date(2024, 7, 7)


@dataclass(frozen=True)
class ReportRules:
    """Report criteria for recent statements, held sales, sold lots, bank transfers and payment holds."""

    lookback_days: int = 180
    # Sale numbers of auctions that are dated far in the future but run all year.
    standing_sales: tuple[str, ...] = ("TO010100", "PM281299")
    min_hammer: Decimal = HALF_PENNY
    # Payment types that are not bank transfers.
    cheque_types: tuple[str, ...] = ("cheque",)
    contra_types: tuple[str, ...] = ("contra", "xko")
    # Phrases that staff use in statement notes to hold or release a payment. The last match takes precedence.
    hold_wordings: tuple[str, ...] = (
        "hold",
        "withhold",
        "withheld",
        "payment held",
        "stop payment",
        "do not pay",
    )
    release_wordings: tuple[str, ...] = (
        "hold lifted",
        "hold released",
        "hold removed",
        "release hold",
        "off hold",
        "no hold",
        "not on hold",
        "no longer on hold",
        "do not hold",
        "do not withhold",
    )


DEFAULT_RULES = ReportRules()
