"""Display formatting for the extract, and change detection between runs on the formatted values.

A row is identified by its 13 formatted cells. Any visible change makes it a new row; a change lost in rounding does not.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import format_payment_date, format_statement_date
from lotledger.functions.money import format_money, parse_money
from lotledger.operators.joins import Measured
from lotledger.sources.schemas import MONEY_COLUMNS, REPORT_COLUMNS


def format_report_cells(df: DataFrame) -> DataFrame:
    """Format the 13 report columns as strings, replacing nulls with empty strings. Other columns pass through."""
    formatted = {
        **{
            column: F.col(column).cast("string")
            for column in ("sale_date", "vendor_ref", "statement_no")
        },
        **{column: format_money(column) for column in MONEY_COLUMNS},
        "statement_date": format_statement_date("statement_date"),
        "pay_date": format_payment_date(
            F.col("pay_date"), df.schema["pay_date"].dataType
        ),
    }
    return df.withColumns(formatted).fillna("", list(REPORT_COLUMNS))


def find_new_rows(
    current: DataFrame, previous: DataFrame | None, *, is_materialized: bool = False
) -> DataFrame:
    """Return the ``current`` rows whose 13 cells match no ``previous`` row, or all rows if there is no previous run.

    Duplicates of a new row are all kept, and duplicates of an existing row are all dropped. Rows are compared by a
    128-bit hash of their cells, so the previous run's strings are never shuffled. If ``current`` is materialized, its
    row IDs are stable across scans, so its strings can avoid the shuffle too: a bitmap of new rows is joined back.
    """
    if previous is None:
        return current
    if not is_materialized:
        return _anti_join_previous(current, previous)
    bitmap_columns = {
        "_block": F.shiftright("_row", 6),
        "_bit": F.expr("shiftleft(1L, int(_row % 64))"),
    }
    indexed = current.withColumn("_row", F.monotonically_increasing_id()).withColumns(
        bitmap_columns
    )
    new_rows = _anti_join_previous(indexed.drop(*bitmap_columns), previous).withColumns(
        bitmap_columns
    )
    bitmap = Measured.of(
        new_rows.groupBy("_block").agg(F.bit_or("_bit").alias("_unseen"))
    )
    return (
        indexed.join(bitmap.for_join, "_block")
        .where("(_unseen & _bit) != 0")
        .select(*current.columns)
    )


def _anti_join_previous(current: DataFrame, previous: DataFrame) -> DataFrame:
    hashes = {
        "_forwards": F.xxhash64(*REPORT_COLUMNS),
        "_backwards": F.xxhash64(F.lit(1), *REPORT_COLUMNS[::-1]),
    }
    previous_hashes = previous.withColumns(hashes).select(*hashes)
    return (
        current.withColumns(hashes)
        .join(previous_hashes, list(hashes), "left_anti")
        .select(*current.columns)
    )


def parse_money_columns(df: DataFrame) -> DataFrame:
    """Parse the four formatted money columns back into numbers."""
    return df.withColumns({column: parse_money(column) for column in MONEY_COLUMNS})
