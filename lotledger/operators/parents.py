"""Joins that enrich ledger rows with auction, vendor, statement and VAT rate attributes.

Every parent table has one row per key, so these joins never duplicate rows. None forces a broadcast: Spark
broadcasts a parent table if its files are small, and otherwise shuffles and splits any skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import account_name, coalesce_empty, sale_type


def join_sale(statements: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add ``sale_no`` and ``sale_date``; both are null for an unknown auction."""
    return statements.join(auctions, "sale_id", "left")


def join_sale_type(df: DataFrame, auctions: DataFrame) -> DataFrame:
    """Add the ``sale_type`` of each row's ``sale_id``; it is empty for an unknown auction."""
    return (
        join_sale(df, auctions)
        .withColumn("sale_type", sale_type())
        .drop("sale_no", "sale_date")
    )


def join_client(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Add the ``account_name`` and ``payee`` of each row's ``vendor_ref``; both are null for an unknown vendor."""
    vendors = clients.select(
        F.col("client_ref").alias("vendor_ref"),
        account_name().alias("account_name"),
        F.col("payee_name").alias("payee"),
    )
    return df.join(vendors, "vendor_ref", "left")


def join_statement(
    df: DataFrame, statements: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``sale_id`` and ``vendor_ref`` of each line's or payment's statement."""
    return df.join(
        statements.select("statement_no", "sale_id", "vendor_ref"), "statement_no", how
    )


def join_department(
    payments: DataFrame, statements: DataFrame, auctions: DataFrame
) -> DataFrame:
    """Add the ``vendor_ref`` and ``sale_type`` of each payment's statement; the type is empty if none matches."""
    lookup = join_sale_type(statements, auctions).select(
        "statement_no", "vendor_ref", "sale_type"
    )
    return payments.join(lookup, "statement_no", "left").withColumn(
        "sale_type", coalesce_empty("sale_type")
    )


def join_vat_rate(lots: DataFrame, vat_rates: DataFrame) -> DataFrame:
    """Add ``vat_shown_separately``; it is null for an unknown ``vat_id``."""
    return lots.join(vat_rates, "vat_id", "left")
