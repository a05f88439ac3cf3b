"""Individual report steps, each applied to the full ledger.

Use these views to debug a report row one step at a time. They contain no business logic of their own:
each exposes one of the functions or operators used by the daily job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions import dates, money, text
from lotledger.functions.payments import entry_date
from lotledger.operators import filters, layout, lots, outbox, parents, payments
from lotledger.operators.cells import format_report_cells, parse_money_columns
from lotledger.operators.extract import REPORT_ORDER, extract
from lotledger.operators.ordering import with_global_row_number
from lotledger.rules import REPORT_DATE
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY, REPORT_HEADINGS


def account_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's display name in the report."""
    return Ledger(spark, source).clients.select(
        "client_ref", text.account_name().alias("account_name")
    )


def trimmed_company_names(spark: SparkSession, source: str) -> DataFrame:
    """Return each trimmed company name. If it is empty, the report falls back to the person's name."""
    return Ledger(spark, source).clients.select(
        "client_ref", text.trim_or_empty("company_name").alias("company_name")
    )


def one_line_notes(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement's notes, cleaned for the report."""
    return Ledger(spark, source).statements.select(
        "statement_no", text.clean_notes("notes").alias("notes")
    )


def shown_statement_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement's raw date text and its formatted report value."""
    formatted_date = dates.format_statement_date(dates.parse_uk_date())
    return Ledger(spark, source).statements.select(
        "statement_no", "statement_date_text", formatted_date.alias("shown")
    )


def shown_payment_dates(spark: SparkSession, source: str) -> DataFrame:
    """Return each payment's date and entry timestamp, formatted for the report."""
    df = Ledger(spark, source).payments.select("statement_no", "pay_date", "entered_at")
    return df.withColumns(
        {
            f.name: dates.format_payment_date(F.col(f.name), f.dataType)
            for f in df.schema[1:]
        }
    )


def shown_amounts(spark: SparkSession, source: str) -> DataFrame:
    """Return each statement's stored total and its formatted snapshot value."""
    return Ledger(spark, source).statements.select(
        "statement_no", "total", money.format_money("total").alias("shown")
    )


def amounts_read_back(spark: SparkSession, source: str) -> DataFrame:
    """Parse each statement's formatted snapshot total back into the number used in subtotals."""
    return shown_amounts(spark, source).withColumn(
        "counted", money.parse_money("shown")
    )


def auction_sale_types(spark: SparkSession, source: str) -> DataFrame:
    """Return each auction with its sale type (department)."""
    return Ledger(spark, source).auctions.withColumn("sale_type", text.sale_type())


def payment_cutoffs(spark: SparkSession, source: str) -> DataFrame:
    """Add the lookback cutoff for the run on each payment's entry date. Its statement must be dated after it."""
    return Ledger(spark, source).payments.withColumn(
        "cutoff", dates.lookback_cutoff(entry_date())
    )


def statements_owing(spark: SparkSession, source: str) -> DataFrame:
    """Return statements with a positive stored total."""
    return (
        Ledger(spark, source)
        .statements.where(filters.has_positive_total())
        .select("statement_no", "total")
    )


def statements_of_held_sales(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return statements whose auction has taken place or is a standing sale."""
    return statements_with_sale(spark, source).where(filters.is_sale_held(as_of))


def statements_in_lookback(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return statements within the report's lookback window."""
    dated_df = filters.with_statement_date(Ledger(spark, source).statements)
    return dated_df.where(filters.is_within_lookback(as_of)).select(
        "statement_no", "statement_date"
    )


def transfer_days(spark: SparkSession, source: str) -> DataFrame:
    """Return bank transfer totals per statement and day, excluding those that net to zero."""
    return payments.daily_transfers(Ledger(spark, source).payments)


def statements_with_sale(spark: SparkSession, source: str) -> DataFrame:
    """Return every statement with its auction's number and date."""
    ledger = Ledger(spark, source)
    return parents.join_sale(ledger.statements, ledger.auctions).select(
        "statement_no", *ledger.auctions.columns
    )


def statements_with_vendor(spark: SparkSession, source: str) -> DataFrame:
    """Return every statement with its vendor's account name and payee."""
    ledger = Ledger(spark, source)
    joined_df = parents.join_client(ledger.statements, ledger.clients)
    return joined_df.select("statement_no", "vendor_ref", "account_name", "payee")


def statements_with_payments(spark: SparkSession, source: str) -> DataFrame:
    """Left join statements to their daily payment totals. A statement without payments gets one row with nulls."""
    ledger = Ledger(spark, source)
    totals_df = payments.aggregate_totals_by_kind(ledger.payments)
    return ledger.statements.select("statement_no", "total").join(
        totals_df, "statement_no", "left"
    )


def statements_with_lot_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return every statement with all eight measures summed over its lots."""
    measures = (
        lots.GOODS_MEASURES
        + lots.VAT_LIABILITY_MEASURES
        + lots.SEPARATED_MEASURES
        + lots.UNSEPARATED_MEASURES
    )
    return lots.join_lot_totals(Ledger(spark, source), measures).select(
        "statement_no", *(m.name for m in measures)
    )


def lines_with_statement(spark: SparkSession, source: str) -> DataFrame:
    """Return every line with its statement's auction and vendor, and a sold flag."""
    ledger = Ledger(spark, source)
    return lots.join_line_statement(
        ledger.lines, ledger.statements.select("statement_no", "sale_id", "vendor_ref")
    )


def lines_with_lot(spark: SparkSession, source: str) -> DataFrame:
    """Return every line with its count of matching lot rows, which is how many times the totals include it."""
    lot_counts_df = (
        Ledger(spark, source).lots.groupBy(*LOT_KEY).agg(F.count("*").alias("lot_rows"))
    )
    joined_df = lots.join_line_lot(lines_with_statement(spark, source), lot_counts_df)
    return joined_df.select("statement_no", *LOT_KEY, "hammer", "matched", "lot_rows")


def lots_with_vat_flag(spark: SparkSession, source: str) -> DataFrame:
    """Return every lot with the VAT flag that determines whether its commission is deducted."""
    ledger = Ledger(spark, source)
    return parents.join_vat_rate(ledger.lots, ledger.vat_rates).select(
        *LOT_KEY, "vat_id", "vat_shown_separately"
    )


def goods_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum hammer price and its VAT per statement number in the lines table, including unknown statements."""
    return lots.aggregate_lot_totals(
        lines_with_statement(spark, source),
        Ledger(spark, source).lots,
        lots.GOODS_MEASURES,
    ).drop("matches")


def net_totals(spark: SparkSession, source: str) -> DataFrame:
    """Return every statement's proceeds, charges and net total, calculated as in the extract."""
    ledger = Ledger(spark, source)
    lines_df = lots.join_line_statement(ledger.lines, ledger.statements, "inner")
    proceeds_df = lots.compute_statement_proceeds(
        lines_df, parents.join_vat_rate(ledger.lots, ledger.vat_rates)
    )
    return (
        ledger.statements.join(proceeds_df, "statement_no", "left")
        .select("statement_no", "proceeds", "vendor_charges", "vendor_charges_vat")
        .withColumn("net_total", lots.net_total(F.col("proceeds")))
    )


def labelled_report(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the extract as strings in report column order, with each heading stored as a column comment."""
    formatted_df = format_report_cells(extract(Ledger(spark, source), as_of))
    return formatted_df.select(
        *(
            F.col(name).alias(name, metadata={"comment": heading})
            for name, heading in REPORT_HEADINGS.items()
        )
    )


def numbered_report(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the extract with each row's ``position`` in report order."""
    return with_global_row_number(extract(Ledger(spark, source), as_of), REPORT_ORDER)


def report_by_sale_type(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the extract with each row assigned to a department's report."""
    return layout.split_by_sale_type(extract(Ledger(spark, source), as_of))


def sale_run_starts(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return every sale date in the extract with the start date of its subtotal block."""
    amounts_df = layout.sale_amounts(extract(Ledger(spark, source), as_of))
    return layout.sale_runs(
        amounts_df.select("sale_type", "sale_date", "sale_no").distinct()
    )


def sale_type_sequence(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the department order for a master report of the full extract."""
    blocks_df = layout.sale_blocks(
        layout.sale_amounts(extract(Ledger(spark, source), as_of))
    )
    return layout.sale_type_order(blocks_df).select(
        "sale_type", "type_seq", "detail_rows"
    )


def whole_report_layout(
    spark: SparkSession, source: str, *, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the master report records, treating every extract row as new, as on a first run."""
    report_df = parse_money_columns(
        format_report_cells(
            layout.with_place_in_sale(extract(Ledger(spark, source), as_of))
        )
    )
    return layout.lay_out(materialize(report_df)).records


def statement_recipients(spark: SparkSession, source: str) -> DataFrame:
    """Return the recipients notified when each statement is paid, in addition to the master report's."""
    ledger = Ledger(spark, source)
    keyed_df = parents.join_sale_type(
        ledger.statements, ledger.auctions
    ).withColumnRenamed("sale_type", "route_key")
    return outbox.route_recipients(keyed_df, ledger.routes).select(
        "statement_no", "route_key", "recipients", "routed"
    )


def auction_messages(spark: SparkSession, source: str) -> DataFrame:
    """Return the message fields for each auction's payment notification."""
    return Ledger(spark, source).auctions.select(
        "sale_id", *outbox.message_fields(text.sale_type())
    )
