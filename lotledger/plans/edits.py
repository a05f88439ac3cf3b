"""Merge statement edits, track their version history, and compute their effect on the report."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import coalesce_zero, parse_money
from lotledger.functions.payments import is_transfer
from lotledger.functions.text import normalize_name
from lotledger.operators.cells import format_report_cells
from lotledger.operators.edits import (
    EDIT_ORDER,
    statements_as_edits,
    get_latest_edits,
    get_active_statements,
    get_newer_edits,
)
from lotledger.operators.extract import ReportPeriod
from lotledger.operators.joins import KeyFilter, diff_by_key
from lotledger.operators.ordering import OrderedGroups
from lotledger.rules import (
    DEFAULT_RULES,
    NEXT_REPORT_DATE,
    PREVIOUS_REPORT_DATE,
    REPORT_DATE,
    ReportRules,
)
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import (
    PAYMENT_DAY_KEY,
    REPORT_COLUMNS,
    STATEMENT_VALUE_COLUMNS,
)
from lotledger.sources.tables import KeyedTable, Table


class StatementStore:
    """A persisted statements table that accepts edits in any order and in any number of batches."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = KeyedTable(spark, location, ["statement_no"])

    def start_from(self, statements: DataFrame) -> None:
        """Initialize the table from ``statements``, unless it already exists."""
        if not self.table.exists():
            self.table.replace(statements_as_edits(statements))

    def merge(self, edits: DataFrame) -> None:
        self.table.merge(get_newer_edits(self.table.read, edits))

    def read(self) -> DataFrame:
        return get_active_statements(
            self.table.read(), [F.col("edit_id").alias("last_edit_id")]
        )


def statement_merge(
    spark: SparkSession, source: str, *, location: str | None = None
) -> DataFrame:
    """Merge the edits into the stored table and return the active statements.

    Each statement's latest edit upserts or deletes the whole row and is recorded in ``last_edit_id``. The merge is
    idempotent.
    """
    ledger = Ledger(spark, source)
    store = StatementStore(spark, location or new_scratch_path(spark, "statements"))
    store.start_from(ledger.statements)
    store.merge(ledger.edits)
    return store.read()


def statement_versions(
    spark: SparkSession, source: str, *, location: str | None = None
) -> DataFrame:
    """Write and return every version of each statement with its validity period (SCD Type 2).

    No-op edits do not create a version. A deletion closes the current version without opening a new one.
    """
    ledger = Ledger(spark, source)
    unedited = ledger.statements.join(
        ledger.edits.select("statement_no").distinct(), "statement_no", "left_anti"
    )
    unedited_versions = unedited.withColumn("version_no", F.lit(1))
    history = _get_edited_versions(ledger).unionByName(
        unedited_versions, allowMissingColumns=True
    )
    return Table(
        spark, location or new_scratch_path(spark, "statement-versions")
    ).replace(history)


def payee_change_audit(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return every version that changes a statement's vendor, with the old and new payees and the amounts affected.

    ``transferred_before`` totals the transfers entered up to the change, and ``left_to_pay`` may still go to the new
    payee. A change is listed even if it is later reverted or a deletion separates the two versions.
    """
    ledger = Ledger(spark, source)
    join_keys = ["statement_no", "version_no"]
    versions = materialize(
        _get_edited_versions(ledger).select(
            *join_keys, "valid_from", "vendor_ref", "left_to_pay"
        )
    )
    prior_versions = versions.selectExpr(
        "statement_no", "version_no + 1 AS version_no", "vendor_ref AS old_vendor_ref"
    )
    vendor_changes = materialize(
        versions.withColumnsRenamed(
            {"valid_from": "changed_at", "vendor_ref": "new_vendor_ref"}
        )
        .join(prior_versions, join_keys)
        .where(~F.col("new_vendor_ref").eqNullSafe(F.col("old_vendor_ref")))
    )
    # Union transfers and changes into one timeline. Version 0 sorts transfers before changes with the same timestamp.
    transfers = (
        KeyFilter(vendor_changes, "statement_no")
        .pick(ledger.payments.where(is_transfer(rules=rules)))
        .groupBy("statement_no", F.col("entered_at").alias("changed_at"))
        .agg(F.sum("amount").alias("amount"), F.lit(0).alias("version_no"))
    )
    timeline = vendor_changes.unionByName(transfers, allowMissingColumns=True)
    audit_df = (
        OrderedGroups.of(timeline, ["statement_no"], ["changed_at", "version_no"])
        .before(transferred=(F.sum, F.col("amount")))
        .rows.where(F.col("version_no") > 0)
    )
    for side in ("old", "new"):
        payees = ledger.clients.selectExpr(
            f"client_ref AS {side}_vendor_ref", f"payee_name AS {side}_payee"
        )
        audit_df = audit_df.join(payees, f"{side}_vendor_ref", "left")
    return audit_df.select(
        *join_keys,
        "changed_at",
        "old_vendor_ref",
        "new_vendor_ref",
        "old_payee",
        "new_payee",
        F.coalesce(
            normalize_name("old_payee") == normalize_name("new_payee"), F.lit(False)
        ).alias("same_payee"),
        coalesce_zero("transferred").alias("transferred_before"),
        "left_to_pay",
    )


def _get_edited_versions(ledger: Ledger) -> DataFrame:
    """Return the version history of the statements that have edits."""
    edited_keys = ledger.edits.select("statement_no").distinct()
    initial_events = statements_as_edits(
        ledger.statements.join(edited_keys, "statement_no", "left_semi")
    )
    state = F.when(~F.col("is_deleted"), F.struct(*STATEMENT_VALUE_COLUMNS)).alias(
        "state"
    )
    events = initial_events.unionByName(ledger.edits.distinct()).select(
        "statement_no", *EDIT_ORDER, state
    )
    is_active = F.col("state").isNotNull()
    version_no = (
        (F.coalesce("earlier_versions", F.lit(0)) + 1).cast("int").alias("version_no")
    )
    return (
        OrderedGroups.of(events, ["statement_no"], EDIT_ORDER)
        .before(previous=(F.max, F.struct(*EDIT_ORDER, "state")))
        .where(~F.col("state").eqNullSafe(F.col("previous.state")))
        .before(earlier_versions=(F.sum, is_active.cast("int")))
        .after(valid_to=(F.min, F.col("edited_at")))
        .rows.where(is_active)
        .select(
            "statement_no",
            version_no,
            F.col("edited_at").alias("valid_from"),
            "valid_to",
            "state.*",
        )
    )


def new_entries_after_edits(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows that edits add to the next report, flagging previously reported transfers.

    Only edited statements can differ, so both extracts are restricted to them.
    """
    ledger = Ledger(spark, source)
    edited = ledger.statements.join(
        ledger.edits.select("statement_no").distinct(), "statement_no", "left_semi"
    )
    return (
        _diff_extracts_across_edits(
            ledger.replacing(vendor_statements=edited),
            as_of,
            ledger.payments,
            as_of,
            rules,
        )
        .where(F.col("new").isNotNull())
        .select("new.*", F.col("old").isNotNull().alias("reported_before"))
    )


def snapshot_changes(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = NEXT_REPORT_DATE,
    previous: date = PREVIOUS_REPORT_DATE,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the rows added, removed or changed between an earlier run and a post-edit run, with the changed columns.

    Unlike the daily report, this includes removed rows. Rows are matched on statement and payment day, and
    compared by their formatted values.
    """
    ledger = Ledger(spark, source)
    old, new = F.col("old"), F.col("new")
    changed_cols = (
        F.when(old[column] != new[column], column) for column in sorted(REPORT_COLUMNS)
    )
    return _diff_extracts_across_edits(
        ledger, previous, ledger.entered_by(previous).payments, as_of, rules
    ).select(
        F.col("statement_no").cast("bigint"),
        F.nullif("pay_date", F.lit("")).cast("date").alias("pay_date"),
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change_kind"),
        F.array_compact(F.array(*changed_cols)).alias("changed_columns"),
        parse_money("old.bank_transfer").alias("old_transfer"),
        parse_money("new.bank_transfer").alias("new_transfer"),
    )


def _diff_extracts_across_edits(
    ledger: Ledger,
    old_date: date,
    old_payments: DataFrame,
    new_date: date,
    rules: ReportRules,
) -> DataFrame:
    """Diff the formatted extracts of the statements before and after edits are applied.

    Unedited statements are shared by both sides, so their lots are aggregated only once.
    """
    latest_edits = get_latest_edits(ledger.edits)
    edited_keys = ledger.edits.select(
        "statement_no", F.lit("old").alias("side")
    ).distinct()
    originals = ledger.statements.join(edited_keys, "statement_no", "left").fillna(
        "both", ["side"]
    )
    versions = originals.unionByName(
        get_active_statements(latest_edits, [F.lit("new").alias("side")])
    )
    combined_ledger = ledger.replacing(vendor_statements=versions)
    period = ReportPeriod(
        combined_ledger, [old_date, new_date], rules, versions=["side"]
    ).materialized()
    old_extract = period.extract(old_date, old_payments, F.col("side") != "new")
    new_extract = period.extract(new_date, ledger.payments, F.col("side") != "old")
    return diff_by_key(
        format_report_cells(old_extract),
        format_report_cells(new_extract),
        PAYMENT_DAY_KEY,
    )
