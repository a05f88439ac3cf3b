"""Operators for applying statement edits, which may be duplicated or arrive out of order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import KeyFilter
from lotledger.sources.schemas import STATEMENT_VALUE_COLUMNS

EDIT_ORDER = ("edited_at", "edit_id")


def statements_as_edits(statements: DataFrame) -> DataFrame:
    """Convert stored statements to the edit schema. Their null timestamp and ID sort before any real edit."""
    return statements.select(
        F.lit(None).cast("bigint").alias("edit_id"),
        F.lit(None).cast("timestamp_ntz").alias("edited_at"),
        F.lit(False).alias("is_deleted"),
        "*",
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each statement, breaking timestamp ties by the highest edit ID."""
    latest = F.max_by(_non_key_struct(edits), F.struct(*EDIT_ORDER)).alias("last")
    return edits.groupBy("statement_no").agg(latest).select("statement_no", "last.*")


def get_active_statements(
    states: DataFrame, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Return the non-deleted statements, given one row per statement in the edit schema."""
    return states.where(~F.col("is_deleted")).select(
        "statement_no", *STATEMENT_VALUE_COLUMNS, *extra_columns
    )


def apply_edits(statements: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits to statements as full-row upserts and deletes."""
    unchanged = statements.join(
        edits.select("statement_no").distinct(), "statement_no", "left_anti"
    )
    return unchanged.unionByName(get_active_statements(get_latest_edits(edits)))


def get_newer_edits(
    load_states: Callable[[KeyFilter], DataFrame], edits: DataFrame
) -> DataFrame:
    """Return each statement's latest edit if it is newer than the stored state, which is attached as ``replaced``.

    ``load_states`` returns one row in the edit schema for each stored statement that matches a key filter. Deletes
    are stored as tombstones, so a stale, late-arriving edit cannot restore a deleted statement.
    """
    states = load_states(KeyFilter(edits, "statement_no"))
    stored = states.select("statement_no", _non_key_struct(states).alias("replaced"))
    stored_order = F.struct(
        *(F.col("replaced")[column].alias(column) for column in EDIT_ORDER)
    )
    return (
        get_latest_edits(edits)
        .join(stored, "statement_no", "left")
        .where(F.struct(*EDIT_ORDER) > stored_order)
    )


def _non_key_struct(df: DataFrame) -> Column:
    return F.struct(*(column for column in df.columns if column != "statement_no"))
