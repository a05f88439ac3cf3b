"""Entity resolution for vendor accounts by shared payee, shared name or fuzzy name match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import sum_or_zero
from lotledger.functions.text import account_name, normalize_name
from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import join_lookup
from lotledger.operators.payments import join_transfer_total
from lotledger.operators.spelling import find_single_edit_pairs
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize
from lotledger.sources.ledger import Ledger


def normalize_accounts(clients: DataFrame) -> DataFrame:
    """Normalize each account's name and payee into match keys. Empty values become null."""
    return clients.select(
        "client_ref",
        normalize_name(account_name()).alias("name_key"),
        normalize_name("payee_name").alias("payee_key"),
    )


def shared_payees(
    spark: SparkSession, source: str, *, rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Return bank payees shared by multiple vendor accounts, with their transfer totals, as a fraud control.

    Payee matching ignores case and spacing. Payees with a high ``account_names`` count should be reviewed
    most closely.
    """
    ledger = Ledger(spark, source)
    transfer_totals = (
        join_transfer_total(ledger.statements, ledger.payments, rules)
        .groupBy(F.col("vendor_ref").alias("client_ref"))
        .agg(F.sum("bank_transfer").alias("bank_transfer"))
    )
    return (
        normalize_accounts(ledger.clients)
        .join(transfer_totals, "client_ref", "left")
        .groupBy("payee_key")
        .agg(
            F.count("payee_key").alias("accounts"),
            F.min("client_ref").alias("first_client_ref"),
            F.count_distinct("name_key").alias("account_names"),
            sum_or_zero("bank_transfer").alias("bank_transfer"),
        )
        .where(F.col("accounts") >= 2)
    )


def vendor_identity_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts into connected components, linking those that share a name or a payee.

    Each account has edges only to the lowest ``client_ref`` with its name and the lowest with its payee. This gives
    the same components as linking all pairs, with at most two edges per account however many share a payee.
    """
    clients = Ledger(spark, source).clients
    match_keys = normalize_accounts(clients).unpivot(
        "client_ref", ["name_key", "payee_key"], "kind", "form"
    )
    match_keys = materialize(match_keys.dropna())
    representatives = (
        match_keys.groupBy("kind", "form")
        .agg(F.min("client_ref").alias("other"), F.count("*").alias("accounts"))
        .where(F.col("accounts") > 1)
    )
    edges = join_lookup(
        match_keys, representatives, ["kind", "form"], "inner"
    ).withColumnRenamed("client_ref", "node")
    components = materialize(
        connected_components(edges).withColumnRenamed("node", "client_ref")
    )
    groups = components.groupBy("component").agg(
        F.min("client_ref").alias("group_ref"), F.count("*").alias("group_size")
    )
    return clients.join(
        join_lookup(components, groups, ["component"]), "client_ref", "left"
    ).select(
        "client_ref",
        F.coalesce("group_ref", "client_ref").alias("group_ref"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def similar_vendor_names(spark: SparkSession, source: str) -> DataFrame:
    """Return pairs of account names at edit distance 1, as candidates for vendor deduplication.

    An edit is a single-character insertion, deletion or substitution after normalizing case and spacing. Each pair
    appears once, with the account count for each name.
    """
    names = materialize(
        normalize_accounts(Ledger(spark, source).clients)
        .groupBy(F.col("name_key").alias("text"))
        .agg(F.min("client_ref").alias("id"), F.count("name_key").alias("accounts"))
        .where(F.col("accounts") > 0)
    )
    return find_single_edit_pairs(names).select(
        F.col("a.text").alias("name_a"),
        F.col("b.text").alias("name_b"),
        F.col("a.accounts").alias("accounts_a"),
        F.col("b.accounts").alias("accounts_b"),
    )
