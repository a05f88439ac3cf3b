"""Referential integrity checks for orphan ledger rows, which the report silently drops or leaves blank."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import sum_or_zero
from lotledger.operators.joins import broadcast_if_small
from lotledger.operators.lots import is_sold
from lotledger.operators.parents import join_statement
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.session import materialize, new_scratch_path
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY
from lotledger.sources.tables import Table


@dataclass(frozen=True)
class ForeignKey:
    """A relationship in which child rows of type ``kind`` reference parent rows through ``keys``."""

    name: str
    kind: str
    children: DataFrame
    parents: DataFrame
    keys: list[str]

    def tally(self) -> DataFrame:
        """Count child rows per key, setting ``orphan_key`` only for non-null keys with no parent.

        Uses a union and aggregation instead of a join, so hot keys are partially aggregated before the only shuffle.
        """
        is_null = reduce(Column.__or__, map(F.isnull, self.keys))
        return (
            self.children.selectExpr(*self.keys, "1 AS is_child")
            .union(self.parents.selectExpr(*self.keys, "0"))
            .groupBy(*self.keys)
            .agg(
                F.sum("is_child").alias("rows"),
                (F.min("is_child") == 1).alias("has_no_parent"),
            )
            .select(
                F.lit(self.name).alias("link"),
                is_null.alias("is_null"),
                F.when(~is_null & F.col("has_no_parent"), F.array(*self.keys)).alias(
                    "orphan_key"
                ),
                "rows",
            )
        )

    def orphans(self, orphan_keys: DataFrame) -> DataFrame:
        """Return the child rows matching this relationship's orphan keys, each as a struct named after ``kind``."""
        key_exprs = (f"orphan_key[{i}] AS {key}" for i, key in enumerate(self.keys))
        missing_keys = orphan_keys.where(F.col("link") == self.name).selectExpr(
            *key_exprs
        )
        row_struct = F.struct(*self.children.columns).alias(self.kind)
        return self.children.join(missing_keys, self.keys, "left_semi").select(
            F.lit(self.name).alias("link"), row_struct
        )


def build_foreign_keys(
    ledger: Ledger, rules: ReportRules = DEFAULT_RULES
) -> list[ForeignKey]:
    vendors = ledger.clients.withColumnRenamed("client_ref", "vendor_ref")
    sold_lines = join_statement(
        ledger.lines.where(is_sold(rules=rules)), ledger.statements, "inner"
    )
    return [
        ForeignKey(
            "statement_auction",
            "statement",
            ledger.statements,
            ledger.auctions,
            ["sale_id"],
        ),
        ForeignKey(
            "statement_vendor", "statement", ledger.statements, vendors, ["vendor_ref"]
        ),
        ForeignKey(
            "payment_statement",
            "payment",
            ledger.payments,
            ledger.statements,
            ["statement_no"],
        ),
        ForeignKey(
            "line_statement", "line", ledger.lines, ledger.statements, ["statement_no"]
        ),
        ForeignKey("lot_auction", "lot", ledger.lots, ledger.auctions, ["sale_id"]),
        ForeignKey("lot_vat_rate", "lot", ledger.lots, ledger.vat_rates, ["vat_id"]),
        ForeignKey("line_lot", "sold_line", sold_lines, ledger.lots, list(LOT_KEY)),
    ]


def ledger_orphans(
    spark: SparkSession,
    source: str,
    *,
    location: str | None = None,
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the orphan rows for each foreign key between ledger tables, and write them to a quarantine table.

    Returns one row per foreign key. Null keys are counted separately and are not treated as orphans.
    """
    foreign_keys = build_foreign_keys(Ledger(spark, source), rules)
    key_counts = reduce(DataFrame.union, (fk.tally() for fk in foreign_keys))
    key_counts = materialize(
        key_counts.groupBy("link", "is_null", "orphan_key").agg(
            F.sum("rows").alias("rows")
        )
    )
    is_orphan = F.col("orphan_key").isNotNull()

    orphan_keys = broadcast_if_small(key_counts.where(is_orphan))
    orphans = (fk.orphans(orphan_keys) for fk in foreign_keys)
    quarantine = Table(spark, location or new_scratch_path(spark, "orphans"))
    quarantine.replace(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), orphans)
    )

    fk_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit([fk.name for fk in foreign_keys])).alias("link")
    )
    return (
        key_counts.unionByName(fk_names, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            sum_or_zero("rows", "bigint").alias("child_rows"),
            sum_or_zero(F.when(F.col("is_null"), F.col("rows")), "bigint").alias(
                "null_keys"
            ),
            sum_or_zero(F.when(is_orphan, F.col("rows")), "bigint").alias(
                "orphan_rows"
            ),
            F.count("orphan_key").alias("orphan_keys"),
        )
    )
