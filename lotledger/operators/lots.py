"""Aggregation of lot amounts per statement.

A sold line matches every lot row with the same lot number in its statement's auction, and each match counts. Lot rows
are pre-aggregated per lot before the join, so duplicate lines and lots multiply the amounts without join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.money import TOTAL_TYPE, combine_amount_parts, split_amount
from lotledger.operators.joins import join_lookup
from lotledger.operators.parents import join_vat_rate
from lotledger.rules import DEFAULT_RULES, ReportRules
from lotledger.sources.ledger import Ledger
from lotledger.sources.schemas import LOT_KEY


@dataclass(frozen=True)
class Measure:
    """The sum of an ``amount`` column over the lot rows matched by a statement's lines.

    Unmatched lines and rows that fail the SQL predicate ``counts_if`` contribute zero if ``others_add_zero`` is set,
    and null otherwise. This only matters when there are no other values, where it makes the sum zero instead of null.
    """

    name: str
    amount: str
    counts_if: str = "true"
    others_add_zero: bool = False

    @property
    def per_row(self) -> str:
        return f"if({self.counts_if}, {self.amount}, {0 if self.others_add_zero else 'null'})"


GOODS_MEASURES = (Measure("goods", "hammer_ex_vat"), Measure("goods_vat", "hammer_vat"))
VAT_LIABILITY_MEASURES = (
    Measure("hammer_liable", "hammer_ex_vat", "hammer_vat != 0"),
    Measure("hammer_not_liable", "hammer_ex_vat", "hammer_vat = 0"),
)
# Commission is separated if its VAT is shown separately, and unseparated if not. A null flag counts as neither.
SEPARATED_MEASURES = (
    Measure(
        "separated",
        "commission_ex_vat",
        "vat_shown_separately != 0",
        others_add_zero=True,
    ),
    Measure(
        "separated_vat",
        "commission_vat",
        "vat_shown_separately != 0",
        others_add_zero=True,
    ),
)
UNSEPARATED_MEASURES = (
    Measure(
        "unseparated",
        "commission_ex_vat",
        "vat_shown_separately = 0",
        others_add_zero=True,
    ),
    Measure(
        "unseparated_vat",
        "commission_vat",
        "vat_shown_separately = 0",
        others_add_zero=True,
    ),
)


def proceeds(
    goods: Column, goods_vat: Column, commission: Column, commission_vat: Column
) -> Column:
    """Compute the vendor's proceeds before other charges. Only separated commission is deducted."""
    return goods + goods_vat - commission - commission_vat


def net_total(lot_proceeds: Column | None = None) -> Column:
    """Compute proceeds minus other charges, or null if any input is null.

    By default, proceeds are computed from the ``GOODS_MEASURES`` and ``SEPARATED_MEASURES`` columns.
    """
    if lot_proceeds is None:
        lot_proceeds = proceeds(
            *(F.col(measure.name) for measure in GOODS_MEASURES + SEPARATED_MEASURES)
        )
    return (lot_proceeds - F.col("vendor_charges") - F.col("vendor_charges_vat")).cast(
        TOTAL_TYPE
    )


def is_sold(
    hammer_column: str = "hammer", rules: ReportRules = DEFAULT_RULES
) -> Column:
    """True if the hammer price exceeds the placeholder amount that marks an unsold lot."""
    return F.col(hammer_column) > rules.min_hammer


def join_line_statement(
    lines: DataFrame,
    statements: DataFrame,
    how: str = "left",
    rules: ReportRules = DEFAULT_RULES,
) -> DataFrame:
    """Join lines to their statements and add a ``sold`` flag, so the price can be pruned before the joins."""
    return lines.withColumn("sold", is_sold(rules=rules)).join(
        statements, "statement_no", how
    )


def join_line_lot(
    lines: DataFrame, lot_totals: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each sold line from ``join_line_statement`` to its row in ``lot_totals`` and add a ``matched`` flag.

    All lines are preserved: unsold and unmatched lines get null lot columns.

    ``group_keys`` optionally names non-null columns on both sides that encode the lot number, and by which
    ``lot_totals`` was grouped within each auction. This avoids reshuffling it, but sends all lines of a lot to one task.
    """
    lookup = lot_totals.withColumnRenamed("sale_id", "sold_in").withColumn(
        "matched", F.lit(True)
    )
    if group_keys:
        aliases = {key: f"_lot_{key}" for key in group_keys}
        conditions = [
            F.col(key) == F.col(alias)
            for key, alias in {"sale_id": "sold_in", **aliases}.items()
        ]
        joined = lines.join(
            lookup.withColumnsRenamed(aliases), [*conditions, F.col("sold")], "left"
        )
        joined = joined.drop(*aliases.values())
    else:
        keyed_lines = lines.withColumn(
            "sold_in", F.when(F.col("sold"), F.col("sale_id"))
        )
        joined = join_lookup(
            keyed_lines,
            lookup.where(F.col("sold_in").isNotNull()),
            ["sold_in", "lot_no"],
        )
    return joined.withColumn("matched", F.col("matched").isNotNull()).drop("sold_in")


def aggregate_lot_totals(
    lines: DataFrame,
    lots: DataFrame,
    measures: Sequence[Measure],
    line_keys: Sequence[str] = ("statement_no",),
    lot_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the ``matches`` count and the measures by statement, or by the given line and lot columns."""
    partial_sums, totals = [], []
    for measure in measures:
        names = [f"{measure.name}_pounds", f"{measure.name}_rest"]
        partial_sums += (
            F.sum(part).alias(name)
            for name, part in zip(names, split_amount(measure.per_row), strict=True)
        )
        sums = (
            (
                F.expr(f"sum(if(matched, {name}, 0))")
                if measure.others_add_zero
                else F.sum(name)
            )
            for name in names
        )
        totals.append(combine_amount_parts(*sums).alias(measure.name))
    per_lot = lots.groupBy(*LOT_KEY, *lot_keys).agg(
        F.count("*").alias("matches"), *partial_sums
    )
    return (
        join_line_lot(lines, per_lot)
        .groupBy(*line_keys, *lot_keys)
        .agg(F.sum("matches").alias("matches"), *totals)
    )


def join_lot_totals(
    ledger: Ledger, measures: Sequence[Measure], rules: ReportRules = DEFAULT_RULES
) -> DataFrame:
    """Add the aggregated measures to every statement. They are null for statements with no lines."""
    lines = join_line_statement(ledger.lines, ledger.statements, "inner", rules)
    totals = aggregate_lot_totals(
        lines, join_vat_rate(ledger.lots, ledger.vat_rates), measures
    )
    return ledger.statements.join(totals, "statement_no", "left")


def compute_statement_proceeds(
    lines: DataFrame,
    lots: DataFrame,
    keys: Sequence[str] = ("statement_no",),
    *,
    evenly_spread: bool = False,
) -> DataFrame:
    """Compute ``proceeds`` per statement, equivalent to combining ``GOODS_MEASURES`` and ``SEPARATED_MEASURES``.

    This is the extract's largest join, so it carries one signed sum instead of four. A bitmask tracks which
    measures had a non-null value, since the proceeds are null unless all four did.
    Set ``evenly_spread`` if the lines are known not to be skewed by lot, to shuffle the lots once instead of twice.
    """
    group_keys = ("lot_no", "unnumbered") if evenly_spread else ()
    if evenly_spread:
        placeholder = F.lit(0).cast(lots.schema["lot_no"].dataType)
        non_null_keys = {
            "lot_no": F.coalesce("lot_no", placeholder),
            "unnumbered": F.isnull("lot_no"),
        }
        lines = lines.withColumns(non_null_keys)
        lots = lots.withColumns(non_null_keys)
    measure_bits = {
        measure: 1 << i for i, measure in enumerate(GOODS_MEASURES + SEPARATED_MEASURES)
    }
    pounds, remainders = zip(
        *(split_amount(f"coalesce({m.per_row}, 0)") for m in measure_bits), strict=True
    )
    non_null_mask = " + ".join(
        f"if(isnull({measure.per_row}), 0, {bit})"
        for measure, bit in measure_bits.items()
    )
    per_lot = lots.groupBy("sale_id", *(group_keys or ["lot_no"])).agg(
        F.sum(proceeds(*pounds)).alias("pounds"),
        F.sum(proceeds(*remainders)).alias("rest"),
        F.bit_or(F.expr(non_null_mask)).alias("present"),
    )
    unmatched_mask = sum(
        bit for measure, bit in measure_bits.items() if measure.others_add_zero
    )
    has_all_measures = F.bit_or(F.coalesce("present", F.lit(unmatched_mask))) == sum(
        measure_bits.values()
    )
    return (
        join_line_lot(lines, per_lot, group_keys)
        .groupBy(*keys)
        .agg(
            F.when(
                has_all_measures, combine_amount_parts(F.sum("pounds"), F.sum("rest"))
            ).alias("proceeds")
        )
    )
