"""Connected components by iterative graph contraction.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions", 2018): each node is merged into the lowest-ranked node within two hops, with new random ranks
in each iteration. A star collapses in one iteration and a path shrinks about fivefold, so the iteration count
is logarithmic in the length of the longest path, and each iteration processes less data than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.joins import join_lookup
from lotledger.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each non-isolated ``node``, given undirected edges (``node``, ``other``)."""
    forward_edges = input_edges.select("node", "other").where(
        F.col("node") != F.col("other")
    )
    edge_pair = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    edges = materialize(forward_edges.select(F.inline(edge_pair)))
    label_history = []
    while not edges.isEmpty():
        label_history.append(
            materialize(_merge_neighbourhoods(edges, seed=len(label_history)))
        )
        edges = materialize(_contract_edges(edges, label_history[-1]))

    labels = (
        label_history.pop()
        if label_history
        else edges.select("node", F.col("other").alias("label"))
    )
    for previous_labels in reversed(label_history):
        relabelled = join_lookup(
            previous_labels, labels.toDF("label", "final"), ["label"]
        )
        labels = relabelled.select("node", F.coalesce("final", "label").alias("label"))
    return labels.withColumnRenamed("label", "component")


def _merge_neighbourhoods(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_endpoint = F.when(rank("node") < rank("other"), F.col("node")).otherwise(
        F.col("other")
    )
    one_hop = edges.groupBy("other").agg(
        F.min_by(min_endpoint, rank(min_endpoint)).alias("label")
    )
    return (
        join_lookup(edges, one_hop, ["other"])
        .groupBy("node")
        .agg(F.min_by("label", rank("label")).alias("label"))
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for key in ("node", "other"):
        edges = (
            join_lookup(edges, labels.toDF(key, "label"), [key])
            .withColumn(key, F.col("label"))
            .drop("label")
        )
    return edges.where(F.col("node") != F.col("other")).distinct()
