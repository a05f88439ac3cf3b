"""Connected components of linked rows. Each task first reduces its edges to a spanning forest to limit its output."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.graphs import connected_components
from lotledger.operators.joins import join_lookup
from lotledger.session import materialize


class UnionFind:
    """Vectorized union-find over the nodes ``0 .. size - 1``. The root of each tree is its smallest node."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root nodes and their roots."""
        nodes = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return nodes, self.roots[nodes]


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` the smallest ``first_id`` in its connected component as its ``component_id``."""
    labelled = materialize(
        nodes.join(connected_components(edges), "node", "left").select(
            "node", "first_id", F.coalesce("component", "node").alias("component")
        )
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(labelled, component_ids, ["component"]).select(
        "node", "component_id"
    )
