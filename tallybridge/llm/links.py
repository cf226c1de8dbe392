"""Link counts and connected components of a similarity graph, computed without materialising its edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybridge.llm.frames import checkpoint_to_parquet
from tallybridge.operators.components import connected_components

LINK_SUMMARY_SCHEMA = "node long, root long, n_links long"


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the pairs ``(a, b)`` into a copy of ``roots`` and return the smallest index in each node's component."""
    roots = roots.copy()
    while (is_unmerged := roots[a] != roots[b]).any():
        a = roots[a[is_unmerged]]
        b = roots[b[is_unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


class LinkAccumulator:
    """Aggregates the links found by one task into a link count and a component root per node.

    Each node represents ``copies`` rows with identical links. Every pair must be added exactly once across all tasks.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self.nodes, self.copies = nodes, copies
        self.roots = np.arange(len(nodes))
        self.n_links = np.zeros(len(nodes), np.int64)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Record links between the nodes at indices ``a`` and ``b``."""
        np.add.at(self.n_links, a, self.copies[b])
        np.add.at(self.n_links, b, self.copies[a])
        self.roots = union_components(self.roots, a, b)

    def columns(self) -> dict[str, np.ndarray]:
        """Return the :data:`LINK_SUMMARY_SCHEMA` columns for nodes with at least one link."""
        min_node_ids = self.nodes.copy()
        np.minimum.at(min_node_ids, self.roots, self.nodes)
        is_linked = self.n_links > 0
        return {
            "node": self.nodes[is_linked],
            "root": min_node_ids[self.roots[is_linked]],
            "n_links": self.n_links[is_linked],
        }


def assign_components(nodes: DataFrame, link_summaries: DataFrame) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each ``digest`` whose rows have at least one link.

    Each node has a ``digest`` and ``n_inner``, the number of links from each of its rows to its other rows.
    """
    components = connected_components(
        link_summaries.selectExpr("node AS a", "root AS b")
    )
    link_counts = link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    assignments = (
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(component, node) AS component_id",
            "coalesce(n_links, 0) + n_inner AS n_links",
        )
    )
    return checkpoint_to_parquet(assignments.filter("n_links > 0"), "classes")
