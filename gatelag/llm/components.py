"""Connected components of a graph with 64-bit integer node ids."""

import numpy as np
from pyspark.sql import DataFrame

from gatelag.llm.shuffles import with_group_aggregates
from gatelag.sources.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`node`, `other`), map each `node` to its component's smallest node, `root`.

    Root nodes are omitted. Alternates large-star and small-star steps (Kiveris et al., 2014) until
    every component is a star, so a long chain converges in a roughly logarithmic number of steps.
    A node's neighbors are never collected into a single task.
    """
    while True:
        bidirectional = edges.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbors = checkpoint(_with_min_neighbor(bidirectional))
        if neighbors.filter("lowest != least(node, other)").count() == 0:
            return (
                neighbors.filter("node > other")
                .selectExpr("node", "other AS root")
                .distinct()
            )
        large_star = neighbors.filter("other > node").selectExpr(
            "other AS node", "lowest AS other"
        )
        node_expr = "if(other = lowest, node, other) AS node"
        edges = (
            _with_min_neighbor(large_star)
            .selectExpr(node_expr, "lowest AS other")
            .distinct()
        )


def contract_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a task's (node, other) edges to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.column_stack([nodes, nodes[parent]])[nodes != nodes[parent]]


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "other", lowest=("min", "least(node, other)")
    )
