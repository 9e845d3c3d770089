"""Connected components of a graph represented as an edge list with integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casalens.operators.joins import lookup_join
from casalens.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each non-root `node` to its `root`, the minimum node ID in its component.

    `edges` has the columns `node` and `other`. Large-star and small-star steps alternate until every component is a
    star (Kiveris et al., 2014), which takes a polylogarithmic number of iterations even on a path graph. No step
    collects a node's adjacency list, and each starts from a materialized table.
    """
    oriented = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).filter("node > other")
    while True:
        oriented = materialize(oriented.distinct())
        bidirectional = oriented.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbour_bounds = _neighbour_min_max(bidirectional)
        if neighbour_bounds.filter("lowest < node AND lowest < highest").isEmpty():
            return oriented.withColumnRenamed("other", "root")
        joined = lookup_join(
            oriented.toDF("higher", "node"), neighbour_bounds, ["node"], "higher"
        )
        oriented = _small_star(
            joined.selectExpr("higher AS node", "least(lowest, node) AS other")
        )


def local_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of `n_nodes` nodes with the minimum node ID in its component, given an in-memory edge list."""
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged_edges]]
        dst = roots[dst[unmerged_edges]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _neighbour_min_max(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(
            F.min("other").alias("lowest"), F.max("other").alias("highest")
        )
    )


def _small_star(oriented: DataFrame) -> DataFrame:
    """Connect each node and its lower-ID neighbours to the minimum ID among them."""
    joined = lookup_join(oriented, _neighbour_min_max(oriented), ["node"], "other")
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    )
