"""Distributed connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytab.operators.joins import salted_join
from skytab.runtime import stage_as_parquet


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a single task's edges to one (node, root) edge per non-root node, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("high", "low")
    return salted_join(edges, min_neighbors, ["low"], "left", ["high"]).selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    joined = salted_join(edges, _min_neighbors(edges), ["high"], "inner", ["low"])
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("is_high") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").count() == 0


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (`left`, `right`) edges, return each `node` with its `root`, the smallest node in its component.

    Roots have no row of their own. The iteration count is logarithmic in component size, no step
    increases the edge count, and salted joins spread the edges of high-degree nodes across tasks.
    """
    edges = pairs.filter("left != right").selectExpr(
        "greatest(left, right) AS high", "least(left, right) AS low"
    )
    # Stage as Parquet: a checkpoint would keep the size estimate, which every join squares until planning takes hours.
    edges = stage_as_parquet(edges.distinct())
    while not _is_star_forest(edges):
        for step in (_small_star, _large_star):
            edges = stage_as_parquet(step(edges).distinct())
    return edges.selectExpr("high AS node", "low AS root")
