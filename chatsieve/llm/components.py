"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.sources.scratch import materialize


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``n_nodes - 1``."""
    parent = np.arange(n_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("root").alias("lowest")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return edges.join(_min_neighbours(edges, "node"), "node").selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    The join is salted to spread a high-degree node's edges across tasks. The node's own edge is
    replicated only for the salts in use, so low-degree nodes add no overhead.
    """
    n_salts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(n_salts)))
    root_lookup = (
        salted.select("root", "salt")
        .distinct()
        .join(_min_neighbours(edges, "root"), "root")
    )
    return salted.join(root_lookup, ["root", "salt"], "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each node in the edges ``(a, b)``; root is its component's smallest node.

    Alternates small-star and large-star steps until every component is a star (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), which shortens long paths geometrically.
    """
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    edges = materialize(pairs.filter("a != b").select(*endpoints).distinct())
    while not _has_converged(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))).distinct())
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
