"""Group near-duplicate pairs into connected components, each labelled with its smallest id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from wordkin.operators.graphs import connected_components
from wordkin.operators.partitioning import salted_join
from wordkin.sources.scratch import materialize


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce one task's edges to a single edge per non-root node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    root = np.arange(len(nodes))
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root[root] != root).any():
            root = root[root]
        needs_merge = root[left] != root[right]
        left = root[left[needs_merge]]
        right = root[right[needs_merge]]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``(node, first_id, ...)``: the lowest ``first_id`` reachable via ``(src, dst)`` edges."""
    members = connected_components(edges).selectExpr(
        "explode(array(node, component)) AS node", "component"
    )
    members = members.groupBy("node").agg(F.min("component").alias("component"))
    members = materialize(members.join(nodes.select("node", "first_id"), "node"))
    labels = members.groupBy("component").agg(
        F.min("first_id").alias("component_id"), count("*").alias("n_rows")
    )
    assignments = salted_join(members, materialize(labels), ["component"]).select(
        "node", "component_id"
    )
    labelled = nodes.join(assignments, "node", "left")
    return materialize(
        labelled.withColumn("component_id", coalesce("component_id", "first_id"))
    )
