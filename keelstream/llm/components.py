"""Connected components, computed locally on arrays or distributed over an edge DataFrame."""

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from keelstream.llm.workspace import Workspace

_PENDING_LINKS = 1 << 20


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``count`` - 1 with the smallest node in their connected component."""
    root = np.arange(count)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        left, right = root[left], root[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return root


class SpanningForest:
    """Accumulates a task's edges and compacts them to one per node, preserving connectivity."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._pending = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between ``left[i]`` and ``right[i]`` for each index i."""
        if len(left):
            self._links.append(np.stack((left, right)))
            self._pending += len(left)
        if self._pending > max(_PENDING_LINKS, self._links[0].shape[1]):
            self.links()

    def links(self) -> np.ndarray:
        """Compact the edges into a 2 x n array of non-root nodes and their component roots.

        The root of a component is its smallest node.
        """
        nodes, endpoints = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
        self._links, self._pending = [np.stack((nodes, roots))[:, nodes != roots]], 0
        return self._links[0]


def connected_components(input_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map (node, other) edges to (node, root) rows, where root is the component's smallest node.

    Roots and isolated nodes are omitted. In each iteration, every node takes its smallest
    neighbour as its parent, parent edges are shortcut to the grandparent, and all other edges are
    rewired to the parents of their endpoints (after Liu and Tarjan, 2019). Path lengths halve, so
    even long chains converge in few iterations. Both sides of each join are materialised, which
    lets Spark broadcast a small side and split the skewed partition of a high-degree parent.
    """
    ordered_df = input_df.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges_df = workspace.save(
        "edges", ordered_df.filter(F.col("node") != F.col("other")).distinct()
    )
    while True:
        observation = Observation()
        parents_df = edges_df.groupBy("node").agg(F.min("other").alias("parent"))
        parents_df = workspace.save("parents", parents_df)
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("other", "above"), "other", "left"
        )
        is_parent_edge = F.col("other") == F.col("parent")
        new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        new_dst = F.coalesce("above", "other")
        rewired_df = joined_df.select(
            F.greatest(new_src, new_dst).alias("node"),
            F.least(new_src, new_dst).alias("other"),
            (~is_parent_edge | F.col("above").isNotNull()).alias("moved"),
        ).filter(F.col("node") != F.col("other"))
        deduplicated_df = rewired_df.groupBy("node", "other").agg(
            F.bool_and("moved").alias("new")
        )
        observed_df = deduplicated_df.observe(
            observation, F.count_if("new").alias("new")
        )
        previous_edges_df = edges_df
        edges_df = workspace.save("edges", observed_df.drop("new"))
        workspace.release(previous_edges_df, parents_df)
        if not observation.get.get("new"):
            return edges_df.toDF("node", "root")
