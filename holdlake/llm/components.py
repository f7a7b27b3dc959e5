"""Distributed connected components for graphs too large for a single process."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.llm.workers import Batches, map_batches
from holdlake.scratch import materialize

# Each edge points from a node to a node with a smaller ID.
LINK_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})
LINKS_PER_STEP = 1 << 20


class UnionFind:
    """Vectorized union-find over the nodes of a single task."""

    def __init__(self, nodes: np.ndarray):
        self._names, self._places = np.unique(nodes, return_inverse=True)
        self._parents = np.arange(len(self._names))

    def trees(self, positions: np.ndarray) -> np.ndarray:
        """Return the root index of the node at each position."""
        return self._parents[self._places[positions]]

    def apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the position pairs whose nodes are in different trees."""
        return self.trees(left) != self.trees(right)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees of the nodes at each pair of positions."""
        while (is_disjoint := self.apart(left, right)).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            roots = self.trees(np.stack([left, right]))
            np.minimum.at(self._parents, roots.max(axis=0), roots.min(axis=0))
            while (
                (grandparents := self._parents[self._parents]) != self._parents
            ).any():
                self._parents = grandparents

    def links(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its tree."""
        roots = self._names[self._parents]
        is_child = roots != self._names
        return pa.record_batch({"node": self._names[is_child], "root": roots[is_child]})


def connected_components(
    edges_df: DataFrame, links_per_step: int = LINKS_PER_STEP
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration runs union-find within each task, ``links_per_step`` edges at a time, and then
    applies pointer jumping. This halves path lengths, never increases the edge count, and avoids
    skew by keeping the edges of a high-degree root spread across tasks. Every iteration is
    materialized in the shared scratch directory.
    """

    def merge_trees(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_step:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        forest_df = materialize(map_batches(partitioned_df, merge_trees, LINK_SCHEMA))
        if _is_star_forest(forest_df):
            return forest_df
        parents_df = materialize(
            forest_df.groupBy("node").agg(F.min("root").alias("above"))
        )
        joined_df = forest_df.join(parents_df.toDF("root", "above"), "root", "left")
        edges_df = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    forest = UnionFind(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()])
    )
    forest.unite(*np.arange(2 * len(edges)).reshape(2, -1))
    return forest.links()


def _is_star_forest(forest_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = forest_df.select(
        F.posexplode(F.array("root", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0
