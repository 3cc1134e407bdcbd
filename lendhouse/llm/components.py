"""Connected component utilities for grouping linked items."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from lendhouse.operators.graphs import find_connected_components
from lendhouse.operators.tables import skew_aware_join


class UnionFind:
    """Track the connected components of items 0 to `size` - 1 within a single task.

    Emitting each item's root instead of its edges preserves connectivity and keeps the task's output linear in size,
    even if every pair is linked.
    """

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def compute_component_min(
    nodes: DataFrame, edges: DataFrame, value_col: str
) -> DataFrame:
    """Return each `node` with the minimum of `value_col` over its connected component, itself included, as `lowest`."""
    with_roots = nodes.select("node", value_col).join(
        find_connected_components(edges), "node", "left"
    )
    components = with_roots.withColumn("root", coalesce("root", "node"))
    return skew_aware_join(
        components,
        components.groupBy("root").agg(F.min(value_col).alias("lowest")),
        "root",
    ).select("node", "lowest")
