"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, a path of length n takes about log(n) iterations, and the edges
of a high-degree node are only aggregated and joined, never collected in one place.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topcut.operators.joins import match
from topcut.sources.scratch import materialize

BATCHES_PER_SHORTCUT = 100


class UnionFind:
    """Disjoint sets over ``range(size)``. ``root`` maps each element to its set's minimum."""

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair ``(left[i], right[i])``."""
        while (unmerged := self.root[left] != self.root[right]).any():
            left = self.root[left[unmerged]]
            right = self.root[right[unmerged]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.root[self.root]) != self.root).any():
                self.root = grandparents


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable within a bounded chunk of edge batches."""
    for chunk in batched(batches, BATCHES_PER_SHORTCUT):
        links = [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        nodes, endpoint_indices = np.unique(links, return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.unite(*endpoint_indices)
        non_root = nodes != nodes[union_find.root]
        yield pa.record_batch(
            {"node": nodes[non_root], "parent": nodes[union_find.root][non_root]}
        )


def _symmetrise_edges(links: DataFrame) -> DataFrame:
    forward_edge = F.struct("node", F.col("parent").alias("neighbour"))
    reverse_edge = F.struct(
        F.col("parent").alias("node"), F.col("node").alias("neighbour")
    )
    return links.select(F.inline(F.array(forward_edge, reverse_edge)))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = links.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("least")
    )
    return (
        match(links, min_neighbours, ["parent"], "left")
        .select("node", F.coalesce("least", "parent").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = links.groupBy("node").agg(F.min("parent").alias("least"))
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        match(links, min_neighbours, ["node"])
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        _symmetrise_edges(links)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
        .filter("degree > 1 AND least < node")
        .isEmpty()
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two integer columns. Direction, duplicates, self-loops and nulls are ignored.
    """
    endpoints = [F.col(name).cast("long") for name in edges.columns]
    links = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    links = links.filter("parent < node").distinct()
    links = materialize(
        links.mapInArrow(_contract_local_components, "node long, parent long")
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.withColumnRenamed("parent", "root")
