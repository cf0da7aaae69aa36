"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.llm.frames import materialize
from deskmill.operators.keyed import join_lookup

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def find_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to the smallest in its component."""
    nodes, node_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    forest = UnionFind(len(nodes))
    forest.unite(node_idx[: len(left)], node_idx[len(left) :])
    parents = nodes[forest.roots]
    return nodes[parents != nodes], parents[parents != nodes]


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            list(find_spanning_edges(batch[0].to_numpy(), batch[1].to_numpy())),
            ["node", "parent"],
        )


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its root, the smallest node in its component, as ``parent``.

    Each iteration merges edges that share a node within each batch, then redirects every edge to its smallest
    grandparent (pointer jumping), which halves path lengths. Edges always point to the smaller node, so the many edges
    into the root of a large component are never shuffled to a single task.
    """
    edges = edges.select("node", "parent")
    while True:
        # Sorting makes the reduction deterministic on task retry, so a shuffle can safely mix output from both attempts.
        reduced = edges.sortWithinPartitions("parent", "node").mapInArrow(
            _reduce_to_spanning_edges, EDGE_SCHEMA
        )
        edges = materialize(
            reduced.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_reduce_to_spanning_edges, EDGE_SCHEMA)
        )
        endpoints = edges.select(
            F.inline(F.array(_end("node", upward=1), _end("parent", upward=0)))
        )
        degrees = endpoints.groupBy("end").agg(
            F.sum("upward").alias("upward"), F.count("*").alias("all")
        )
        if not degrees.filter((F.col("upward") > 0) & (F.col("all") > 1)).count():
            return edges
        grandparents = (
            edges.groupBy("node")
            .agg(F.min("parent").alias("above"))
            .withColumnRenamed("node", "parent")
        )
        edges = join_lookup(edges, grandparents, ["parent"]).select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def _end(column: str, upward: int) -> Column:
    return F.struct(F.col(column).alias("end"), F.lit(upward).alias("upward"))


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each component's minimum ``node`` and ``first_id`` to distinct ``nodes`` as ``root`` and ``component_id``."""
    roots = find_roots(edges).withColumnRenamed("parent", "root")
    members = roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
    first_ids = members.join(nodes.select("node", "first_id"), "node")
    component_ids = join_lookup(
        members,
        first_ids.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    singleton_defaults = {
        "root": F.coalesce("root", "node"),
        "component_id": F.coalesce("component_id", "first_id"),
    }
    return nodes.join(component_ids, "node", "left").withColumns(singleton_defaults)
