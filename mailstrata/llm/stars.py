"""Find connected components, representing each as a star graph rooted at its smallest id."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from mailstrata.llm.tasks import Batches, map_batches, iter_group_batches
from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize

EDGE_SCHEMA = "child bigint, parent bigint"


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each child to the smallest id in its component, given edges from a larger ``child`` to a smaller ``parent``.

    In each iteration, tasks first contract their local edges into stars, which merges the parents of each child.
    Pointer jumping then redirects each edge to its parent's smallest parent, which halves every path. Edges are
    partitioned by child, so no task has to collect a whole component, and the number of iterations is roughly
    logarithmic in the length of the longest path.
    """
    while True:
        edges_by_child = edges.repartition("child").sortWithinPartitions("child")
        edges = materialize(
            map_batches(edges_by_child, _contract_edges, EDGE_SCHEMA), "links"
        )
        # With a self-loop on each parent, the edges form stars if and only if no id has two distinct parents.
        parents_by_id = edges.select(
            explode(array("child", "parent")).alias("id"), "parent"
        ).groupBy("id")
        parent_bounds = parents_by_id.agg(
            F.min("parent").alias("least"), F.max("parent").alias("greatest")
        )
        parent_updates = materialize(
            parent_bounds.filter("least < greatest").select(
                col("id").alias("parent"), "least"
            ),
            "jumps",
        )
        if parent_updates.isEmpty():
            return edges.distinct()
        joined_df = large_lookup(edges, parent_updates, ["parent"], ["child"], "left")
        edges = joined_df.select("child", coalesce("least", "parent").alias("parent"))


def build_spanning_stars(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root id in ``edges`` to the smallest id in its connected component."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    root = np.arange(len(ids))
    while ((left := root[endpoints[0::2]]) != (right := root[endpoints[1::2]])).any():
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return np.column_stack([ids, ids[root]])[root != np.arange(len(ids))]


def build_edge_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Apply :func:`build_spanning_stars` to ``edges`` and return a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch(list(build_spanning_stars(edges).T), ["child", "parent"])


def _contract_edges(batches: Batches) -> Batches:
    for table in iter_group_batches(batches, "child"):
        yield build_edge_batch(
            np.column_stack([table["child"].to_numpy(), table["parent"].to_numpy()])
        )
