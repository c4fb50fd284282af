"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from mailstrata.operators.joins import large_lookup
from mailstrata.scratch import materialize, scratch_scope


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``vertex`` linked by undirected edges ``(a, b)`` and its ``component``, labelled by a member vertex.

    Each iteration merges every vertex into the lowest-hash vertex among itself and its neighbours. The graph
    shrinks by a constant factor regardless of topology, so the iteration count is logarithmic in the size of the
    largest component and the total work is linear. No step collects an adjacency list or a whole component.
    """
    with scratch_scope(edges_df.sparkSession):
        mappings: list[DataFrame] = []
        remaining_df = materialize(_normalize_edges(edges_df), "edges")
        while not remaining_df.isEmpty():
            mapping_df = materialize(
                _find_min_neighbours(remaining_df, seed=len(mappings)), "merges"
            )
            mappings.append(mapping_df)
            contracted_df = _relabel_vertices(
                _relabel_vertices(remaining_df, "a", mapping_df),
                "b",
                mapping_df,
                counted_in=remaining_df,
            )
            remaining_df = materialize(_normalize_edges(contracted_df), "edges")

        labels_df = remaining_df.select(
            col("a").alias("vertex"), col("b").alias("component")
        )
        for mapping_df in reversed(mappings):
            labels_df = _relabel_vertices(mapping_df, "component", labels_df)
        return materialize(labels_df, "components", keep=True)


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    non_loop_df = edges_df.filter(col("a") != col("b"))
    return non_loop_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_priority(vertex_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), vertex_col).alias("hash"),
            col(vertex_col).alias("vertex"),
        )

    min_endpoint = least(hash_priority("a"), hash_priority("b")).alias("lower_end")
    endpoints_df = edges_df.select(
        explode(array("a", "b")).alias("vertex"), min_endpoint
    )
    return endpoints_df.groupBy("vertex").agg(
        F.min("lower_end")["vertex"].alias("component")
    )


def _relabel_vertices(
    df: DataFrame,
    vertex_col: str,
    mapping_df: DataFrame,
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Replace each vertex in ``vertex_col`` with its component from ``mapping_df``, keeping unmapped vertices."""
    labels_df = mapping_df.select(
        col("vertex").alias(vertex_col), col("component").alias("_name")
    )
    joined_df = large_lookup(
        df, labels_df, [vertex_col], df.columns, "left", counted_in
    )
    return joined_df.withColumn(vertex_col, coalesce("_name", vertex_col)).select(
        df.columns
    )
