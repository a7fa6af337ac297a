"""Connected components of a graph represented as a DataFrame of edges.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Long paths shrink geometrically, and no step collects
an adjacency list, so a high-degree node needs no more memory than a leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators.skew import with_group_minimum
from yearbook.runtime import checkpoint_result


def find_connected_components(
    raw_edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per connected ``node``, labelled with the smallest node in its ``component``.

    ``raw_edges`` holds undirected edges in the columns ``node`` and ``other``. Each group defined
    by ``group_keys`` is a separate graph. Nodes with only self-loops are omitted.
    """
    edges = checkpoint_result(_canonicalize_edges(raw_edges, group_keys))
    while not _has_converged(edges, group_keys):
        edges = checkpoint_result(
            _small_star(checkpoint_result(_large_star(edges, group_keys)), group_keys)
        )
    members = F.explode(F.array("node", "other")).alias("node")
    return edges.select(
        *group_keys, members, F.col("other").alias("component")
    ).distinct()


def _make_edge(src: str, dst: str) -> Column:
    return F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))


def _canonicalize_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Orient edges from the larger node to the smaller, dropping self-loops and duplicates."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return (
        edges.filter(F.col("node") != F.col("other"))
        .select(*group_keys, *endpoints)
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return edges.select(
        *group_keys,
        F.inline(F.array(_make_edge("node", "other"), _make_edge("other", "node"))),
    )


def _large_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    neighbours = with_group_minimum(
        _symmetrize_edges(edges, group_keys), [*group_keys, "node"], "other", "least"
    )
    larger_neighbours = neighbours.filter(F.col("other") > F.col("node"))
    return _canonicalize_edges(
        larger_neighbours.withColumn("node", F.least("node", "least")), group_keys
    )


def _small_star(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_minimum(
        edges, [*group_keys, "node"], "other", "least"
    )
    new_edges = F.inline(
        F.array(_make_edge("node", "least"), _make_edge("other", "least"))
    )
    return _canonicalize_edges(
        smaller_neighbours.select(*group_keys, new_edges), group_keys
    )


def _has_converged(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return True if every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        _symmetrize_edges(edges, group_keys)
        .groupBy(*group_keys, "node")
        .agg(
            F.count("*").alias("links"),
            F.bool_or(F.col("other") < F.col("node")).alias("points_down"),
        )
    )
    return node_stats.filter(F.col("points_down") & (F.col("links") > 1)).isEmpty()
