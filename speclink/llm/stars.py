"""Connected components by alternating large-star and small-star (Kiveris et al., SoCC 2014)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, inline, isnull

from speclink.llm.skew import with_group_aggregates
from speclink.operators.checkpoints import materialize, replace_checkpoint


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        inline(
            expr("array(struct(a AS node, b AS other), struct(b AS node, a AS other))")
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", F.min("other").alias("smallest")
    )
    return (
        neighbours.filter("other > node")
        .selectExpr("other AS a", "least(node, smallest) AS b")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = with_group_aggregates(
        edges, ["a"], "b", F.min("b").alias("smallest")
    )
    return smaller_neighbours.selectExpr(
        "IF(b = smallest, a, b) AS a", "smallest AS b"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.max("other").alias("largest"))
    )
    return nodes.filter("smallest < node AND smallest < largest").count() == 0


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each non-root node ``a`` to its root ``b``, the smallest node in its component.

    No step increases the edge count or collects a node's neighbours into one task. Each iteration is checkpointed, so
    a lost executor costs at most one iteration. A chain of n nodes takes about log n iterations.
    """
    edges = materialize(
        edges.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    )
    while True:
        edges = replace_checkpoint(_small_star(_large_star(edges)), edges)
        if _is_star_forest(edges):
            return edges


def with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Join on ``id`` to add ``component_id`` and ``kept``, which is true only for each component's smallest id."""
    labelled = df.join(components.selectExpr("a AS id", "b"), "id", "left")
    return labelled.withColumns(
        {"component_id": coalesce("b", "id"), "kept": isnull("b")}
    ).drop("b")


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find on edges (``a[i]``, ``b[i]``) within one task and return the edge indices of a spanning forest.

    ``roots`` maps each node to the smallest node in its set and is updated in place.
    """
    pending_edges = np.flatnonzero(roots[a] != roots[b])
    forest = [pending_edges[:0]]
    while len(pending_edges):
        endpoint_roots = roots[a[pending_edges]], roots[b[pending_edges]]
        encoded_links = np.full(len(roots), len(roots) * len(a))
        np.minimum.at(
            encoded_links,
            np.maximum(*endpoint_roots),
            np.minimum(*endpoint_roots) * len(a) + pending_edges,
        )
        roots_to_merge = np.flatnonzero(encoded_links < len(roots) * len(a))
        roots[roots_to_merge], selected_edges = np.divmod(
            encoded_links[roots_to_merge], len(a)
        )
        forest.append(selected_edges)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
        pending_edges = pending_edges[
            roots[a[pending_edges]] != roots[b[pending_edges]]
        ]
    return np.concatenate(forest)
