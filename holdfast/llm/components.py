"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.steps import materialize_step
from holdfast.operators.joins import join_dimension
from holdfast.scratch import releases_scratch


def _with_min_parent(edges: DataFrame, node_col: str) -> DataFrame:
    """Add ``least``, the minimum parent of the node in ``node_col``. The join is salted for high-degree nodes."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("parent").alias("least"))
        .withColumnRenamed("node", node_col)
    )
    return join_dimension(edges, min_parents, node_col, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(is_child) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


@releases_scratch
def _contract_edges(edges: DataFrame, nodes: int) -> DataFrame:
    large_star_edges = _with_min_parent(edges, "parent").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )
    joined_edges = _with_min_parent(materialize_step(large_star_edges, nodes), "node")
    small_star_edges = joined_edges.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return materialize_step(small_star_edges.distinct(), nodes)


@releases_scratch
def smallest_reachable(links: DataFrame, nodes: int) -> DataFrame:
    """Return each ``node`` with the minimum node of its connected component as ``parent``.

    ``links`` holds undirected edges (``left``, ``right``). The minimum node itself gets no output row.

    The number of iterations is logarithmic in the component size. Each step is materialized to shared
    storage, with a file count based on ``nodes``, the approximate number of nodes.
    """
    directed_edges = links.selectExpr(
        "greatest(left, right) AS node", "least(left, right) AS parent"
    )
    edges = materialize_step(directed_edges.filter("node <> parent").distinct(), nodes)
    while not _is_star_forest(edges):
        edges = _contract_edges(edges, nodes)
    return edges
