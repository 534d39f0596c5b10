"""Connected components by iterative graph contraction.

In each iteration, every node points to its minimum neighbour (itself included) and merges into
that neighbour's target. Anchors are minimum row IDs, so ordering by node ID usually collapses a
graph in two or three iterations. Whenever an iteration fails to halve the edge count, the next
uses a pseudo-random order instead. That shrinks any graph by a constant factor, so even a long
chain takes O(log n) iterations (Boegeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigledger.operators.joins import join_dimension, materialize_for_size_stats
from gigledger.sources.scratch import materialize, materialize_result


def find_token_components(row_tokens: DataFrame) -> DataFrame:
    """Assign each ``token`` a ``component`` ID, shared by tokens transitively linked through rows.

    ``row_tokens`` pairs each token with the bigint ``row_id`` of a row containing it. A row links
    only to the anchor (first row) of each of its tokens, so edges never outnumber input pairs.
    """
    anchors = materialize(
        row_tokens.groupBy("token").agg(F.min("row_id").alias("node"))
    )
    edges = join_dimension(
        row_tokens, anchors, ["token"], "inner", spread_by=["row_id"]
    )
    components = connected_components(edges.selectExpr("row_id AS a", "node AS b"))
    return join_dimension(
        anchors, components, ["node"], spread_by=["token"]
    ).selectExpr("token", "coalesce(component, node) AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``.

    Only nodes with an edge (``a``, ``b``) to a different node are returned.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    edges, edge_count = _simplify_edges(edges)
    mappings = []
    order_expr = "other"
    is_randomized = False
    while edge_count or not mappings:
        is_randomized |= order_expr != "other"
        pointers = materialize(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, other)")
            .groupBy("node")
            .agg(
                F.expr(f"min_by(other, {order_expr}) AS component"),
                F.count("*").alias("degree"),
            )
        )
        # Only high-degree nodes can be hot keys in this iteration's joins.
        pointers, degrees = pointers.drop("degree"), pointers.drop("component")
        mappings.append(materialize(_compose_mappings(pointers, pointers, degrees)))
        for endpoint in "ab":
            targets = mappings[-1].toDF(endpoint, f"new_{endpoint}")
            counts = degrees.toDF(endpoint, "degree")
            edges = join_dimension(
                edges, targets, [endpoint], "inner", spread_by=["a", "b"], counts=counts
            )
        prev_edge_count = edge_count
        edges, edge_count = _simplify_edges(
            edges.selectExpr("new_a AS a", "new_b AS b")
        )
        order_expr = (
            "other"
            if 2 * edge_count <= prev_edge_count
            else f"xxhash64({len(mappings)}, other)"
        )

    # Compose the mappings in reverse, starting from the smallest graph, so each is joined once.
    components = mappings.pop()
    while mappings:
        components = _compose_mappings(mappings.pop(), components)
        if mappings or is_randomized:
            components = materialize(components)
    if is_randomized:
        min_nodes = (
            components.groupBy("component").agg(F.min("node")).toDF("node", "component")
        )
        return _compose_mappings(components, materialize_for_size_stats(min_nodes))
    return components


def _compose_mappings(
    first: DataFrame, second: DataFrame, counts: DataFrame | None = None
) -> DataFrame:
    """Map each node through ``first``, then through ``second`` where it has a match."""
    first = first.toDF("node", "via")
    second = second.toDF("via", "component")
    counts = None if counts is None else counts.toDF("via", "degree")
    joined = join_dimension(first, second, ["via"], spread_by=["node"], counts=counts)
    return joined.selectExpr("node", "coalesce(component, via) AS component")


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct non-loop edges, materialized to truncate the lineage, and their count."""
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    distinct_edges = materialize(normalized.distinct())
    return distinct_edges, distinct_edges.count()
