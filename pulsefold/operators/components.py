"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, the edge count never grows, and a node's neighbours are
only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsefold.operators.groups import join_back
from pulsefold.storage import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to its `root`, the smallest reachable node.

    Root nodes have no row of their own.
    """
    edges = materialize(
        input_edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = join_back(edges, min_neighbours, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        join_back(edges, min_neighbours, ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node that has a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, has_root)"
    )
    node_status = endpoints.groupBy("member").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS open")
    )
    return node_status.filter("open").isEmpty()
