"""Connected components and shortest paths over a table of edges (``source``, ``target``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.joins import join_skewed_lookup
from airshed.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node ID in its ``component``. The minimum node itself is omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain of length n converges in about log(n) iterations.
    """
    oriented = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    current_edges = materialize(oriented.filter("high != low").distinct(), "links")
    while not _is_star_forest(current_edges):
        current_edges = materialize(
            _small_star(materialize(_large_star(current_edges), "links")), "links"
        )
    return current_edges.selectExpr("high AS node", "low AS component")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each source to each reachable target. Self-loops count as 0 hops.

    Each iteration extends the longest paths with all known paths, doubling the maximum length covered.
    """
    paths = materialize(
        edges.selectExpr(
            "source", "target", "int(source != target) AS hops"
        ).distinct(),
        "paths",
    )
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        suffixes = paths.selectExpr(
            "source AS via", "target", f"hops + {max_hops} AS hops"
        )
        extended = (
            frontier.selectExpr("source", "target AS via")
            .join(suffixes, "via")
            .drop("via")
        )
        shortest = (
            paths.unionByName(extended)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        paths = materialize(shortest, "paths")
        max_hops = 2 * max_hops
    return paths


def _lowest_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's lowest neighbour, if it has a lower one."""
    joined = join_skewed_lookup(edges, _lowest_neighbors(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = join_skewed_lookup(edges, _lowest_neighbors(edges, "high"), ["high"])
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high AND degree > 1").isEmpty()
