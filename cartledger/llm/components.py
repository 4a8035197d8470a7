"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartledger.session import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _least_around(edges: DataFrame) -> DataFrame:
    """The smallest node around each node, itself included, and whether it is ``open``.

    A node is open if it has two smaller neighbours, or a smaller and a larger one. Without
    open nodes, every edge leads to the smallest node of its component.
    """
    smaller = F.count_if(F.col("b") < F.col("a"))
    larger = F.max((F.col("b") > F.col("a")).cast("int"))
    return _both_ways(edges).groupBy("a").agg(F.min("b").alias("m"), (smaller + larger > 1).alias("open")).select(
        "a", F.least("a", "m").alias("m"), "open")


def _large_star(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around it."""
    return _both_ways(edges).where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    return (edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of undirected edges (a, b): columns node and component.

    The component is its smallest node and is not listed for itself. Loops, repeated
    edges and NULL ends are ignored. Every step is written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    most = edges.count()  # no step adds edges
    while True:
        # A join with a stored table can split the edges of a node that has very many.
        least = materialize(_least_around(edges), "components", 2 * most)
        if least.where("open").isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = materialize(_small_star(_large_star(edges, least).distinct()).distinct(), "components", most)
