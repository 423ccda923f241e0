"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest one (or itself)."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    return both.where("root > node").join(least, "node").select(
        F.col("root").alias("node"), F.col("low").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("low"))
    return edges.join(least, "node").select(
        F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root")) \
        .where("node > root").distinct()


def connect(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for every
    node but the roots themselves.

    ``edges`` has ``node`` and ``root`` with ``node > root``.  The rounds
    (large star, then small star) shorten paths geometrically; each is two joins
    on nodes, and the minimum of a much-linked node is combined before the
    shuffle.
    """
    edges = saved(edges, "edges")
    while True:
        edges = saved(_small_star(_large_star(edges)), "components")
        rows, nodes = edges.agg(F.count("node"), F.count_distinct("node")).first()
        inner = edges.select(F.col("node").alias("root"))
        if rows == nodes and edges.join(inner, "root", "left_semi").isEmpty():
            return edges
