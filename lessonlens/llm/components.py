"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lessonlens.llm.storage import cut_lineage


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``node``, pre-aggregated before the shuffle."""
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"),
                                          F.col("node").alias("other")))
    return (both.join(_lowest(both), "node").filter(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"),
                    F.least("node", "lowest").alias("other")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    met = edges.join(_lowest(edges), "node")
    return (met.select(F.when(F.col("other") == F.col("lowest"), F.col("node"))
                       .otherwise(F.col("other")).alias("node"),
                       F.col("lowest").alias("other"))
            .distinct())


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node points at one other node that points nowhere."""
    roles = (edges.select(F.col("node").alias("id"), F.lit(1).alias("points"))
             .unionByName(edges.select(F.col("other").alias("id"), F.lit(0).alias("points")))
             .groupBy("id").agg(F.sum("points").alias("out"), F.count("*").alias("all")))
    return roles.filter((F.col("out") > 1) | (
        (F.col("out") == 1) & (F.col("all") > 1))).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """Component of every node of ``links`` (``a``, ``b``): ``node``, ``component``.

    ``component`` is the smallest node reachable; a node that is its own
    component's smallest has no row. Links may repeat, run either way and join
    a node to itself. Alternates large-star and small-star steps, whose number
    grows with the logarithm of the graph; no neighbour list is ever gathered
    in one place, so a node may have any number of links. Each step's edges are
    written to the checkpoint folder.
    """
    edges = cut_lineage(links.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("node"),
                                F.least("a", "b").alias("other")).distinct())
    while not _is_settled(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "component")
