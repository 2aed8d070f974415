"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationpulse.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``; the result has ``node`` and
    ``component``. Links lead from the larger node to the smaller one. Every
    round moves their ends to the smallest node around the end, then hooks all
    smaller neighbours of a node to the smallest of them (alternating large and
    small stars), until each node has one link, to a node without any. A node
    with very many links only takes part in aggregates and joins.
    """
    edges = stored(_downward(links), "components")
    while not _finished(edges):
        moved = _downward(edges.join(_least(edges).withColumnRenamed("a", "b"), "b", "left")
                          .select("a", F.coalesce("least", "b").alias("b")))
        hooked = (moved.join(_least(moved), "a")
                  .select("least", F.explode(F.array("a", "b")).alias("a"))
                  .select("a", F.col("least").alias("b")))
        edges = stored(_downward(hooked), "components")
    ends = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        ends.select("node", F.col("node").alias("component")))


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger node to the smaller one."""
    return (links.where("a != b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _finished(edges: DataFrame) -> bool:
    if not edges.groupBy("a").count().where("count > 1").isEmpty():
        return False
    return edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()
