"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.operators.materialize import store


def components(links: DataFrame) -> DataFrame:
    """Smallest node that each node can reach over ``links`` (columns ``a`` and ``b``, long).

    Returns ``node`` and ``component`` for every linked node.  Each round hangs
    the neighbours of a node under the smallest of them, first the larger ones,
    then the smaller ones.  The number of links never grows, and rounds end
    once every component is a star.  A node with very many links costs many
    rows, never one large row.  Links of a node to itself and links with a null
    end are ignored.
    """
    links = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                              F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        links = both.where("b > a").join(lowest, "a").where("b > low").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hung = links.join(lowest, "a")
        links = store(hung.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.groupBy("a").agg(F.min("b").alias("b")).select(
                F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = now
