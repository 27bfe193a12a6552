"""Connected components of a link table, by repeated local contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecglake.session import cut_lineage


def _pull(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of each node on the smallest one around it: the larger neighbours, or the node and its smaller ones."""
    if larger:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))
    near = both.join(lowest, F.col("a") == F.col("node"))
    if larger:
        pulled = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        pulled = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return pulled.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest node of each linked node's component: columns node and component.

    `links` has the long columns a and b. Nodes that are the smallest of their
    component are left out, as are nodes without links. The number of rounds grows with
    the logarithm of the longest chain; each is written to the shared folder.
    """
    edges, before = links.where("a <> b"), None
    while True:
        edges = cut_lineage(_pull(_pull(edges, larger=True), larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
