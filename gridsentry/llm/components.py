"""Connected components of a large graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridsentry.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``edges``.

    ``edges`` has two columns of one orderable type. Every round links the
    neighbours of each node to the smallest of them, first the larger ones and
    then the smaller ones, until the graph is a set of stars. A round is one
    aggregation and one join on narrow rows; no neighbour list is ever gathered.
    """
    a, b = edges.columns
    links = stored(_ordered(edges.select(F.col(a).alias("node"), F.col(b).alias("root"))), "links")
    while True:
        after = stored(_link_smaller(_link_larger(links)), "links")
        if _mark(after) == _mark(links):
            roots = after.select(F.col("root").alias("node"), "root").distinct()
            return after.unionByName(roots)
        links = after


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return (
        links.where("node != root")
        .select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
        .distinct()
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    larger = links.select(F.col("root").alias("node"), F.col("node").alias("far"))
    return _ordered(larger.join(smallest, "node").select(F.col("far").alias("node"), F.col("least").alias("root")))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return _ordered(moved.unionByName(smallest.select("node", F.col("least").alias("root"))))


def _mark(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
