"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import saved


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Every linked node with the smallest node that it reaches: ``node``, ``component``.

    Alternates two steps until nothing changes, which takes a number of rounds that grows with
    the logarithm of the graph: each node hands its larger neighbours to its smallest one (large
    star), then its smaller ones (small star). A node with very many links is reduced to its
    minimum before the shuffle. Links with a null end and loops are ignored.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    edges = saved(edges.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b"))
        large = saved(large.where(a != b).distinct(), "links")

        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.when(b == F.col("m"), a).otherwise(b).alias("a"), F.col("m").alias("b"))
        edges = saved(small.where(a != b).distinct(), "links")

        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    # every node now links to its component's smallest one
    return edges.select(a.alias("node"), b.alias("component")).unionByName(
        edges.select(b.alias("node"), b.alias("component")).distinct()
    )
