"""Exact search for the largest inner products, by buckets of vectors of similar length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.common import saved, table
from stockflow.llm.vectors import block_count, dealt, usable

#: Buckets per doubling of the length.
STEPS = 8
#: Slack for rounding in the pruning tests, which may keep too much but never too little.
SLACK = 1e-9


def quantized(vectors: np.ndarray) -> np.ndarray:
    return np.floor(256.0 * vectors.astype(np.float64))


def products(rows: np.ndarray, query: np.ndarray, bound: float) -> np.ndarray:
    """Exact integer inner products; beyond the 64-bit range they stay at its ends."""
    if bound < 2.0**53:
        return (rows @ query).astype(np.int64)
    exact = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in rows]
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in exact], np.int64)


class Bucket:
    """Vectors of one bucket with two ways to rule out those below a score."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors**2).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self.unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.by_coordinate: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def candidates(self, query: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Rows that can reach ``least``. The bucket's cosine threshold decides how to prune."""
        longest = self.lengths[0]
        if least <= 0 or length == 0 or longest == 0:
            return slice(None) if least <= 0 else slice(0, 0)
        cosine = least / (length * longest) - SLACK
        if cosine > 1:
            return slice(0, 0)
        enough = int(np.searchsorted(-self.lengths, -(least / length) * (1 - SLACK), side="right"))
        if enough < len(self.ids) // 2:
            return slice(0, enough)
        # A unit vector at this cosine or nearer has its coordinate f within this interval
        f = int(np.argmax(np.abs(query)))
        x = query[f] / length
        spread = np.sqrt(max(0.0, (1 - x * x) * (1 - cosine * cosine)))
        if f not in self.by_coordinate:
            order = np.argsort(self.unit[:, f], kind="stable")
            self.by_coordinate[f] = order, self.unit[order, f]
        order, values = self.by_coordinate[f]
        # beyond this cosine the interval is open on the query's side
        low = -1.0 if x < 0 and cosine <= -x else x * cosine - spread
        high = 1.0 if x > 0 and cosine <= x else x * cosine + spread
        return order[np.searchsorted(values, low - SLACK, "left"): np.searchsorted(values, high + SLACK, "right")]

    def best(self, query_id: int, query: np.ndarray, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        length = float(np.sqrt((query**2).sum()))
        rows = self.candidates(query, length, least)
        ids = self.ids[rows]
        scores = products(self.vectors[rows], query, length * (self.lengths[0] if len(self.lengths) else 0))
        own = ids != query_id
        ids, scores = ids[own], scores[own]
        top = np.lexsort((ids, -scores.astype(np.float64), -scores))[:k] if len(ids) <= 4 * k else None
        if top is None:
            edge = np.partition(scores, len(scores) - k)[len(scores) - k]
            near = np.flatnonzero(scores >= edge)
            top = near[np.lexsort((ids[near], -scores[near]))][:k]
        return ids[top], scores[top]


def search_bucket(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            bucket = Bucket(rows["id"].to_numpy(), quantized(np.stack(rows["vector"])))
            for query_id, vector, least in zip(queries["id"], quantized(np.stack(queries["vector"])), queries["least"]):
                ids, scores = bucket.best(query_id, vector, k, least)
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    return search


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner products of quantized vectors.

    Components count as ``floor(256 * x)``. Ties go to the smaller key. Returns ``query_id``,
    ``rank`` from 1, ``key`` and ``score``; fewer than ``k`` rows where there are fewer others.

    Rows are grouped by length, and large groups dealt into blocks, each compared with a block of
    queries in one task. A first bucket gives every query a score that its results must reach;
    from it follow the buckets that a query skips whole, and the pruning in the others.

    Vectors that are null or empty or hold null or non-finite components take no part, nor do
    rows with a null key. Vectors of different sizes are never compared. A row repeated with the
    same key is not a result of its own query; as a query it asks once, with the smallest of its
    vectors if they differ.
    """
    x = F.transform("vector", lambda c: F.floor(c.cast("double") * 256).cast("double"))
    length = F.sqrt(F.aggregate(x, F.lit(0.0), lambda s, c: s + c * c))
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull()).withColumn("length", length).withColumn("size", F.size("vector"))
    rows = rows.withColumn("step", F.coalesce(F.floor(F.log2("length") * STEPS), F.lit(-1)).cast("int"))
    # at most a few thousand groups: lengths of doubles span so many doublings
    groups = rows.groupBy("size", "step").agg(block_count(F.count("*")).alias("blocks"), F.max("length").alias("longest"))
    rows = saved(rows.join(groups, ["size", "step"]).withColumn("block", dealt(F.col("id"), F.col("blocks"))), "vectors")

    bucket = ["size", "step", "block"]
    buckets = rows.groupBy(bucket).agg(F.max("length").alias("longest"), F.count("*").alias("n"))
    # the first bucket of a size: the longest vectors among the buckets that can fill a result
    order = F.struct((F.col("n") > k).alias("full"), "longest", "step", "block")
    first = buckets.groupBy("size").agg(F.max(order).alias("first")).select("size", "first.step", "first.block")
    # a query that is there several times asks once
    queries = rows.where("is_query").groupBy("id").agg(F.min(F.struct("size", "vector", "length")).alias("q"))
    queries = queries.select("id", "q.vector", "q.size", F.col("q.length").alias("query_length"))
    query_blocks = queries.groupBy("size").agg(block_count(F.count("*")).alias("query_blocks"))
    queries = queries.join(query_blocks, "size").withColumn("query_block", dealt(F.col("id"), F.col("query_blocks")))

    def search(asked: DataFrame, within: DataFrame) -> DataFrame:
        """Compare ``asked`` with its buckets, each cut into as many copies as there are query blocks."""
        keys = [*bucket, "query_block"]
        copies = rows.select(*bucket, "id", "vector").join(within, bucket, "left_semi").join(query_blocks, "size")
        copies = copies.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
        asked = asked.select(*keys, "id", "vector", "least")
        copies = copies.select(*keys, "id", "vector")
        # both sides come from the same table; new column identities keep them apart
        return asked.toDF(*asked.columns).groupBy(keys).cogroup(copies.toDF(*copies.columns).groupBy(keys)).applyInPandas(search_bucket(k), "query_id long, id long, score long")

    started = saved(search(queries.join(first, "size").withColumn("least", F.lit(float("-inf"))), first), "first-results")
    kth = started.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    bound = F.when(F.col("n") >= k, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    rest = buckets.join(first, bucket, "left_anti")
    asked = queries.join(kth.select(F.col("query_id").alias("id"), bound.alias("least")), "id", "left").fillna(float("-inf"), "least")
    asked = asked.join(rest, "size").where(F.col("query_length") * F.col("longest") * (1 + SLACK) >= F.col("least"))
    found = started.unionByName(search(asked, rest))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    found = found.select("query_id", rank.alias("rank"), F.col("id").alias(key), "score")
    return found.where(F.col("rank") <= k)


def nearest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
