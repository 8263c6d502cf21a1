"""Mix sources to target weights by Pfair scheduling of their blocks.

Rows of a source are cut into blocks. In the ideal mix all sources flow at once, each at its weight's
share of those that still have rows. A block may not run before the slot in which the ideal mix begins
it, and must have run by the end of the slot in which the ideal mix ends it. The released block with
the earliest deadline goes first. That keeps every source, after any number of slots, less than one
block away from its share, however long the mix. Blocks grow with very large tables, so that the
schedule stays small enough to be worked out in one place and sent to every task.

Sources without a weight of their own form one stream, in which row i of a source with weight w has
its turn at time (i + offset) / w.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.llm.common import table

#: The stream of all sources without a weight of their own.
OTHER = -1
#: Blocks of a stream whose slots are in one row of the plan.
PART = 1000
#: Rows of the shared stream that are numbered together, on average.
TURN_ROWS = 2048
#: Times within this many slots of a whole number count as that number.
ROUNDING = 1e-6


def schedule(blocks: Mapping[int, int], weights: Mapping[int, float]) -> dict[int, np.ndarray]:
    """For each stream the slots of its blocks, in order. Holds some 50 bytes a block."""
    streams = sorted((s for s, n in blocks.items() if n > 0), key=lambda s: blocks[s] / weights[s])
    if not streams:
        return {}
    n, w = np.array([blocks[s] for s in streams]), np.array([weights[s] for s in streams], float)
    # slots done when each stream runs out, the others having flowed on at their weights
    ends = n / w
    rates = np.cumsum(w[::-1])[::-1]
    done = np.cumsum(np.diff(ends, prepend=0.0) * rates)
    ends, done = np.append(0.0, ends), np.append(0.0, done)
    times = [np.interp(np.arange(count + 1) / weight, ends, done) for count, weight in zip(n, w)]
    release = np.concatenate([np.floor(t[:-1] + ROUNDING) for t in times]).astype(np.int64)
    deadline = np.concatenate([np.ceil(t[1:] - ROUNDING) for t in times]).astype(np.int64)
    owner = np.repeat(np.arange(len(streams)), n)

    order = np.argsort(release, kind="stable")
    run, ready, next_ = np.empty(len(order), np.int32), [], 0
    for slot in range(len(order)):
        while next_ < len(order) and (not ready or release[order[next_]] <= slot):
            heapq.heappush(ready, (int(deadline[order[next_]]), int(owner[order[next_]])))
            next_ += 1
        run[slot] = heapq.heappop(ready)[1]
    slots = np.split(np.argsort(run, kind="stable"), np.cumsum(n)[:-1])
    return dict(zip(streams, slots))


def numbered(rows: DataFrame, group: str, part: str, order: list, counts: DataFrame) -> DataFrame:
    """Add ``n``, each row's number within its group, by parts so that a large group is dealt over many tasks."""
    before = F.coalesce(F.sum("rows").over(Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    within = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    placed = rows.withColumn("within", within).join(counts.withColumn("before", before), [group, part])
    return placed.withColumn("n", F.col("before") + F.col("within")).drop("before", "within", "rows")


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float], key: str = "doc_id", source: str = "source", block_rows: int = 100, other_weight: float = 1.0,
    other_exponent: float = 1.0, most_blocks: int = 500_000,
) -> DataFrame:
    """Give every row its place in a mix of sources with the given target weights.

    Returns ``row`` (the whole input row as a struct) and ``place`` (a row's position; the order of
    the mix, with gaps after a source's last, shorter block). Every row is kept: when a source runs
    out, the others go on in proportion. Within a source, rows are in an order shuffled by key.

    Sources without a weight of their own, a null one included unless named, share ``other_weight``
    in proportion to their numbers of rows to the power ``other_exponent``. Weights must be positive.

    A block has ``block_rows`` rows, or as many more as it takes for all rows to fill no more than
    ``most_blocks`` blocks.
    """
    if any(w <= 0 for w in [*weights.values(), other_weight]):
        raise ValueError("weights must be positive")
    spark = docs.sparkSession
    streams = spark.createDataFrame([(n, i) for i, n in enumerate(weights)], "name string, stream int")
    hashed = F.xxhash64(F.lit("mix"), F.col(f"row.{key}"))
    rows = docs.select(F.struct(*docs.columns).alias("row")).withColumn("h", hashed)
    rows = rows.join(F.broadcast(streams), F.col(f"row.{source}").cast("string").eqNullSafe(F.col("name")), "left")
    label = F.coalesce(F.concat(F.lit("="), F.col(f"row.{source}").cast("string")), F.lit(""))
    rows = rows.select("row", "h", F.coalesce("stream", F.lit(OTHER)).alias("stream"), label.alias("label"))

    # 2^12 ranges hold some thousand rows each of 10 million; each further doubling adds a bit
    bits = max(1, (rows.count() >> 11).bit_length())
    rows = rows.withColumn("range", F.shiftrightunsigned("h", 64 - bits))
    counts = {r["stream"]: r["n"] for r in rows.groupBy("stream").agg(F.count("*").alias("n")).collect()}

    def in_source(part: DataFrame) -> DataFrame:
        return numbered(part, "label", "range", ["h", f"row.{key}"], part.groupBy("label", "range").agg(F.count("*").alias("rows")))

    placed = in_source(rows.where(F.col("stream") != OTHER)).select("row", "stream", "n")
    if OTHER in counts:
        others = rows.where(F.col("stream") == OTHER)
        shares = others.groupBy("label").agg(F.pow(F.count("*"), F.lit(other_exponent)).alias("weight"))
        total = shares.agg(F.sum("weight")).first()[0]
        offset = F.pmod(F.xxhash64("label"), F.lit(1 << 20)) / (1 << 20)  # else equal sources would all have their turns at once
        turns = in_source(others).join(shares, "label").withColumn("time", (F.col("n") + offset) / F.col("weight"))
        turns = turns.withColumn("turn", F.floor(F.col("time") * (total / TURN_ROWS))).drop("n")
        turns = numbered(turns, "stream", "turn", ["time", "label", "h"], turns.groupBy("stream", "turn").agg(F.count("*").alias("rows")))
        placed = placed.unionByName(turns.select("row", "stream", "n"))

    block_rows = max(block_rows, -(-sum(counts.values()) // most_blocks))
    slots = schedule({s: -(-n // block_rows) for s, n in counts.items()}, {**dict(enumerate(weights.values())), OTHER: other_weight})
    plan = [(s, i // PART, found[i : i + PART].tolist()) for s, found in slots.items() for i in range(0, len(found), PART)]
    plan = spark.createDataFrame(plan, "stream int, part long, slots array<long>")
    block = F.floor(F.col("n") / block_rows)
    placed = placed.withColumn("block", block).withColumn("part", F.floor(F.col("block") / PART)).join(F.broadcast(plan), ["stream", "part"])
    slot = F.get("slots", (F.col("block") % PART).cast("int"))
    return placed.select("row", (slot * block_rows + F.col("n") % block_rows).alias("place"))


def mix_tempered(docs: DataFrame, key: str = "doc_id", source: str = "source", exponent: float = 0.5, most: int = 1000) -> DataFrame:
    """``mix_sources`` with weights that raise small sources: each one's number of rows to the power ``exponent``.

    The ``most`` largest sources are scheduled one by one. The rest share the sum of their weights.
    """
    counts = docs.groupBy(F.col(source).cast("string").alias("name")).agg(F.count("*").alias("n"))
    weights = {r["name"]: r["n"] ** exponent for r in counts.orderBy(F.desc("n"), "name").limit(most).collect()}
    total = counts.agg(F.sum(F.pow("n", F.lit(exponent)))).first()[0] or 0.0
    rest = total - sum(weights.values()) if counts.count() > len(weights) else 1.0
    return mix_sources(docs, weights, key, source, other_weight=rest, other_exponent=exponent)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix whose weights are the square roots of the sources' sizes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_tempered(docs).select("row.doc_id", "row.source", "place")
