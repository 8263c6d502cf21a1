"""Hard negatives: rows of another label that score just below an anchor's positives.

Rows are written in the order of a Hilbert curve, so that a block of neighbouring rows covers a small
box. A block's box (its zone map) bounds the scores that an anchor can find in it, and each anchor
reads only the blocks whose bounds meet its window of wanted scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import saved
from stockflow.llm.topk import products, quantized
from stockflow.llm.vectors import block_count, dealt, usable

#: Dimensions that the curve runs through, and its bits for each; together they fit a long.
AXES, BITS = 6, 10
#: Rows of a block: 2 to this power at most.
BLOCK_BITS = 12
#: Share of a bound's terms that rounding may cost.
SLACK = 1e-12


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``: whole numbers below ``2**bits``, one per axis.

    Each bit level turns the curve's frame (an exchange or a reflection of axes) for the levels below;
    the turned bits, read as a Gray code, are the digits of the position.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(upper, below, swap)
            x[axis] ^= swap
    position = np.zeros(x.shape[1], np.int64)
    parity = np.zeros_like(position)
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= (x[axis] >> level) & 1
            position = position << 1 | parity
    return position


def curve_position(rows: DataFrame, vector: str) -> Column:
    """Where a vector lies on a Hilbert curve through the dimensions that vary most over all rows."""
    spread = rows.select(F.posexplode(vector)).groupBy("pos").agg(F.avg("col").alias("mean"), F.stddev_pop("col").alias("sd"))
    axes = [r for r in spread.orderBy(F.desc("sd"), "pos").limit(AXES).collect() if r["sd"]]
    if not axes:
        return F.lit(0).cast("long")
    # three standard deviations to each side cover the curve's range; rows beyond lie at its ends
    share = [(F.coalesce(F.get(vector, r["pos"]).cast("double"), F.lit(0.0)) - r["mean"]) / (6 * r["sd"]) + 0.5 for r in axes]
    cells = F.array(*(F.greatest(F.lit(0), F.least(F.lit(2**BITS - 1), F.floor(s * 2**BITS))).cast("int") for s in share))

    @F.pandas_udf("long")
    def position(cells: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack(cells)) if len(cells) else [], dtype="int64")

    return position(cells)


def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each block, or the parts of it that lie in different batches."""
    for batch in batches:
        for _, piece in batch.groupby(["size", "block"], sort=False):
            yield piece


def zone_maps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Lowest and highest component per dimension, and lowest and highest label, of each block."""
    for piece in pieces(batches):
        x, labels = quantized(np.stack(piece["vector"])), piece["label"]
        yield pd.DataFrame({
            "size": piece["size"].iloc[:1], "block": piece["block"].iloc[:1], "low": [x.min(axis=0)], "high": [x.max(axis=0)],
            "label_low": labels.min(), "label_high": labels.max(),
        })


def all_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products of all ``anchors`` with all ``rows``; beyond the 64-bit range they stay at its ends."""
    longest = np.sqrt((anchors**2).sum(axis=1).max()) * np.sqrt((rows**2).sum(axis=1).max())
    if longest < 2.0**53:
        return (anchors @ rows.T).astype(np.int64)
    return np.stack([products(rows, a, longest) for a in anchors])


def first(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores; ties go to the smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > 4 * k:
        edge = np.partition(scores[at], len(at) - k)[len(at) - k]
        at = at[scores[at] >= edge]
    return at[np.lexsort((ids[at], ~scores[at]))][:k]


def nearby_positives(k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Anchors with a score that their ``k`` best positives reach: the k-th best in the anchor's own block."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces(batches):
            anchors = piece[piece["is_anchor"]]
            if not len(anchors):
                continue
            ids, labels, x = piece["id"].to_numpy(), piece["label"].to_numpy(), quantized(np.stack(piece["vector"]))
            least = []
            for i, label, row in zip(anchors["id"], anchors["label"], all_scores(x[piece["is_anchor"]], x)):
                own = np.sort(row[(labels == label) & (ids != i)])
                least.append(float(own[-k]) if len(own) >= k else -np.inf)
            yield anchors[["id", "label", "vector", "size"]].assign(least=least, most=np.inf)

    return search


def blocks_to_read(same_label: bool) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Which blocks may hold scores between an anchor's ``least`` and ``most``, by interval arithmetic."""
    def choose(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        if not len(anchors) or not len(zones):
            return anchors.assign(block=0).iloc[:0]
        x, low, high = quantized(np.stack(anchors["vector"])), np.stack(zones["low"]), np.stack(zones["high"])
        up, down = np.maximum(x, 0), np.minimum(x, 0)
        slack = SLACK * (np.abs(x) @ np.maximum(np.abs(low), np.abs(high)).T)
        out = up @ high.T + down @ low.T + slack < anchors["least"].to_numpy()[:, None]
        out |= up @ low.T + down @ high.T - slack > anchors["most"].to_numpy()[:, None]
        label, label_low, label_high = anchors["label"].to_numpy()[:, None], zones["label_low"].to_numpy(), zones["label_high"].to_numpy()
        out |= (label < label_low) | (label > label_high) if same_label else (label == label_low) & (label == label_high)
        anchor, zone = np.nonzero(~out)
        # a block whose rows lay in two batches has two zone maps
        return anchors.iloc[anchor].assign(block=zones["block"].to_numpy()[zone]).drop_duplicates(["id", "block"])

    return choose


def best_positives(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            scores = all_scores(quantized(np.stack(anchors["vector"])), quantized(np.stack(rows["vector"])))
            for i, label, row in zip(anchors["id"], anchors["label"], scores):
                at = first(row, ids, (labels == label) & (ids != i), k)
                found.append(pd.DataFrame({"anchor_id": i, "positive_id": ids[at], "positive_score": row[at]}))
        return pd.concat(found)

    return search


def best_negatives(k: int, percent: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"anchor_id": [], "positive_score": [], "negative_id": [], "negative_score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            scores = all_scores(quantized(np.stack(anchors["vector"])), quantized(np.stack(rows["vector"])))
            for i, label, wanted, row in zip(anchors["id"], anchors["label"], anchors["wanted"], scores):
                for positive in wanted:
                    at = first(row, ids, (labels != label) & (row >= lowest(int(positive), percent)) & (row <= positive), k)
                    found.append(pd.DataFrame({"anchor_id": i, "positive_score": positive, "negative_id": ids[at], "negative_score": row[at]}))
        return pd.concat(found)

    return search


def lowest(positive: int, percent: int) -> int:
    """The least whole score that is ``percent`` of a positive's or more."""
    return -(-positive * percent // 100)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
    key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels just below it.

    Scores are inner products of vectors whose components count as ``floor(256 * x)``. An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label. Negatives of a
    positive score at least ``percent`` of it and at most as much; the ``negatives`` highest are
    returned, with ``rank`` from 1. Ties go to the smaller key. A positive without such rows, or
    with a negative score, has no negatives.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``,
    ``negative_score``.

    Rows with a null key or label take no part, nor do vectors that are null or empty or hold null or
    non-finite components. Vectors of different sizes are never compared. A repeated row counts once.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.size(vector).alias("size"),
    )
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull() & F.col("label").isNotNull())
    rows = saved(rows.withColumn("curve", curve_position(rows, "vector")), "curve-positions")
    # repeated rows meet in one range, so distinct() needs no further shuffle
    order = ["size", "curve", "id"]
    rows = rows.repartitionByRange(*order).distinct().sortWithinPartitions(*order)
    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS)
    rows = saved(rows.withColumn("block", block), "blocks")

    kind = dict(rows.dtypes)
    zones = saved(rows.mapInPandas(zone_maps, f"""size int, block long, low array<double>, high array<double>,
        label_low {kind["label"]}, label_high {kind["label"]}"""), "zone-maps")
    zone_groups = zones.groupBy("size").agg(block_count(F.count("*")).alias("zone_groups"))
    zones = zones.join(zone_groups, "size").withColumn("zone_group", dealt(F.col("block"), F.col("zone_groups")))
    asked = f"id long, label {kind['label']}, vector {kind['vector']}, size int, least double, most double"

    def read(anchors: DataFrame, fields: str, same_label: bool, search: Callable, result: str) -> DataFrame:
        """Choose each anchor's blocks, then compare each block with the anchors that want it."""
        sizes = anchors.groupBy("size").agg(block_count(F.count("*")).alias("anchor_groups"))
        anchors = anchors.join(sizes, "size").withColumn("anchor_group", dealt(F.col("id"), F.col("anchor_groups")))
        tile = ["size", "anchor_group", "zone_group"]
        left = anchors.join(zone_groups, "size").withColumn("zone_group", F.explode(F.sequence(F.lit(0), F.col("zone_groups") - 1)))
        right = zones.join(sizes, "size").withColumn("anchor_group", F.explode(F.sequence(F.lit(0), F.col("anchor_groups") - 1)))
        names = [f.split()[0] for f in fields.split(", ")]
        left, right = left.select(*names, "anchor_group", "zone_group"), right.drop("zone_groups", "anchor_groups")
        wanted = left.groupBy(tile).cogroup(right.groupBy(tile)).applyInPandas(blocks_to_read(same_label), f"{fields}, anchor_group int, zone_group int, block long")
        wanted = saved(wanted.drop("zone_group"), "wanted-blocks")
        # a block goes once to each group of anchors that wants it
        tile = ["size", "block", "anchor_group"]
        copies = rows.select("size", "block", "id", "label", "vector").join(wanted.select(tile).distinct(), ["size", "block"])
        # both sides come from the same table; new column identities keep them apart
        return wanted.groupBy(tile).cogroup(copies.toDF(*copies.columns).groupBy(tile)).applyInPandas(search, result)

    anchors = saved(rows.mapInPandas(nearby_positives(positives), asked), "anchors")
    found = read(anchors, asked, True, best_positives(positives), "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    best = saved(found.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("wanted")
    )
    # one window over all positives of an anchor; rounding must not narrow it
    least = F.element_at("wanted", 1).cast("double") * (percent / 100) * (1 - 1e-9) - 1
    anchors = anchors.drop("least", "most").join(windows, "id").withColumn("least", least)
    anchors = anchors.withColumn("most", F.element_at("wanted", -1).cast("double") * (1 + 1e-9))
    fields = f"{asked}, wanted array<bigint>"
    found = read(anchors, fields, False, best_negatives(negatives, percent), "anchor_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return best.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
