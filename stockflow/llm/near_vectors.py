"""Near-duplicate embeddings, found through an inverted multi-index.

Each half of the unit vectors has its own codebook; a vector's home is the cell of the product
grid given by its nearest codeword in either half. A query visits cells from the nearest on, until
the target recall is reached, and verifies what it finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import saved, table
from stockflow.llm.components import connected_components
from stockflow.llm.vectors import block_count, dealt, usable

Codebooks = tuple[np.ndarray, np.ndarray]


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    return wide / np.sqrt((wide * wide).sum(axis=1, keepdims=True))


def codebook(points: np.ndarray, codewords: int, rounds: int = 10) -> np.ndarray:
    """Codewords by Lloyd's algorithm, from a fixed start."""
    centres = np.unique(points, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codewords, len(centres))).astype(int)]
    for _ in range(rounds):
        home = squared_distances(points, centres).argmin(axis=1)
        for c in np.unique(home):
            centres[c] = points[home == c].mean(axis=0)
    return np.unique(centres, axis=0)


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum(0, (points**2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres**2).sum(axis=1))


def sample_points(vectors: DataFrame, vector: str, max_rows: int = 20_000) -> np.ndarray | None:
    """At most ``max_rows`` unit vectors of the commonest size, those of smallest hash; None if there are none.

    They only decide how the table is divided and how far a traversal goes. Every vector is indexed.
    """
    size = vectors.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return None
    rows = vectors.where(F.size(vector) == size["size"]).select(vector).orderBy(F.xxhash64(vector)).limit(max_rows).collect()
    return unit(np.array([r[0] for r in rows]))


def fit_codebooks(points: np.ndarray, codewords: int) -> Codebooks:
    half = (points.shape[1] + 1) // 2
    return codebook(points[:, :half], codewords), codebook(points[:, half:], codewords)


def plane_distances(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest codeword of each point, and its squared distance to every codeword's region.

    A point of another codeword's region lies beyond the plane halfway between the two codewords,
    so this distance is never too large.
    """
    d = squared_distances(points, centres)
    home = d.argmin(axis=1)
    apart = np.sqrt(squared_distances(centres, centres))[home]
    beyond = (d - d[np.arange(len(d)), home][:, None]) / np.where(apart > 0, 2 * apart, 1)
    return home, np.maximum(0, beyond) ** 2


def stop_distance(points: np.ndarray, books: Codebooks, least_cosine: float, recall: float) -> float:
    """How far to traverse so that a share ``recall`` of the farthest partners to be found is met.

    It is measured on made partners: each point, turned towards others of the sample until their
    cosine is just ``least_cosine``. Partners nearer than that are met more often.
    """
    farthest = (2 - 2 * least_cosine) ** 0.5
    half = books[0].shape[1]
    far = [plane_distances(part, book)[1] for part, book in zip((points[:, :half], points[:, half:]), books)]
    row, needed = np.arange(len(points)), []
    for shift in range(1, min(len(points), 1 + -(-20_000 // len(points)))):
        towards = np.roll(points, shift, axis=0)
        towards = towards - (towards * points).sum(axis=1, keepdims=True) * points
        length = np.sqrt((towards**2).sum(axis=1, keepdims=True))
        partners = least_cosine * points + (1 - least_cosine**2) ** 0.5 * towards / np.where(length > 1e-6, length, np.inf)
        homes = [squared_distances(part, book).argmin(axis=1) for part, book in zip((partners[:, :half], partners[:, half:]), books)]
        needed.append(np.sqrt(far[0][row, homes[0]] + far[1][row, homes[1]]))
    return min(farthest, float(np.quantile(np.concatenate(needed), recall, method="higher"))) if needed else farthest


def traverse(far_1: np.ndarray, far_2: np.ndarray, stop: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells whose squared distances in both halves add up to ``stop`` or less: row, codeword, codeword.

    Both codebooks are put in order of distance. The nearest cells are then a staircase: with each
    farther codeword of one half, the first few of the other half that still fit.
    """
    order_1, order_2 = far_1.argsort(axis=1, kind="stable"), far_2.argsort(axis=1, kind="stable")
    near_1, near_2 = np.take_along_axis(far_1, order_1, 1), np.take_along_axis(far_2, order_2, 1)
    steps = []
    for i in range(near_1.shape[1]):
        row, j = np.nonzero(near_2 <= stop - near_1[:, i : i + 1])
        if not len(row):
            break
        steps.append((row, order_1[row, i], order_2[row, j]))
    return tuple(np.concatenate(part) for part in zip(*steps))


def visit_cells(books: Codebooks, reach: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cells of vectors: each one's home, and the others no farther than ``reach``.

    Vectors of another size than the codebooks' share one cell.
    """
    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = books
        for batch in batches:
            fits = batch["vector"].map(len).to_numpy() == first.shape[1] + second.shape[1]
            other = batch.loc[~fits, ["g"]].assign(cell=-1, home=True)
            if len(other):
                yield other
            for at in range(0, int(fits.sum()), 2048):
                part = batch[fits].iloc[at: at + 2048]
                points = unit(np.stack(part["vector"]))
                home_1, far_1 = plane_distances(points[:, : first.shape[1]], first)
                home_2, far_2 = plane_distances(points[:, first.shape[1]:], second)
                row, i, j = traverse(far_1, far_2, reach * reach + 1e-9)
                yield pd.DataFrame({
                    "g": part["g"].to_numpy()[row], "cell": (i * len(second) + j).astype(np.int32), "home": (home_1[row] == i) & (home_2[row] == j),
                })

    return cells


def compare_cell(least: float) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Links of visitors to the vectors at home in a cell.

    Per visitor: how many vectors it links to, counting copies. For the components, links that join
    what is connected within the block: each vector to the smallest one that it reaches here.
    """
    def compare(visitors: pd.DataFrame, homes: pd.DataFrame) -> pd.DataFrame:
        if not len(visitors) or not len(homes):
            return pd.DataFrame({"g": [], "other": [], "links": []}, dtype="int64")
        a, b = visitors["g"].to_numpy(), homes["g"].to_numpy()
        linked = unit(np.stack(visitors["vector"])) @ unit(np.stack(homes["vector"])).T >= least
        linked &= a[:, None] != b
        links = linked @ homes["copies"].to_numpy()
        row, column = np.nonzero(linked)
        top = np.iinfo(np.int64).max
        reach_a, reach_b = a.copy(), b.copy()
        while len(row):
            low = np.minimum(reach_a[row], reach_b[column])
            new_a, new_b = np.full(len(a), top), np.full(len(b), top)
            np.minimum.at(new_a, row, low)
            np.minimum.at(new_b, column, low)
            new_a, new_b = np.minimum(new_a, reach_a), np.minimum(new_b, reach_b)
            if (new_a == reach_a).all() and (new_b == reach_b).all():
                break
            reach_a, reach_b = new_a, new_b
        some = links > 0
        joined = linked.any(axis=0)
        return pd.concat([
            pd.DataFrame({"g": a[some], "other": reach_a[some], "links": links[some]}),
            pd.DataFrame({"g": b[joined], "other": reach_b[joined], "links": 0}),
        ])

    return compare


def link_vectors(
    vectors: DataFrame, least_cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    codewords: int | None = None, recall: float = 0.999,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    Returns one row per input row: ``key``, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest key reachable by links, its own included) and ``kept`` (whether that is its own).

    Equal vectors are compared once, and copies are always linked. ``recall`` is the share of pairs at
    just ``least_cosine`` that a vector is to find; it finds closer ones more often, and all with a
    ``recall`` of 1 (which visits every cell within the distance that belongs to the cosine). No pair
    below ``least_cosine`` is linked. Large cells are dealt into blocks.

    Vectors that are null, empty, zero or hold null or non-finite components, and rows with a null
    label, link with nothing; so do vectors of different sizes. Rows that repeat a key count as
    rows of their own; a row with a null key has a null ``component_id`` unless others link to it.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    takes_part = usable(F.col("vector")) & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = rows.withColumn("g", F.when(takes_part, F.xxhash64("label", "vector")))
    groups = saved(
        rows.where("g is not null").groupBy("g").agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("least")),
        "vectors",
    )
    if codewords is None:  # some 200 vectors a cell
        codewords = int(min(256, max(4, (groups.count() / 200) ** 0.5)))
    points = sample_points(groups, "vector")
    if points is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    books = fit_codebooks(points, codewords)
    reach = stop_distance(points, books, least_cosine, recall) if recall < 1 else (2 - 2 * least_cosine) ** 0.5
    cells = saved(groups.select("g", "vector").mapInPandas(visit_cells(books, reach), "g long, cell int, home boolean").join(groups, "g"), "cells")
    spot = ["label", "size", "cell"]
    cells = cells.withColumn("size", F.size("vector"))
    counts = cells.groupBy(spot).agg(block_count(F.count("*")).alias("visitor_blocks"), block_count(F.count_if("home")).alias("home_blocks"))
    cells = cells.join(counts.where("home_blocks > 0"), spot)

    def blocks(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    keys = [*spot, "visitor_block", "home_block"]
    columns = [*keys, "g", "vector", "copies"]
    visitors = cells.withColumn("visitor_block", dealt(F.col("g"), F.col("visitor_blocks"))).withColumn("home_block", blocks("home_blocks")).select(columns)
    homes = cells.where("home").withColumn("home_block", dealt(F.col("g"), F.col("home_blocks"))).withColumn("visitor_block", blocks("visitor_blocks")).select(columns)
    # both sides come from the same table; new column identities keep them apart
    found = saved(
        visitors.toDF(*columns).groupBy(keys).cogroup(homes.toDF(*columns).groupBy(keys)).applyInPandas(compare_cell(least_cosine), "g long, other long, links long"),
        "links",
    )
    links = found.groupBy("g").agg(F.sum("links").alias("links"))
    components = connected_components(found, "g", "other").withColumnRenamed("node", "g")
    groups = saved(groups.select("g", "copies", "least").join(links, "g", "left").join(components, "g", "left").select(
        "g", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least", F.coalesce("component", "g").alias("component")
    ), "groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("g", "n_links", "component_id")
    component_id = F.when(F.col("g").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return rows.select("id", "g").join(named, "g", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(table(spark, data_dir, "embeddings"))
