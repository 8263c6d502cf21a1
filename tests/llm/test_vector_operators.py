"""Vector search and linking against brute force, with odd vectors among the rows."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockflow.llm.components import connected_components
from stockflow.llm.near_vectors import fit_codebooks, link_vectors, plane_distances, stop_distance, traverse, unit
from stockflow.llm.topk import top_products

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        v = [rng.gauss(0, 1) * (1 + i % 3) for _ in range(8)]
        rows.append((i, v, i % 3, "x"))
        if i % 5 == 0:  # near copies and copies
            rows.append((1000 + i, [x * 1.01 + rng.gauss(0, 0.05) for x in v], i % 3, "x"))
            rows.append((2000 + i, [x * 2 for x in v], i % 3, "x"))
            rows.append((3000 + i, v, i % 3, "x"))
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.0], [1e30] * 8]
    rows += [(5000 + i, v, 0, "x") for i, v in enumerate(odd)] + [(6000, [1.0] * 8, None, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def usable(v):
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def test_top_products_equal_brute_force(vectors):
    rows = {r["vec_id"]: [math.floor(256 * x) for x in r["embedding"]] for r in vectors.collect() if usable(r["embedding"])}
    found = {}
    for r in top_products(vectors, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in (i for i in rows if i % 50 == 0):
        scores = [(max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(v, rows[q])))), i) for i, v in rows.items() if i != q and len(v) == len(rows[q])]
        best = sorted(scores, key=lambda s: (-s[0], s[1]))[:5]
        assert sorted(found[q]) == [(n, i, s) for n, (s, i) in enumerate(best, 1)]
    repeated = vectors.unionByName(vectors.where("vec_id = 50"))
    again = top_products(repeated, F.col("vec_id") == 50).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"], r["score"]) for r in again] == sorted(found[50])
    assert top_products(vectors.limit(0), F.lit(True)).count() == 0


def test_links_equal_brute_force(vectors):
    rows = [(r["vec_id"], r["embedding"], r["label"]) for r in vectors.collect()]
    part = {i: (v, label) for i, v, label in rows if usable(v) and any(v) and label is not None}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))

    links = {i: set() for i, *_ in rows}
    for i, (v, label) in part.items():
        links[i] = {j for j, (w, other) in part.items() if i != j and label == other and len(v) == len(w) and cosine(v, w) >= 0.98}
    found = {r["vec_id"]: r for r in link_vectors(vectors, recall=1).collect()}
    assert len(found) == len(rows)
    for i in links:
        reached, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (len(links[i]), min(reached), i == min(reached))
    assert link_vectors(vectors.limit(0)).count() == 0


def test_a_stopped_traversal_reaches_the_target_recall(spark):
    rng = np.random.default_rng(3)
    points = unit(rng.normal(size=(3000, 32)) * np.linspace(2, 0.5, 32))
    turned = rng.normal(size=points.shape)
    turned = unit(turned - (turned * points).sum(axis=1, keepdims=True) * points)
    partners = 0.985 * points + (1 - 0.985**2) ** 0.5 * turned  # as far as 0.985 allows
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.concatenate([points, partners]))]
    found = {r["vec_id"]: r["n_links"] for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), codewords=16).collect()}
    every = np.concatenate([points, partners])
    links = (every @ every.T >= 0.98).sum(axis=1) - 1
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.995 * links.sum() > 0

    books = fit_codebooks(points, 16)
    visited = {stop: len(traverse(*(plane_distances(p, b)[1] for p, b in zip((points[:, :16], points[:, 16:]), books)), stop**2)[0]) for stop in (stop_distance(points, books, 0.98, 0.999), 0.2)}
    assert min(visited) < 0.2 and visited[min(visited)] < visited[0.2] / 2


def test_traversal_visits_the_cells_within_the_stop():
    far_1, far_2 = np.random.default_rng(1).random((2, 50, 9))
    far_1[:, 0] = far_2[:, 3] = 0
    wanted = {(r, i, j) for r in range(50) for i in range(9) for j in range(9) if far_1[r, i] + far_2[r, j] <= 0.4}
    visited = list(zip(*(part.tolist() for part in traverse(far_1, far_2, 0.4))))
    assert len(visited) == len(wanted) and set(visited) == wanted


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 500 for i in range(500, 600)}}
