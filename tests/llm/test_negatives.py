"""Hard negatives against brute force, with odd vectors and repeated rows."""

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockflow.llm.negatives import hard_negatives, hilbert_index

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, block int"


def test_neighbours_on_the_curve_are_neighbours_in_space():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    position = hilbert_index(cells, 3)
    assert sorted(position) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_negatives_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.5) for x in centres[i % 5]], (i + (i % 7 == 0)) % 5, "x", 1) for i in range(600)]
    rows += [(1000 + i, *rows[20][1:]) for i in range(40)]  # ties
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [1.0, 2.5], [1e30] * 8, [-1e30] * 8]
    rows += [(2000 + 20 * i, v, i % 2, None, None) for i, v in enumerate(odd)]
    rows += [(3000, [1.0] * 8, None, "x", 1), (None, [1.0] * 8, 1, "x", 1), rows[0], rows[20]]
    vectors = spark.createDataFrame(rows, SCHEMA)

    used = {
        r["vec_id"]: ([math.floor(256 * x) for x in r["embedding"]], r["label"]) for r in vectors.collect()
        if r["vec_id"] is not None and r["label"] is not None and r["embedding"]
        and all(x is not None and math.isfinite(x) for x in r["embedding"])
    }
    expected = []
    for a, (v, label) in used.items():
        if a % 20:
            continue
        scores = [(max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(v, w)))), i, other) for i, (w, other) in used.items() if i != a and len(w) == len(v)]
        scores.sort(key=lambda s: (-s[0], s[1]))
        for best, positive, _ in [s for s in scores if s[2] == label][:5]:
            below = [s for s in scores if s[2] != label and 80 * best <= 100 * s[0] <= 100 * best][:5]
            expected += [(a, positive, n, i, best, s) for n, (s, i, _) in enumerate(below, 1)]
    found = hard_negatives(vectors, F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected) and expected
    assert hard_negatives(vectors.limit(0), F.lit(True)).count() == 0
