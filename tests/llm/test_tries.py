"""The prefix trie against brute force. All turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from stockflow.llm.tries import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, depth string, node string"


def brute_force(conversations):
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in conversations:
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    for p in members:
        if p:
            children[p[:-1]] += 1
    for p, m in members.items():
        for d in range(len(p) + 1):
            saved[p[:d]] += (len(m) - 1) * (len(p[-1][1]) if p else 0)
            leaves[p[:d]] += p not in children
    return [
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children.get(p, 0), leaves[p], saved[p],
         hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
        for p, m in members.items()
    ]


@pytest.mark.parametrize("batch", [3, 10_000])
def test_trie_equals_brute_force(spark, batch):
    rng = random.Random(batch)
    texts = ["", None, "hi", "hi there", "a" * 5_000]
    rows = [(i, [(rng.choice(["user", None]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 6]))], "x", "x") for i in range(150)]
    rows += [(1000 - i, [("user", "hi"), ("assistant", "hot")], "x", "x") for i in range(120)]  # many copies of one
    rows += [(2000, None, None, None), (2001, [("u", "ser")], None, None), (2002, [("us", "er")], None, None), (None, [("user", "hi")], None, None)]
    rows += [(2003, [("user", str(i // 2)) for i in range(300)], "long", None)]
    plain = [(c, tuple((role or "", text or "") for role, text in turns or [])) for c, turns, *_ in rows if c is not None]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        conversations = spark.createDataFrame(rows, SCHEMA).repartition(5)
        assert sorted(map(str, map(tuple, prefix_trie(conversations).collect()))) == sorted(map(str, brute_force(plain)))
        assert prefix_trie(conversations.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
