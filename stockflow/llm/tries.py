"""The trie of conversation prefixes: which conversations begin alike, and what sharing that saves.

Sorted by their turns, the conversations that share a prefix lie side by side. Runs of sorted rows are
worked on independently: in each, a sparse table over the lengths that neighbours share lets every
candidate prefix search the ends of its interval on its own. What the runs find of a prefix adds up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from stockflow.llm.common import saved

#: Bytes that name a prefix in a path, which names all prefixes of a conversation in order.
NAME = 16
#: A prefix with more than one in so many of all prefixes as children is joined apart.
HOT = 10_000
ROOT = b""

PARTS = """node binary, parent binary, depth long, n_convs long, conv_id long, n_children long, n_leaves long,
    saved_tokens long"""


@F.pandas_udf(BinaryType())
def path_of(turns: pd.Series) -> pd.Series:
    """Names of all prefixes of a conversation: each digests the turns so far."""
    def path(digests: np.ndarray) -> bytes:
        so_far = hashlib.sha256()
        names = []
        for d in digests:
            so_far.update(d)
            names.append(so_far.digest()[:NAME])
        return b"".join(names)

    return pd.Series([path(t) for t in turns], dtype=object)


def shared_turns(a: bytes, b: bytes) -> int:
    """How many first turns two paths share. Equal names at a depth mean equal turns up to there."""
    low, high = 0, min(len(a), len(b)) // NAME
    while low < high:
        middle = (low + high + 1) // 2
        if a[(middle - 1) * NAME: middle * NAME] == b[(middle - 1) * NAME: middle * NAME]:
            low = middle
        else:
            high = middle - 1
    return low


def compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each row the turns it shares with the one before, and that one's length; null at the start."""
    before = None
    for batch in batches:
        paths = [before, *batch["path"]]
        shared = [None if a is None else shared_turns(a, b) for a, b in zip(paths, paths[1:])]
        lengths = [None if a is None else len(a) // NAME for a in paths[:-1]]
        yield batch.assign(shared=pd.array(shared, "Int64"), previous=pd.array(lengths, "Int64"))
        before = paths[-1]


def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that follow one another in the sorted order."""
    for batch in batches:
        if len(batch):
            yield from (run for _, run in batch.groupby((batch["at"].diff() != 1).cumsum()))


class Ranges:
    """A sparse table: the minima of all stretches of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def least(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Minimum of each stretch from ``start`` to ``stop``, both included."""
        level = np.log2(stop - start + 1).astype(int)
        level -= 2**level > stop - start + 1
        found = np.empty(len(start), self.levels[0].dtype)
        for k in np.unique(level):
            m = level == k
            found[m] = np.minimum(self.levels[k][start[m]], self.levels[k][stop[m] - 2**k + 1])
        return found

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The widest intervals around rows ``at`` in which all neighbours share ``depth`` turns.

        The value at a row tells what it shares with the one before.
        """
        left, right, n = at.copy(), at.copy(), len(self.levels[0])
        for k in range(len(self.levels) - 1, -1, -1):
            table, step = self.levels[k], 2**k
            go = (right + step < n) & (table[np.minimum(right + 1, len(table) - 1)] >= depth)
            right[go] += step
            go = (left - step >= 0) & (table[np.clip(left - step + 1, 0, len(table) - 1)] >= depth)
            left[go] -= step
        return left, right


def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each run of sorted conversations tells of the prefixes it holds; all counts add up over runs."""
    for run in runs(batches):
        n = len(run)
        paths, chars = run["path"].tolist(), run["chars"].tolist()
        ids, shared, previous = (run[c].to_numpy(np.int64) for c in ("id", "shared", "previous"))
        length = np.array([len(p) // NAME for p in paths])
        sums = [np.concatenate([[0], np.cumsum(np.asarray(c, np.int64))]) for c in chars]  # of the first turns' texts
        whole = np.array([s[-1] for s in sums])
        # the turns by which a row differs from all rows before it, and whether it adds a branch
        added = whole - np.array([s[max(c, 0)] for s, c in zip(sums, shared)])
        branches = (length > shared) & (shared < previous)

        # candidates: each whole conversation, and what each row shares with the one before
        at = np.concatenate([np.arange(n), np.arange(1, n)])
        depth = np.concatenate([length, shared[1:]])
        left, right = Ranges(shared).extents(at, depth)
        left, right, depth = np.unique(np.stack([left, right, depth]), axis=1)
        # shorter prefixes down to the next wider interval have the same members
        inner = np.append(np.concatenate([[-1], shared[1:]]), -1)
        above = np.maximum(inner[left], inner[right + 1])
        each = np.repeat(np.arange(len(left)), depth - above)
        depth = above[each] + 1 + np.arange(len(each)) - np.repeat(np.cumsum(depth - above) - (depth - above), depth - above)
        left, right = left[each], right[each]

        new = depth > shared[left]  # no earlier run holds the prefix
        start = left + new  # rows from here on count by what they add
        before = np.array([sums[row][max(d - 1, 0)] for row, d in zip(left, depth)])
        totals, adds, forks = (np.concatenate([[0], np.cumsum(v)]) for v in (whole, added, branches))
        members = right - left + 1
        texts = totals[right + 1] - totals[left] - members * before
        distinct = adds[right + 1] - adds[start] + np.where(new, whole[left] - before, 0)
        # rows that add a child of the prefix share exactly its depth with the row before
        forked = np.flatnonzero(length > shared)
        spots = np.sort((shared[forked] + 1) * (n + 1) + forked)
        base = (depth + 1) * (n + 1)
        children = np.searchsorted(spots, base + right, "right") - np.searchsorted(spots, base + start, "left")
        yield pd.DataFrame({
            "node": [paths[row][(d - 1) * NAME: d * NAME] if d else ROOT for row, d in zip(left, depth)],
            "parent": [paths[row][(d - 2) * NAME: (d - 1) * NAME] if d > 1 else ROOT if d else None for row, d in zip(left, depth)],
            "depth": depth, "n_convs": members, "conv_id": Ranges(ids).least(left, right),
            "n_children": children + (new & (length[left] > depth)), "n_leaves": forks[right + 1] - forks[start] + new,
            "saved_tokens": texts - distinct,
        })


def ending_here(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ids of equal conversations, joined by commas: one row for each run that holds some."""
    for run in runs(batches):
        length = run["path"].str.len() // NAME
        same = ((run["shared"] < length) | (run["previous"] != length)).cumsum()
        rows = run.assign(node=run["path"].str[-NAME:], ids=run["id"].astype(str)).groupby(same)
        yield rows.agg({"node": "first", "at": "first", "ids": ",".join})


def digest_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's joined ids, which come in order; only the digest so far is kept."""
    node, so_far = None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["node"], batch["ids"]):
            if name == node:
                so_far.update(b"," + ids.encode())
                continue
            if so_far is not None:
                done.append((node, so_far.hexdigest()))
            node, so_far = name, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if so_far is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [so_far.hexdigest()]})


def in_sorted_order(paths: DataFrame) -> DataFrame:
    """Conversations in the order of their turns, each with what it shares with the one before."""
    # ids part equal conversations, so that many copies of one spread over several tasks
    rows = paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
    rows = rows.withColumn("at", F.monotonically_increasing_id())
    rows = saved(rows.mapInPandas(compare_neighbours, "id long, path binary, chars array<int>, at long, shared long, previous long"), "sorted")

    # the first row of a task's range follows the last one of the range before: one row for each range
    part = F.shiftright("at", 33).alias("part")
    edges = rows.groupBy(part).agg(F.min_by("path", "at").alias("first"), F.max_by("path", "at").alias("last"))
    edges = edges.withColumn("last", F.lag("last").over(Window.orderBy("part")))

    @F.pandas_udf("long")
    def shared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([-1 if x is None else shared_turns(x, y) for x, y in zip(a, b)], dtype="int64")

    length = F.coalesce(F.floor(F.octet_length("last") / NAME), F.lit(0))
    edges = edges.select("part", shared("last", "first").alias("edge_shared"), length.alias("edge_previous"))
    rows = rows.withColumn("part", part).join(F.broadcast(saved(edges, "range-edges")), "part")
    return rows.select(
        "id", "path", "chars", "at", F.coalesce("shared", "edge_shared").alias("shared"),
        F.coalesce("previous", "edge_previous").alias("previous"),
    )


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` is an array of structs with ``role`` and ``text``. A prefix of ``depth`` turns is a child
    of the one without its last turn. Its members are the conversations that begin with it. Returns

    - ``conv_id``: the smallest member; with ``depth`` it names the prefix
    - ``depth``, and ``parent_conv_id``, the parent's ``conv_id`` (null for the empty prefix)
    - ``n_convs`` members, ``n_children``, and ``n_leaves``: prefixes without children in the subtree
    - ``saved_tokens``: characters of text that need not be processed again when members share the
      subtree's prefixes
    - ``ends_sha256``: digest of the ids, ascending and joined by commas, of members that end here

    A null role or text counts as empty, null turns as none. A conversation without turns is a member
    of the empty prefix. Rows with a null key take no part; repeated rows count each.
    """
    def text(t: Column, field: str) -> Column:
        return F.coalesce(t[field], F.lit(""))

    # the role's length tells where it ends
    digest = F.transform("turns", lambda t: F.unhex(F.sha2(F.concat(
        F.length(text(t, "role")).cast("string"), F.lit(":"), text(t, "role"), text(t, "text")
    ), 256)))
    rows = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(turns, F.array().cast(dict(conversations.dtypes)[turns])).alias("turns")
    )
    rows = rows.select("id", path_of(digest).alias("path"), F.transform("turns", lambda t: F.length(text(t, "text"))).alias("chars"))
    rows = in_sorted_order(rows)

    parts = rows.mapInPandas(prefixes, PARTS)
    nodes = saved(parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    ), "prefixes")

    # at most HOT prefixes have so many children, so these fit into every task; the others shuffle evenly
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = F.col("n_children") * HOT > nodes.count()
    hot = F.broadcast(parents.where(many).drop("n_children"))
    rest = nodes.join(hot.select("parent"), "parent", "left_anti").join(parents.where(~many).drop("n_children"), "parent", "left")
    nodes = nodes.join(hot, "parent").unionByName(rest)

    ends = rows.mapInPandas(ending_here, "node binary, at long, ids string")
    ends = ends.repartition("node").sortWithinPartitions("node", "at").mapInPandas(digest_ids, "node binary, ends_sha256 string")
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
