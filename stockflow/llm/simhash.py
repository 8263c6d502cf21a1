"""SimHash near-duplicates, found by fuzzy hashing with the binary Golay code.

A 64-bit fingerprint is cut into three segments of at most 23 bits, the length of the code's
words. Two fingerprints that differ in at most three bits have two segments that differ in at
most one bit each, since two segments with more would make four. So every pair of segments is a
key, and a segment counts as equal where the codewords near it agree:

- ``nearest(x)`` is the one codeword within three bits of a word (the code is perfect);
- ``around(x)`` holds the nearest codewords of the word and of all words one bit away, that is
  one codeword for words up to two bits off, six for the others.

If ``x`` and ``y`` differ in at most one bit, ``nearest(y)`` is in ``around(x)`` and vice versa.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import saved, table
from stockflow.llm.components import connected_components

SEED = 42
#: Start and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
SEGMENT_PAIRS = ((0, 1), (0, 2), (1, 2))
MAX_BITS = 3
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def simhash(text: bytes | None, words_per_shingle: int = 3) -> int:
    """Fingerprint of a text's word shingles: a bit is set if more than half of their hashes set it.

    A-Z count as a-z. A text of fewer words is one shingle; a null text or one without words gives 0.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, (ends[n - 1:] - 1).tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
        ones += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, words_per_shingle: int = 3) -> Column:
    """:func:`simhash` of a string column, as a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([simhash(t, words_per_shingle) for t in batch], np.uint64).view(np.int64))

    return of_texts(text.cast("binary"))


def _syndromes() -> np.ndarray:
    """The error pattern of weight three or less for each of the 2,048 syndromes."""
    bits = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in bits for b in bits for c in bits]).astype(np.int64)
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(errors)] = errors
    return table


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words, read as polynomials, after division by the generator."""
    rest = words.copy()
    for i in range(22, 10, -1):
        rest ^= (rest >> i & 1) * (GENERATOR << (i - 11))
    return rest


def nearest(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the one codeword within three bits of each word."""
    return (words ^ errors[_remainder(words)]) >> 11


def around(words: np.ndarray, width: int, errors: np.ndarray) -> list[np.ndarray]:
    """Indices of the nearest codewords of each word and of all words one bit away, each once."""
    flips = np.array([0, *(1 << i for i in range(width))])
    return [np.unique(row) for row in nearest(words[:, None] ^ flips, errors)]


def golay_keys(fingerprints: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join keys of fingerprints ``f``: rows of ``(key, side, f)``.

    For segments i and j of a pair, side 0 has the codewords around i with the nearest one of j,
    side 1 the nearest one of i with those around j. Fingerprints within the distance share a key
    between one's side 0 and the other's side 1, in either order.
    """
    errors = _syndromes()
    for batch in fingerprints:
        f = batch["f"].to_numpy().view(np.uint64)
        parts = [(f >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
        near = [nearest(p, errors) for p in parts]
        wide = [around(p, width, errors) for p, (_, width) in zip(parts, SEGMENTS)]
        sizes = [np.array([len(w) for w in each], np.int64) for each in wide]
        flat = [np.concatenate(each) if each else np.zeros(0, np.int64) for each in wide]
        for pair, (i, j) in enumerate(SEGMENT_PAIRS):
            for side, (n, first, second) in enumerate((
                (sizes[i], flat[i], np.repeat(near[j], sizes[i])), (sizes[j], np.repeat(near[i], sizes[j]), flat[j]),
            )):
                yield pd.DataFrame({"key": (pair << 24 | first << 12 | second).astype(np.int32), "side": np.int8(side), "f": np.repeat(batch["f"].to_numpy(), n)})


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Group distinct fingerprints ``f`` that reach each other by links of ``max_bits`` (at most 3) bits.

    Returns ``f`` and ``component``, the group's smallest fingerprint, for linked ones only.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the segments find differences of at most {MAX_BITS} bits")
    keys = saved(fingerprints.select("f").mapInPandas(golay_keys, "key int, side byte, f long"), "golay-keys")
    one = keys.where("side = 0").select("key", F.col("f").alias("a"))
    other = keys.where("side = 1").select("key", F.col("f").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return connected_components(one.join(other, "key").where(near)).withColumnRenamed("node", "f")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per input row: ``key``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key in the group. Copies share a fingerprint, so only distinct
    fingerprints are compared. Null and empty texts have fingerprint zero and link like any other;
    a null key is ignored by the minimum, so a group of null keys alone has a null id.
    """
    rows = saved(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), words_per_shingle).alias("f")), "fingerprints")
    groups = rows.groupBy("f").agg(F.min("key").alias("least"))
    component = F.coalesce("component", "f")
    groups = saved(groups.join(link_fingerprints(groups, max_bits), "f", "left").select("f", "least", component.alias("component")), "groups")
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    named = groups.join(least, "component").select("f", "component_id")
    return rows.join(named, "f").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words_per_shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """One whole row of every group of near-duplicates: the one with the smallest ``key``.

    A null key comes first, and of equal keys the smaller hash of the text. Each task keeps one
    row per group before the shuffle, so a large group costs no more than a small one.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), fingerprint(F.col(text), words_per_shingle).alias("f"))
    found = saved(link_fingerprints(rows.select("f").distinct(), max_bits), "groups")
    group = F.coalesce("component", "f")
    order = F.struct(F.col(f"row.{key}"), F.xxhash64(f"row.{text}"))
    first = rows.join(found, "f", "left").groupBy(group.alias("group")).agg(F.min_by("row", order).alias("row"))
    return first.select("row.*")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents"))
