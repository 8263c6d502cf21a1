"""Byte-level BPE: texts to token ids by ranked merges, and back by joining the tokens' bytes."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm.common import table

#: Splits a text into words, which are encoded one by one. Belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 1_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: on each line a token in base64 and its rank, which is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one word: merge the neighbours of lowest rank, leftmost first, while any has one.

    A heap of ranked pairs keeps the time near-linear, also for a text that is one endless word.
    """
    if word in ranks:
        return [ranks[word]]
    end = len(word)
    after = list(range(1, end + 1))  # where the piece that starts here ends
    before = list(range(-1, end - 1))  # where the piece to the left starts
    pairs = [(ranks[word[i: i + 2]], i, i + 2) for i in range(end - 1) if word[i: i + 2] in ranks]
    heapq.heapify(pairs)
    while pairs:
        _, start, stop = heapq.heappop(pairs)
        middle = after[start]
        if middle == 0 or middle >= end or after[middle] != stop:
            continue  # a piece of this pair has been merged since
        after[start], after[middle] = stop, 0
        if stop < end:
            before[stop] = start
            longer = ranks.get(word[start: after[stop]])
            if longer is not None:
                heapq.heappush(pairs, (longer, start, after[stop]))
        left = before[start]
        if left >= 0:
            longer = ranks.get(word[left:stop])
            if longer is not None:
                heapq.heappush(pairs, (longer, left, stop))
    ids, at = [], 0
    while at < end:
        ids.append(ranks[word[at: after[at]]])
        at = after[at]
    return ids


class EncodedWords(dict):
    """Ids of distinct words as little-endian 32-bit integers; each word is merged once."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = b"".join(i.to_bytes(4, "little") for i in merge_word(word.encode(), self.ranks))
        self[word] = ids
        return ids


def encode(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of a string column as binary: 32-bit little-endian integers, four bytes each.

    A null text counts as empty and has no tokens. No special tokens are recognised.
    """
    shared = spark.sparkContext.broadcast(ranks)

    @F.pandas_udf("binary")
    def of_texts(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = EncodedWords(shared.value).__getitem__
        split = regex.compile(SPLIT).findall
        for batch in texts:
            yield pd.Series([b"".join(map(words, split(t))) if t else b"" for t in batch], dtype=object)

    return of_texts(text)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of encoded texts: the tokens' bytes joined. An id without a token is an error."""
    shared = spark.sparkContext.broadcast({rank.to_bytes(4, "little"): token for token, rank in ranks.items()})

    @F.pandas_udf("binary")
    def of_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = shared.value.__getitem__
        for batch in batches:
            yield pd.Series([b"".join(token(b[i: i + 4]) for i in range(0, len(b), 4)) if b else b"" for b in batch], dtype=object)

    return of_ids(ids)


def token_digests(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Encode and decode every document; per document the number of tokens and digests of both.

    ``rank_file`` defaults to the many-language vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", encode(spark, F.col("text"), ranks).alias("ids"))
    return encoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )
