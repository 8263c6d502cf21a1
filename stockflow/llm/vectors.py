"""Checks and block sizes shared by the operators on embeddings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Most rows that one task compares with as many others.
BLOCK = 4096


def usable(vector: Column) -> Column:
    """True for a vector with components, none of them null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dealt(key: Column, blocks: Column) -> Column:
    """One of ``blocks`` blocks for a key, the same for equal keys."""
    return F.pmod(F.xxhash64(key), blocks).cast("int")


def block_count(rows: Column) -> Column:
    return F.ceil(rows / BLOCK).cast("int")
