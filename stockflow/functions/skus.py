"""SKU predicates. SKUs are compared exactly: case, spaces and Unicode form all matter."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockflow.functions.shipping import ship_by_value

ship_by_value(__name__)


def valid_sku(sku: Column) -> Column:
    """A listing counts when its SKU is neither null nor empty; white space is a SKU."""
    return sku.isNotNull() & (sku != "")


def blank_sku(sku: Column) -> Column:
    """Non-empty SKU made only of white space (kept as a SKU, but worth flagging)."""
    return (sku != "") & (F.trim(F.regexp_replace(sku, r"\s", " ")) == "")


def _fold(value):
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).casefold().strip()


@F.pandas_udf(T.StringType())
def _fold_batch(skus: pd.Series) -> pd.Series:
    return skus.map(_fold)


def fold_sku(sku: Column) -> Column:
    """Unicode NFC form, full case folding, surrounding white space removed.

    Spark has no Unicode normalisation or full case folding, so this runs as an
    Arrow-batched pandas UDF; call it on distinct SKUs, not on every listing.
    """
    return _fold_batch(sku)
