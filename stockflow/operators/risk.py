"""Scoring channel and SKU pairs by the chance that their next write is unconfirmed.

A write is unconfirmed when the channel accepted it but a read-back showed another
count (logged with success code '0' and a note). The score is a smoothed rate per pair
(beta-binomial): the pair's unconfirmed writes plus ``strength`` pseudo-writes at the
rate to expect of it, over its writes plus ``strength``. A currently flagged baseline
counts as one more unconfirmed write. Pairs with few writes thus lean on the expected
rate, and pairs with a long history on their own.

The expected rate comes from pairs of the same channel that move as often: a count that
changes often is likelier to change between a write and its read-back. How often a pair
moves is its number of journalled changes, in classes that double in width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _unconfirmed(code, text):
    clean = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return (code == "0") & (clean != "")


def predict_unreliable_pairs(
    baseline: DataFrame, audit: DataFrame, movements: DataFrame, strength: float = 10.0, class_strength: float = 100.0
) -> DataFrame:
    """One row per pair with a write or a last known count: its history, ``expected_rate`` and ``score``.

    The rate of a class of equally active pairs is smoothed by ``class_strength`` writes at its
    channel's overall rate, so that a class with few writes leans on the channel.
    """
    writes = (
        audit.distinct()
        .where(F.col("error_code") == "0")
        .groupBy("channel", "sku")
        .agg(
            F.count("*").alias("writes"),
            F.count_if(_unconfirmed(F.col("error_code"), F.col("error_text"))).alias("unconfirmed"),
        )
    )
    flags = baseline.groupBy("channel", "sku").agg(F.bool_or("unreliable").alias("flagged"))
    moves = movements.distinct().groupBy("channel", "sku").agg(F.count("*").alias("movements"))
    pairs = writes.join(flags, ["channel", "sku"], "full_outer").join(moves, ["channel", "sku"], "left")
    pairs = pairs.select(
        "channel", "sku",
        F.coalesce("writes", F.lit(0)).alias("writes"),
        F.coalesce("unconfirmed", F.lit(0)).alias("unconfirmed"),
        F.coalesce("flagged", F.lit(False)).alias("flagged"),
        F.coalesce("movements", F.lit(0)).alias("movements"),
    )
    pairs = pairs.withColumn("activity", F.floor(F.log2(F.col("movements") + 1)))
    classes = pairs.groupBy("channel", "activity").agg(F.sum("writes").alias("n"), F.sum("unconfirmed").alias("failed"))
    channel = Window.partitionBy("channel")
    channel_rate = F.coalesce(F.try_divide(F.sum("failed").over(channel), F.sum("n").over(channel)), F.lit(0.0))
    rates = classes.withColumn("channel_rate", channel_rate).select(
        "channel", "activity", "channel_rate",
        ((F.col("failed") + class_strength * F.col("channel_rate")) / (F.col("n") + class_strength)).alias("expected_rate"),
    )
    f = F.col("flagged").cast("long")
    score = (F.col("unconfirmed") + f + strength * F.col("expected_rate")) / (F.col("writes") + f + strength)
    # at most 63 classes for each sales channel; rows without a channel have a rate of 0
    return pairs.join(F.broadcast(rates), ["channel", "activity"], "left").fillna(0.0, ["channel_rate", "expected_rate"]).select(
        "channel", "sku", "writes", "unconfirmed", "flagged", "movements", "channel_rate", "expected_rate", score.alias("score"),
    )


def flag_streaks(baseline: DataFrame, audit: DataFrame, batches: DataFrame, deltas: DataFrame) -> DataFrame:
    """How long each currently flagged pair has stayed flagged, and what the flag hides.

    A read-back mismatch (a write logged with success code '0' and a note) sets a pair's
    flag; a later write that comes back without one clears it. For every pair flagged in
    the baseline: ``flagged_since`` is the batch of the first unconfirmed write since the
    last clearing one (else of the last; null when the audit holds none), ``runs_flagged`` the committed runs from that batch on,
    ``streak`` its unconfirmed writes since the last clearing write, and
    ``suppressed_delta`` the change its flag hides in the current snapshot (null when
    the pair is not listed or unambiguous counts are missing).

    The audit is reduced to one row per pair and batch first (map-side), so a
    best-selling SKU contributes one row per run, never its raw write count.
    """
    per_batch = (
        audit.distinct()
        .groupBy("channel", "sku", "batch_id")
        .agg(F.max(_unconfirmed(F.col("error_code"), F.col("error_text"))).alias("unconfirmed"))
    )
    history = per_batch.groupBy("channel", "sku").agg(
        F.max(F.when(F.col("unconfirmed"), F.col("batch_id"))).alias("last_unconfirmed"),
        F.max(F.when(~F.col("unconfirmed"), F.col("batch_id"))).alias("last_cleared"),
    )
    streaks = (
        per_batch.join(history, ["channel", "sku"])
        .where(F.col("unconfirmed") & (F.col("batch_id") > F.coalesce(F.col("last_cleared"), F.lit(-(2**62)))))
        .groupBy("channel", "sku")
        .agg(F.count("*").alias("streak"), F.min("batch_id").alias("first_unconfirmed"))
    )
    flagged = baseline.where(F.col("unreliable")).select("channel", "sku").distinct()
    pairs = flagged.join(history, ["channel", "sku"], "left").join(streaks, ["channel", "sku"], "left")
    pairs = pairs.withColumn("flagged_since", F.coalesce("first_unconfirmed", "last_unconfirmed"))
    # committed runs from each start batch on: a running count down the run table (one
    # row per committed run, plus one per distinct start), newest first; a start sorts
    # after a committed run of the same id, so that run counts
    starts = pairs.where(F.col("flagged_since").isNotNull()).select(
        F.col("flagged_since").alias("b"), F.lit(0).alias("run")
    ).distinct()
    marks = batches.select(F.col("batch_id").alias("b"), F.lit(1).alias("run")).unionByName(starts)
    w = Window.orderBy(F.col("b").desc(), F.col("run").desc()).rowsBetween(Window.unboundedPreceding, 0)
    runs = (
        marks.withColumn("runs_flagged", F.sum("run").over(w))
        .where(F.col("run") == 0)
        .select(F.col("b").alias("flagged_since"), "runs_flagged")
    )
    hidden = deltas.where(F.col("status") == "unreliable").select("channel", "sku", "suppressed_delta")
    return (
        pairs.join(runs, "flagged_since", "left")
        .join(hidden, ["channel", "sku"], "left")
        .select(
            "channel", "sku", "flagged_since",
            F.coalesce(F.col("runs_flagged"), F.lit(0)).cast("long").alias("runs_flagged"),
            F.coalesce(F.col("streak"), F.lit(0)).cast("long").alias("streak"),
            "suppressed_delta",
        )
    )
