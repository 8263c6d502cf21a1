"""Reports over landed catalogue runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import valid_sku
from stockflow.sources import lazada, shopee, snapshots
from stockflow.sources.pages import default_warehouse
from stockflow.tables import ChannelSet


def reserved_units(pages: DataFrame) -> DataFrame:
    """Units that open orders hold per LAZADA SKU and run, and how they moved since its last row.

    A SKU with a count that cannot be read has no row for that run.
    """
    rows = lazada.read_lazada(pages).where(valid_sku(F.col("sku")))
    per_run = rows.groupBy("run_id", "sku").agg(
        F.count("*").alias("listings"), F.sum("reserved").alias("reserved_units"), F.bool_or("bad_count").alias("bad")
    ).where(~F.col("bad"))
    previous = F.lag("reserved_units").over(Window.partitionBy("sku").orderBy("run_id"))
    return per_run.select("run_id", "sku", "listings", "reserved_units", previous.alias("previous_reserved")).withColumn(
        "moved", F.col("reserved_units") - F.col("previous_reserved")
    )


def whole_catalogues(pages: DataFrame) -> DataFrame:
    """(run_id, channel) whose every listing landed: for SHOPEE also every item's detail record."""
    whole = snapshots.check_snapshot(pages).where("complete").select("run_id", "channel")
    gaps = shopee.join_item_details(pages).select("run_id", F.lit("SHOPEE").alias("channel")).distinct()
    return whole.join(gaps, ["run_id", "channel"], "left_anti")


def listed_skus(pages: DataFrame) -> DataFrame:
    """Distinct SKUs per run and channel, unreadable counts included."""
    return snapshots.all_listings(pages).where(valid_sku(F.col("sku"))).select("run_id", "channel", "sku").distinct()


def listing_churn(whole: DataFrame, listed: DataFrame) -> DataFrame:
    """SKUs that appeared or disappeared between a channel's successive whole catalogues.

    ``whole`` as from :func:`whole_catalogues`, ``listed`` as from :func:`listed_skus`.
    """
    by_run = Window.partitionBy("channel").orderBy("run_id")  # one row per run and channel
    runs = whole.select("run_id", "channel", F.lag("run_id").over(by_run).alias("before"), F.lead("run_id").over(by_run).alias("after"))
    rows = listed.join(runs, ["run_id", "channel"])

    def absent_in(other: str) -> DataFrame:
        there = listed.withColumnRenamed("run_id", other)
        return rows.where(F.col(other).isNotNull()).join(there, [other, "channel", "sku"], "left_anti")

    appeared = absent_in("before").select("run_id", "channel", "sku", F.lit("appeared").alias("change"), F.col("before").alias("previous_run_id"))
    gone = absent_in("after").select(
        F.col("after").alias("run_id"), "channel", "sku", F.lit("disappeared").alias("change"), F.col("run_id").alias("previous_run_id")
    )
    return appeared.unionByName(gone)


def whole_runs(pages: DataFrame, channels: ChannelSet) -> DataFrame:
    """Runs whose catalogue is whole on every enabled channel."""
    return whole_of(snapshots.check_snapshot(pages), channels)


def whole_of(status: DataFrame, channels: ChannelSet) -> DataFrame:
    """:func:`whole_runs` from the completeness of each run and channel."""
    ready = status.where(F.col("complete") & channels.enabled_filter())
    per_run = ready.groupBy("run_id").agg(F.count("*").alias("n"))
    return per_run.where(F.col("n") == len(channels.enabled)).select("run_id")


def refused_runs(pages: DataFrame, channels: ChannelSet) -> DataFrame:
    """Why a landed run must not be applied: one row per run, enabled channel and reason.

    ``no_pages``: the channel landed nothing, which is then the only reason. ``missing_pages``: its
    catalogue is not whole. ``bad_count``: a count cannot be read. ``empty_catalogue``: OPENCART lists
    nothing. ``no_warehouse``: TIKTOK names none to write to. A run that can be applied has no row.
    """
    each = pages.select("run_id").distinct().select("run_id", F.explode(F.lit(channels.enabled)).alias("channel"))
    found = default_warehouse(pages).where("found").select("run_id", F.lit("TIKTOK").alias("channel"), "found")
    rows = each.join(snapshots.catalogue_status(pages), ["run_id", "channel"], "left").join(found, ["run_id", "channel"], "left")
    channel = F.col("channel")
    whole = F.coalesce(F.col("pages_ok") == F.col("pages_expected"), F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(~whole, "missing_pages"), F.when(F.col("any_bad"), "bad_count"),
        F.when((channel == "OPENCART") & (F.col("pages_ok") > 0) & (F.col("n_rows") == 0), "empty_catalogue"),
        F.when((channel == "TIKTOK") & F.col("found").isNull(), "no_warehouse"),
    ))
    reasons = F.when(F.col("complete").isNull(), F.array(F.lit("no_pages"))).otherwise(reasons)
    return rows.select("run_id", "channel", F.explode(reasons).alias("reason"))
