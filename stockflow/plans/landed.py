"""Runs applied straight from landed pages, one or all of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import __version__
from stockflow.operators import runs, settle
from stockflow.operators.catalog import Refused
from stockflow.operators.reconcile import Plan
from stockflow.plans import sync
from stockflow.plans.state import StateStore
from stockflow.schemas import TABLES
from stockflow.sources.pages import classify_responses, default_warehouse
from stockflow.sources.snapshots import READ_CHANNELS, all_listings, whole_listings
from stockflow.tables import ChannelSet

LISTING_COLUMNS = TABLES["channel_listings"].names


def require_readers(channels: ChannelSet) -> None:
    """Refuse to apply pages when an enabled channel has no reader: it would look delisted."""
    missing = sorted(set(channels.enabled) - set(READ_CHANNELS))
    if missing:
        raise ValueError(f"no reader for the pages of the enabled channels {missing}")


def pick_run(pages: DataFrame, channels: ChannelSet, run_id: int | None = None) -> tuple[int, str | None]:
    """(run, TIKTOK warehouse) to apply: the given run, else the newest one that qualifies.

    A run qualifies when it is whole on every enabled channel and names a warehouse.
    """
    ready = runs.whole_runs(pages, channels)
    found = ready.join(default_warehouse(pages).where("found"), "run_id")
    if run_id is not None:
        found = found.where(F.col("run_id") == run_id)
    newest = found.orderBy(F.col("run_id").desc()).first()
    if newest is None:
        raise Refused("no landed run is whole on every enabled channel with a warehouse to write to")
    return newest["run_id"], newest["warehouse_id"]


def sync_landed_run(
    spark: SparkSession, pages: DataFrame, master: DataFrame, baseline: DataFrame, batches: DataFrame,
    channels: ChannelSet, store: StateStore, run_id: int | None = None, receipts: DataFrame | None = None,
    send=None, run_time: dt.datetime | None = None, new_listing_details: DataFrame | None = None, tasks: int = 2,
) -> DataFrame:
    """One reconciliation run from the pages of one landed run; returns the new master.

    Fails before any write when the run is not whole. Rows whose count cannot be read are set
    aside and count as unlisted. A run not newer than the last applied one changes nothing.
    """
    require_readers(channels)
    run_id, warehouse = pick_run(pages, channels, run_id)
    last = store.last_run()
    if last is not None and run_id <= last:
        return store.current(master, baseline, batches).master
    pages = pages.where(F.col("run_id") == run_id)
    rows = store.write_once(all_listings(pages), "landed_listings", run_id)
    store.write_once(rows.where("bad_count"), "quarantined_listings", run_id)
    store.write_once(classify_responses(pages).where("failed"), "quarantined_pages", run_id)
    return sync.sync_inventory(
        spark, rows.where(~F.col("bad_count")).select(*LISTING_COLUMNS), master, baseline, batches, channels, store,
        receipts=receipts, send=send, run_time=run_time, warehouse_id=warehouse, snapshot=f"run {run_id}",
        run_id=run_id, tasks=tasks, new_listing_details=new_listing_details,
    )


def rebuild_state(
    spark: SparkSession, pages: DataFrame, channels: ChannelSet, store: StateStore,
    default_channel: str = "OPENCART", prune_channel: str = "OPENCART",
) -> DataFrame:
    """Rebuild lost state: apply every whole run in order, the first one to an empty state.

    Nothing is sent; every write counts as accepted. Master and baseline are saved as of each
    run, with the run as batch id, so ``store`` must be a folder without committed batches.
    Returns the counts of every run's SKUs.
    """
    require_readers(channels)
    if store.committed():
        raise ValueError("the state folder already holds committed batches")
    rows, wanted = whole_listings(pages, lambda status: runs.whole_of(status, channels))
    rows = store.write(rows.where(~F.col("bad_count")), "landed_listings", folders="run_id")
    master = spark.createDataFrame([], TABLES["stock_master"])
    baseline = spark.createDataFrame([], TABLES["stock_baseline"])
    counts = "run_id long, sku string, base long, net_delta long, stock long"
    applied = sorted(r["run_id"] for r in wanted.collect())  # one row per run; each needs the state before it
    for run in applied:
        listings = rows.where(F.col("run_id") == run).select(*LISTING_COLUMNS)
        plan = Plan(listings, master, baseline, channels, default_channel, prune_channel)
        pairs = store.write(plan.pairs.select(*sync.PLAN_COLUMNS, "net_delta"), "plan", run)
        targets = pairs.where(F.col("target").isNotNull()).select(
            F.lit(run).cast("long").alias("run_id"), "sku", "base", "net_delta", F.col("target").alias("stock")
        ).distinct()
        done = store.write(targets, "rebuilt_counts", run)
        master = store.write(done.select("sku", "stock", F.col("run_id").alias("batch_id")), "stock_master", run)
        accepted = pairs.select("channel", "sku", F.lit("applied").alias("outcome"))
        unflagged = pairs.withColumn("was_flagged", F.lit(False))
        baseline = store.write(settle.settle_baseline(unflagged, accepted, baseline, run), "stock_baseline", run)
        store.commit(run, None, __version__, f"run {run}", run)
    if not applied:
        return spark.createDataFrame([], counts)
    return spark.read.schema(counts).parquet(*(store.path("rebuilt_counts", r) for r in applied))
