"""A reconciliation run: prune, difference, merge, write the outbox, deliver, settle.

The run separates computing from side effects. The plan (per-pair deltas with their
SKU's target) is written once; journal, master and outbox are derived from that saved
plan; writes are delivered from the saved outbox and each receipt is saved as it comes,
before the state is settled; the batch record is written last. A run stopped at any point
resumes from its staged tables without recomputing the plan or resending answered rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import __version__
from stockflow.operators import catalog, outbox, reconcile, settle
from stockflow.operators.reconcile import Plan
from stockflow.plans import new_listings
from stockflow.plans.state import StateStore
from stockflow.tables import ChannelSet

PLAN_COLUMNS = [
    "channel", "sku", "status", "observed_stock", "baseline_stock", "delta", "suppressed_delta",
    "ambiguous", "reserved", "product_ref", "variant_ref", "was_flagged", "base", "target",
]


def preview_sync(
    listings: DataFrame,
    master: DataFrame,
    baseline: DataFrame,
    channels: ChannelSet,
    default_channel: str = "OPENCART",
    prune_channel: str | None = "OPENCART",
) -> DataFrame:
    """Targets a run would set, prune included, without writing anything.

    Fails when the prune channel is disabled or lists no valid SKU.
    """
    if prune_channel is not None:
        catalog.require_listed(listings, channels, prune_channel)
    channels.require_enabled(default_channel)
    return Plan(listings, master, baseline, channels, default_channel, prune_channel).targets


def deliver(
    box: DataFrame, send, store: StateStore, batch_id: int, tasks: int = 2, retries: int = 3, pause: float = 1.0,
    prepare=None, limits: dict[str, int] | None = None,
) -> DataFrame:
    """Deliver the batch's outbox and return its receipts, one per row.

    Each receipt is saved as its call returns, so delivery that stopped goes on with the rows
    not answered yet. ``tasks`` bounds the calls made to each channel at once, ``limits`` those to
    single channels; ``prepare`` may add columns.
    """
    if not store.exists("push_receipts", batch_id):
        log = store.path("receipt_log", batch_id)
        todo = box
        if store.started("receipt_log", batch_id):
            answered = outbox.logged_receipts(box.sparkSession, log).select("channel", "sku")
            todo = box.join(answered, ["channel", "sku"], "left_anti")
        if prepare is not None:
            todo = prepare(todo)
        outbox.deliver_outbox(todo, send, tasks, retries, pause, log, limits).write.format("noop").mode("overwrite").save()
        store.write(outbox.logged_receipts(box.sparkSession, log), "push_receipts", batch_id)
    return store.read("push_receipts", batch_id, schema=outbox.RECEIPT_SCHEMA)


def write_outbox(
    pushes: DataFrame, store: StateStore, batch_id: int, warehouse_id: str | None, extra_requests=None
) -> DataFrame:
    """Save the batch's request rows; refuse writes to TIKTOK that would name no warehouse."""
    if warehouse_id is None and not pushes.where(F.col("channel") == "TIKTOK").isEmpty():
        raise ValueError("TIKTOK has stock to write but no warehouse to write it to")
    return store.write_once(outbox.build_outbox(pushes, batch_id, warehouse_id, extra_requests), "outbox", batch_id)


def sync_inventory(
    spark: SparkSession,
    listings: DataFrame,
    master: DataFrame,
    baseline: DataFrame,
    batches: DataFrame,
    channels: ChannelSet,
    store: StateStore,
    receipts: DataFrame | None = None,
    send=None,
    run_time: dt.datetime | None = None,
    default_channel: str = "OPENCART",
    prune_channel: str = "OPENCART",
    warehouse_id: str | None = None,
    engine_version: str = __version__,
    snapshot: str | None = None,
    run_id: int | None = None,
    tasks: int = 2,
    extra_requests: dict | None = None,
    new_listing_details: DataFrame | None = None,
) -> DataFrame:
    """Run one batch against ``store`` and return the new master.

    The run starts from the newest batch committed in ``store``; ``master``, ``baseline`` and
    ``batches`` count only while it holds none. ``snapshot`` names the catalogue snapshot; a name
    that was applied before changes nothing. Without a name, a catalogue equal to the last applied
    one is taken for a retry and changes nothing; one that returned to an earlier state is applied.

    Receipts come from ``send`` (see :func:`deliver`) or, when no sender is given, from
    ``receipts``: results recorded for the run in progress (rows whose batch id has not
    committed). ``extra_requests`` defines the requests of further channels. With
    ``new_listing_details`` the run also prepares, unsent, the listings that SHOPEE lacks.
    """
    catalog.require_listed(listings, channels, prune_channel)  # before any write
    channels.require_enabled(default_channel)
    outbox.require_requests(channels, extra_requests)
    now = store.current(master, baseline, batches)
    snapshot = snapshot or store.name_snapshot(listings, now.last_batch)
    if store.applied(snapshot):
        return now.master
    b = store.open_batch(now.last_batch, f"snapshot {snapshot}")
    run_time = run_time or dt.datetime.now(dt.timezone.utc)

    plan = Plan(listings, now.master, now.baseline, channels, default_channel, prune_channel)
    pairs = store.write_once(plan.pairs.select(*PLAN_COLUMNS), "plan", b)
    store.write_once(reconcile.journal_movements(pairs, F.lit(b)), "stock_movements", b)
    pruned = catalog.prune_master(now.master, listings, channels, prune_channel, checked=True)
    targets = pairs.where(F.col("target").isNotNull()).select("sku", "target").distinct()
    new_master = store.write_once(settle.upsert_master(pruned, targets, b), "stock_master", b)

    pushes = reconcile.pushes_of(pairs)
    box = write_outbox(pushes, store, b, warehouse_id, extra_requests)
    if send is not None:
        receipts = deliver(box, send, store, b, tasks)
    confirmed = settle.confirm_pushes(pushes, settle.open_receipts(receipts, now.batches))
    store.write_once(settle.settle_baseline(pairs, confirmed, now.baseline, b), "stock_baseline", b)
    store.write_once(settle.log_pushes(confirmed, b, run_time), "push_audit", b)
    if new_listing_details is not None:
        new_listings.cross_list(listings, channels, new_listing_details, store, b)
    store.commit(b, run_time, engine_version, snapshot, run_id)
    return new_master


# ---- reference SQL (DuckDB) ------------------------------------------------------------

PREVIEW_SYNC_SQL = "WITH " + reconcile.TARGETS_CTE + "SELECT sku, base, net_delta, target FROM targets"

# The new master: the pruned master with every targeted SKU set to its target.
SYNC_INVENTORY_SQL = "WITH " + reconcile.TARGETS_CTE + """,
b AS (SELECT coalesce(max(batch_id), 0) + 1 AS b FROM sync_batches)
SELECT coalesce(t.sku, p.sku) AS sku,
       CASE WHEN t.sku IS NOT NULL THEN t.target ELSE p.stock END AS stock,
       CASE WHEN t.sku IS NOT NULL THEN (SELECT b FROM b) ELSE p.batch_id END AS batch_id
FROM pruned p FULL OUTER JOIN targets t ON p.sku = t.sku
"""
