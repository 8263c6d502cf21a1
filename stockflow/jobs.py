"""Jobs over a directory of stored tables: each takes (spark, data_dir).

``data_dir`` holds one Parquet table per name (``<data_dir>/<table>.parquet``): the
listings snapshot, landed pages, and the state left by the last committed run. Jobs
that only compute return a lazy DataFrame. Jobs that change state write their tables
under ``state_dir`` (by default a fresh folder under the session's checkpoint root)
and return the main result read back from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import __version__
from stockflow.operators import catalog, forecast, history, journal, outbox, reconcile, reports, runs, settle
from stockflow.operators.reconcile import Plan
from stockflow.plans import landed, maintenance, new_listings, sync
from stockflow.plans.state import StateStore
from stockflow.session import new_work_dir
from stockflow.sources import lazada, opencart, pages, shopee, snapshots, tiktok, woocommerce
from stockflow.tables import Tables

DEFAULT = "OPENCART"


def _store(spark: SparkSession, state_dir: str | None, label: str) -> StateStore:
    return StateStore(spark, state_dir or new_work_dir(spark, label))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def _plan(t: Tables, default: str = DEFAULT, prune: str | None = None) -> Plan:
    return Plan(t.channel_listings, t.stock_master, t.stock_baseline, t.channels, default, prune)


# ---- sources -------------------------------------------------------------------------

def classify_responses(spark, data_dir):
    """Whether each landed page failed, with its error code and text."""
    return pages.classify_responses(Tables(spark, data_dir).catalog_pages)


def dedupe_pages(spark, data_dir):
    """One usable copy per run, channel, kind and page."""
    return pages.dedupe_pages(Tables(spark, data_dir).catalog_pages)


def read_opencart(spark, data_dir):
    return opencart.read_opencart(Tables(spark, data_dir).catalog_pages)


def read_lazada(spark, data_dir):
    return lazada.read_lazada(Tables(spark, data_dir).catalog_pages)


def read_shopee(spark, data_dir):
    return shopee.read_shopee(Tables(spark, data_dir).catalog_pages)


def read_tiktok(spark, data_dir):
    return tiktok.read_tiktok(Tables(spark, data_dir).catalog_pages)


def read_woocommerce(spark, data_dir):
    return woocommerce.read_woocommerce(Tables(spark, data_dir).catalog_pages)


def check_snapshot(spark, data_dir):
    return snapshots.check_snapshot(Tables(spark, data_dir).catalog_pages)


def default_warehouse(spark, data_dir, configured: str | None = None):
    return pages.default_warehouse(Tables(spark, data_dir).catalog_pages, configured)


def join_item_details(spark, data_dir):
    return shopee.join_item_details(Tables(spark, data_dir).catalog_pages)


def load_snapshots(spark, data_dir, state_dir: str | None = None):
    """Listings of every whole (run, channel) snapshot; incomplete ones are quarantined."""
    store = _store(spark, state_dir, "load_snapshots")
    # parse the pages once; both outputs are split from the saved copy
    landed = store.write(snapshots.landed_listings(Tables(spark, data_dir).catalog_pages), "landed_listings")
    snap, quarantine = snapshots.split_snapshots(landed)
    store.write(quarantine, "quarantined_listings")
    return store.write(snap, "snapshot_listings")


def reserved_units(spark, data_dir):
    """Units that open orders hold per LAZADA SKU and landed run, and how they moved."""
    return runs.reserved_units(Tables(spark, data_dir).snapshot_pages)


def refused_runs(spark, data_dir, state_dir: str | None = None):
    """Landed runs that a sync must not apply, with each reason, saved to their own table."""
    t = Tables(spark, data_dir)
    return _store(spark, state_dir, "refused_runs").write(runs.refused_runs(t.snapshot_pages, t.channels), "refused_runs")


def listing_churn(spark, data_dir, state_dir: str | None = None):
    """SKUs that appeared or disappeared between a channel's successive whole catalogues."""
    landed_pages = Tables(spark, data_dir).snapshot_pages
    # the parsed SKUs are compared in both directions, so they are saved once
    listed = _store(spark, state_dir, "listing_churn").write(runs.listed_skus(landed_pages), "listed_skus")
    return runs.listing_churn(runs.whole_catalogues(landed_pages), listed)


# ---- catalogue -----------------------------------------------------------------------

def resolve_duplicates(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.resolve_duplicates(t.channel_listings, t.channels)


def sku_universe(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.sku_universe(t.channel_listings, t.channels)


def availability(spark, data_dir):
    t = Tables(spark, data_dir)
    return catalog.availability(t.channel_listings, t.channels)


def lookup_listings(spark, data_dir):
    """Listings of the SKUs named in the override requests, on every enabled channel."""
    t = Tables(spark, data_dir)
    resolved = catalog.resolve_duplicates(t.channel_listings, t.channels, count_listings=False)
    return catalog.lookup_listings(resolved, t.stock_overrides)


def listing_gaps(spark, data_dir, source: str = "LAZADA", destination: str = "SHOPEE"):
    return catalog.listing_gaps(Tables(spark, data_dir).channel_listings, source, destination)


def stale_skus(spark, data_dir, channel: str = DEFAULT):
    t = Tables(spark, data_dir)
    return catalog.stale_skus(t.stock_master, t.channel_listings, t.channels, channel)


def validate_listings(spark, data_dir, state_dir: str | None = None):
    """Quarantine rows that break the listing rules, written to their own table."""
    t = Tables(spark, data_dir)
    store = _store(spark, state_dir, "validate_listings")
    return store.write(catalog.validate_listings(t.channel_listings, t.channels), "quarantined_listings")


def sku_variants(spark, data_dir):
    return catalog.sku_variants(Tables(spark, data_dir).channel_listings)


def approx_distinct_skus(spark, data_dir):
    return journal.approx_distinct_skus(Tables(spark, data_dir).channel_listings)


# ---- merge ---------------------------------------------------------------------------

def stock_deltas(spark, data_dir):
    return _plan(Tables(spark, data_dir)).deltas.select(*reconcile.DELTA_COLUMNS)


def net_delta(spark, data_dir):
    return reconcile.net_delta(_plan(Tables(spark, data_dir)).deltas)


def seed_master(spark, data_dir, default: str = DEFAULT):
    p = _plan(Tables(spark, data_dir), default)
    return p.seeded.select("sku", "seed_source", "base")


def unseeded_skus(spark, data_dir, default: str = DEFAULT):
    p = _plan(Tables(spark, data_dir), default)
    return reconcile.unseeded_skus(p.seeded)


def preview_sync(spark, data_dir, default: str = DEFAULT, prune: str = DEFAULT):
    t = Tables(spark, data_dir)
    return sync.preview_sync(t.channel_listings, t.stock_master, t.stock_baseline, t.channels, default, prune)


def _checked_plan(t: Tables, default: str = DEFAULT, prune: str = DEFAULT) -> Plan:
    catalog.require_listed(t.channel_listings, t.channels, prune)
    return _plan(t, default, prune)


def plan_pushes(spark, data_dir):
    return _checked_plan(Tables(spark, data_dir)).pushes


def journal_movements(spark, data_dir, state_dir: str | None = None):
    """Journal rows of the next run, appended to the run's movement table."""
    t = Tables(spark, data_dir)
    b = settle.next_batch_id(t.sync_batches)
    rows = reconcile.journal_movements(_plan(t).deltas, F.lit(b))
    return _store(spark, state_dir, "journal_movements").write(rows, "stock_movements", b, mode="append")


def suppressed_deltas(spark, data_dir):
    return reconcile.suppressed_deltas(_plan(Tables(spark, data_dir)).deltas)


def returning_skus(spark, data_dir, default: str = DEFAULT):
    t = Tables(spark, data_dir)
    return reconcile.returning_skus(_plan(t, default).deltas, t.stock_master, default)


def orphan_baselines(spark, data_dir):
    t = Tables(spark, data_dir)
    return reconcile.orphan_baselines(t.stock_baseline, t.channel_listings, t.channels)


def channel_coverage(spark, data_dir):
    t = Tables(spark, data_dir)
    return reconcile.channel_coverage(t.channel_listings, _plan(t).deltas, t.channels)


# ---- settle --------------------------------------------------------------------------

def _confirmed(t: Tables) -> DataFrame:
    """Outcomes of the next run's writes on all channels, picked from pairs merged once."""
    pushes = reconcile.pushes_of(_checked_plan(t).pairs)
    return settle.confirm_pushes(pushes, settle.open_receipts(t.push_receipts, t.sync_batches))


def confirm_pushes(spark, data_dir):
    return _confirmed(Tables(spark, data_dir))


def upsert_baseline(spark, data_dir, state_dir: str | None = None):
    """The settled baseline of the next run, written whole for that batch."""
    t = Tables(spark, data_dir)
    pairs = _checked_plan(t).pairs
    pending = settle.open_receipts(t.push_receipts, t.sync_batches)
    b = settle.next_batch_id(t.sync_batches)
    rows = settle.upsert_baseline(pairs, pending, t.stock_baseline, b)
    return _store(spark, state_dir, "upsert_baseline").write(rows, "stock_baseline", b)


def log_pushes(spark, data_dir, logged_at: dt.datetime | None = None, state_dir: str | None = None):
    """Audit rows of the next run's writes with a known outcome, appended to the audit."""
    t = Tables(spark, data_dir)
    confirmed = _confirmed(t)
    b = settle.next_batch_id(t.sync_batches)
    logged_at = logged_at or settle.receipts_landed_at(t.push_receipts, t.sync_batches) or _now()
    rows = settle.log_pushes(confirmed, b, logged_at)
    return _store(spark, state_dir, "log_pushes").write(rows, "push_audit", b, mode="append")


def record_batch(spark, data_dir, started_at: dt.datetime | None = None,
                 engine_version: str = __version__, state_dir: str | None = None):
    t = Tables(spark, data_dir)
    row = settle.record_batch(spark, t.sync_batches, started_at or _now(), engine_version)
    return _store(spark, state_dir, "record_batch").write(row, "sync_batches", int(row.first()["batch_id"]))


# ---- outbox --------------------------------------------------------------------------

def _outbox(spark, data_dir, channel: str, state_dir: str | None = None, warehouse_id: str | None = None):
    """Request rows of the next run's writes to one channel."""
    t = Tables(spark, data_dir)
    b = settle.next_batch_id(t.sync_batches)
    pushes = _checked_plan(t).pushes.where(F.col("channel") == channel)
    return sync.write_outbox(pushes, _store(spark, state_dir, "outbox"), b, warehouse_id)


def outbox_opencart(spark, data_dir, state_dir: str | None = None):
    return _outbox(spark, data_dir, "OPENCART", state_dir)


def outbox_lazada(spark, data_dir, state_dir: str | None = None):
    return _outbox(spark, data_dir, "LAZADA", state_dir)


def outbox_shopee(spark, data_dir, state_dir: str | None = None):
    return _outbox(spark, data_dir, "SHOPEE", state_dir)


def outbox_woocommerce(spark, data_dir, state_dir: str | None = None):
    return _outbox(spark, data_dir, "WOOCOMMERCE", state_dir)


def latest_warehouse(spark, data_dir) -> str | None:
    """Warehouse of the most recent run that names one (a single scalar)."""
    wh = pages.default_warehouse(Tables(spark, data_dir).catalog_pages).where("found")
    row = wh.orderBy(F.col("run_id").desc()).select("warehouse_id").first()
    return row["warehouse_id"] if row else None


def outbox_tiktok(spark, data_dir, warehouse_id: str | None = None, state_dir: str | None = None):
    wid = warehouse_id if warehouse_id is not None else latest_warehouse(spark, data_dir)
    return _outbox(spark, data_dir, "TIKTOK", state_dir, wid)


# ---- reports -------------------------------------------------------------------------

def discrepancies(spark, data_dir):
    return reports.discrepancies(Tables(spark, data_dir).stock_baseline)


def listed_discrepancies(spark, data_dir):
    return reports.listed_discrepancies(Tables(spark, data_dir).stock_baseline)


def missing_in_channel(spark, data_dir):
    return reports.missing_in_channel(Tables(spark, data_dir).stock_baseline)


def channel_drift(spark, data_dir):
    """Per channel and day: stored counts that differ from the agreed counts, and by how much."""
    t = Tables(spark, data_dir)
    return reports.channel_drift(t.stock_baseline, t.stock_master, t.sync_batches)


def format_report(spark, data_dir):
    return reports.format_report(reports.discrepancies(Tables(spark, data_dir).stock_baseline))


# ---- journal and audit analytics -----------------------------------------------------

def daily_channel_sales(spark, data_dir):
    t = Tables(spark, data_dir)
    return journal.daily_channel_sales(t.stock_movements, t.sync_batches)


def top_moving_skus(spark, data_dir):
    t = Tables(spark, data_dir)
    return journal.top_moving_skus(t.stock_movements, t.sync_batches)


def push_error_rates(spark, data_dir):
    return journal.push_error_rates(Tables(spark, data_dir).push_audit)


def unconfirmed_pushes(spark, data_dir):
    return journal.unconfirmed_pushes(Tables(spark, data_dir).push_audit)


def push_delay_stats(spark, data_dir):
    t = Tables(spark, data_dir)
    return journal.push_delay_stats(t.push_audit, t.sync_batches)


def uncommitted_batches(spark, data_dir):
    t = Tables(spark, data_dir)
    return journal.uncommitted_batches(t.stock_movements, t.push_audit, t.push_receipts, t.sync_batches)


def detect_count_resets(spark, data_dir, threshold: int = 100):
    return journal.detect_count_resets(Tables(spark, data_dir).stock_movements, threshold)


def heavy_hitter_skus(spark, data_dir):
    return journal.heavy_hitter_skus(Tables(spark, data_dir).stock_movements)


def approx_delta_quantiles(spark, data_dir):
    return journal.approx_delta_quantiles(Tables(spark, data_dir).stock_movements)


def forecast_daily_demand(spark, data_dir, horizon_days: int = 7):
    t = Tables(spark, data_dir)
    return forecast.forecast_daily_demand(t.stock_movements, t.sync_batches, horizon_days)


def stockout_risk(spark, data_dir, horizon_days: int = 7):
    """Master SKUs whose forecast demand over the horizon exceeds their agreed count."""
    t = Tables(spark, data_dir)
    return forecast.stockout_risk(t.stock_movements, t.sync_batches, t.stock_master, horizon_days)


def run_summary(spark, data_dir):
    """One row per committed run: rows journalled, units moved, writes and their failures."""
    t = Tables(spark, data_dir)
    return journal.run_summary(t.stock_movements, t.push_audit, t.sync_batches)


# ---- history -------------------------------------------------------------------------

def replay_movements(spark, data_dir):
    t = Tables(spark, data_dir)
    return history.replay_movements(t.stock_master, t.stock_movements, t.sync_batches)


def journal_vs_master(spark, data_dir):
    t = Tables(spark, data_dir)
    return history.journal_vs_master(t.stock_master, t.stock_movements, t.sync_batches)


def oversold_units(spark, data_dir):
    """Units sold beyond the agreed count, per SKU and committed batch."""
    t = Tables(spark, data_dir)
    return history.oversold_units(t.stock_master, t.stock_movements, t.sync_batches)


def stock_history(spark, data_dir):
    """Every SKU's agreed count after each past run, and from when to when it held."""
    t = Tables(spark, data_dir)
    return history.stock_history(t.stock_master, t.push_audit, t.stock_movements, t.sync_batches)


def restore_to_batch(spark, data_dir, batch_id: int | None = None, state_dir: str | None = None, send=None):
    """Reset counts to their value as of ``batch_id`` (default: the previous committed run).

    Master takes the counts under a new batch, and every channel listing a restored SKU gets a write.
    """
    t = Tables(spark, data_dir)
    store = _store(spark, state_dir, "restore_to_batch")
    if batch_id is None:
        known = store.current(t.stock_master, t.stock_baseline, t.sync_batches).batches.distinct()
        ids = known.orderBy(F.col("batch_id").desc()).limit(2).collect()
        batch_id = int(ids[-1]["batch_id"]) if ids else 0
    return maintenance.restore_to_batch(
        t.stock_master, t.stock_baseline, t.push_audit, t.stock_movements, t.channel_listings, t.sync_batches,
        t.channels, store, batch_id, send=send, warehouse_id=latest_warehouse(spark, data_dir),
    )


# ---- whole jobs ----------------------------------------------------------------------

def sync_inventory(spark, data_dir, state_dir: str | None = None, run_time: dt.datetime | None = None,
                   send=None, default: str = DEFAULT, prune: str = DEFAULT):
    """One reconciliation run over the stored snapshot and state; returns the new master."""
    t = Tables(spark, data_dir)
    return sync.sync_inventory(
        spark, t.channel_listings, t.stock_master, t.stock_baseline, t.sync_batches, t.channels,
        _store(spark, state_dir, "sync_inventory"), receipts=t.push_receipts, send=send,
        run_time=run_time, default_channel=default, prune_channel=prune,
        warehouse_id=latest_warehouse(spark, data_dir),
    )


def sync_landed_run(spark, data_dir, run_id: int | None = None, state_dir: str | None = None,
                    run_time: dt.datetime | None = None, send=None):
    """One reconciliation run from the landed pages of ``run_id`` (default: the newest whole run)."""
    t = Tables(spark, data_dir)
    return landed.sync_landed_run(
        spark, t.snapshot_pages, t.stock_master, t.stock_baseline, t.sync_batches, t.channels,
        _store(spark, state_dir, "sync_landed_run"), run_id, receipts=t.push_receipts, send=send, run_time=run_time,
    )


def rebuild_state(spark, data_dir, state_dir: str | None = None):
    """Every SKU's count after each whole landed run, applied in order from an empty state."""
    t = Tables(spark, data_dir)
    return landed.rebuild_state(spark, t.snapshot_pages, t.channels, _store(spark, state_dir, "rebuild_state"))


def _prune(spark, data_dir, channel, state_dir, drop_baseline: bool):
    t = Tables(spark, data_dir)
    return maintenance.cleanup_master(
        t.stock_master, t.stock_baseline, t.channel_listings, t.sync_batches, t.channels,
        _store(spark, state_dir, "prune"), channel, started_at=_now(), drop_baseline=drop_baseline,
    )


def cleanup_master(spark, data_dir, channel: str = DEFAULT, state_dir: str | None = None):
    """Master without the SKUs that the prune channel no longer lists."""
    return _prune(spark, data_dir, channel, state_dir, drop_baseline=False)[0]


def prune_baseline(spark, data_dir, channel: str = DEFAULT, state_dir: str | None = None):
    """The last known counts after a prune that deletes those of the pruned SKUs too."""
    return _prune(spark, data_dir, channel, state_dir, drop_baseline=True)[1]


def bootstrap_state(spark, data_dir, channel: str = DEFAULT, state_dir: str | None = None):
    t = Tables(spark, data_dir)
    return maintenance.bootstrap_state(
        spark, t.channel_listings, t.channels, _store(spark, state_dir, "bootstrap_state"), channel
    )


def _override(spark, data_dir, state_dir, send):
    t = Tables(spark, data_dir)
    return maintenance.override_stock(
        t.stock_overrides, t.stock_master, t.stock_baseline, t.channel_listings, t.sync_batches, t.channels,
        _store(spark, state_dir, "override"), receipts=t.push_receipts, send=send,
        warehouse_id=latest_warehouse(spark, data_dir),
    )


def apply_overrides(spark, data_dir, state_dir: str | None = None, send=None):
    """Master with the operator's counts forced in."""
    return _override(spark, data_dir, state_dir, send)[0]


def settle_overrides(spark, data_dir, state_dir: str | None = None, send=None):
    """The last known counts after the operator's counts were written to the channels."""
    return _override(spark, data_dir, state_dir, send)[1]


def cross_list(spark, data_dir, state_dir: str | None = None):
    t = Tables(spark, data_dir)
    b = settle.next_batch_id(t.sync_batches)
    return new_listings.cross_list(
        t.channel_listings, t.channels, t.listing_details, _store(spark, state_dir, "cross_list"), b
    )


def outbox_new_listings(spark, data_dir, state_dir: str | None = None):
    """The create requests of all listings that SHOPEE lacks, written to the outbox but not sent."""
    t = Tables(spark, data_dir)
    b = settle.next_batch_id(t.sync_batches)
    store = _store(spark, state_dir, "outbox_new_listings")
    new_listings.cross_list(t.channel_listings, t.channels, t.listing_details, store, b)
    return store.read("outbox_new_listings", b)


# ---- streams -------------------------------------------------------------------------

def stream_movement_totals(spark, data_dir, state_dir: str | None = None, max_files: int | None = None):
    """Running per-channel and per-SKU change totals over journal rows as they land."""
    from stockflow.streaming import journal as sj

    return sj.stream_movement_totals(spark, data_dir, state_dir or new_work_dir(spark, "movement_totals"), max_files)


def stream_push_failures(spark, data_dir, state_dir: str | None = None, max_files: int | None = None):
    """Writes and failed writes per channel and hour over audit rows as they land."""
    from stockflow.streaming import journal as sj

    return sj.stream_push_failures(spark, data_dir, state_dir or new_work_dir(spark, "push_failures"), max_files)


def stream_page_landing(spark, data_dir, state_dir: str | None = None, max_files: int | None = None):
    """When each run's catalogue became whole, tracked as pages land."""
    from stockflow.streaming import pages as sp

    return sp.stream_page_landing(spark, data_dir, state_dir or new_work_dir(spark, "page_landing"), max_files)


def stream_sync(spark, data_dir, state_dir: str | None = None, send=None, max_files: int | None = None):
    """Apply the sync to each whole catalogue run as it lands, in run order."""
    from stockflow.streaming import sync as ss

    return ss.stream_sync(spark, data_dir, state_dir or new_work_dir(spark, "stream_sync"), send, max_files)


def predict_unreliable_pairs(spark, data_dir, strength: float = 10.0):
    """Chance per channel and SKU that the next write fails its read-back."""
    from stockflow.operators import risk

    t = Tables(spark, data_dir)
    return risk.predict_unreliable_pairs(t.stock_baseline, t.push_audit, t.stock_movements, strength)


def flag_streaks(spark, data_dir):
    """Pairs flagged unreliable now: since when, for how many runs, and what they hide."""
    from stockflow.operators import risk

    t = Tables(spark, data_dir)
    deltas = _plan(t).deltas
    return risk.flag_streaks(t.stock_baseline, t.push_audit, t.sync_batches, deltas)


def deliver_outbox(spark, data_dir, send, state_dir: str | None = None, partitions: int = 2,
                   retries: int = 3, pause: float = 1.0, prepare=None, limits: dict[str, int] | None = None):
    """Deliver the next run's outbox with ``send`` and save one receipt per row.

    Rows that already have a saved receipt (from an earlier, interrupted delivery into
    the same ``state_dir``) are not sent again. ``prepare`` may add columns the sender
    needs (for example endpoint credentials by channel) to the rows before sending.
    ``partitions`` bounds the calls made to each channel at once, ``limits`` those to single channels.
    """
    t = Tables(spark, data_dir)
    outbox.require_requests(t.channels)
    b = settle.next_batch_id(t.sync_batches)
    store = _store(spark, state_dir, "deliver_outbox")
    box = sync.write_outbox(_checked_plan(t).pushes, store, b, latest_warehouse(spark, data_dir))
    return sync.deliver(box, send, store, b, partitions, retries, pause, prepare, limits)
