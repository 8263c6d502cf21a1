"""Maintenance jobs: prune, bootstrap, operator overrides, restore."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow import __version__
from stockflow.functions import valid_sku
from stockflow.operators import catalog, history, outbox, reconcile, settle
from stockflow.operators.catalog import resolve_duplicates
from stockflow.plans import sync
from stockflow.plans.state import Current, StateStore, fingerprint
from stockflow.schemas import TABLES
from stockflow.tables import ChannelSet

STATE_TABLES = ["stock_baseline", "stock_movements", "push_audit", "sync_batches"]


def cleanup_master(
    master: DataFrame, baseline: DataFrame, listings: DataFrame, batches: DataFrame, channels: ChannelSet,
    store: StateStore, channel: str = "OPENCART", started_at: dt.datetime | None = None, drop_baseline: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Delete master SKUs the prune channel no longer lists; return the new (master, baseline).

    With ``drop_baseline`` the last known counts of the deleted SKUs go too, on every channel,
    so that a SKU that comes back is not counted twice. Otherwise baseline rows stay.
    Refuses (raises, writing nothing) when the channel is disabled or lists no valid SKU.
    """
    catalog.require_listed(listings, channels, channel)
    now = store.current(master, baseline, batches)
    b = store.open_batch(now.last_batch, f"prune {channel} {drop_baseline}")
    kept = now.baseline
    if drop_baseline:
        stale = now.master.join(catalog.listed_skus(listings, channel), "sku", "left_anti")
        kept = kept.distinct().join(stale.select("sku"), "sku", "left_anti").select(*now.baseline.columns)
    pruned = store.write(catalog.prune_master(now.master, listings, channels, channel, checked=True), "stock_master", b)
    kept = store.write(kept, "stock_baseline", b)
    store.commit(b, started_at, __version__)
    return pruned, kept


def bootstrap_master(listings: DataFrame, channels: ChannelSet, channel: str = "OPENCART") -> DataFrame:
    """A fresh master copied from one channel: the last duplicate wins, no floor, id -1.

    Blank SKUs (empty or white space only) are dropped; exact repeats count once.
    """
    channels.require_enabled(channel)
    rows = listings.where(
        (F.col("channel") == channel) & valid_sku(F.col("sku")) & (F.trim(F.regexp_replace("sku", r"\s", " ")) != "")
    )
    return rows.groupBy("sku").agg(F.max_by("stock", "seq").alias("stock")).select(
        "sku", F.col("stock").cast("long").alias("stock"), F.lit(-1).cast("long").alias("batch_id")
    )


def bootstrap_state(
    spark: SparkSession, listings: DataFrame, channels: ChannelSet, store: StateStore, channel: str = "OPENCART"
) -> DataFrame:
    """Start state afresh: empty baseline, journal, audit and batch tables; new master.

    In a folder that holds earlier batches the fresh state follows them, and they stay readable.
    """
    master = bootstrap_master(listings, channels, channel)
    b = store.open_batch(max(store.committed(), default=0), f"bootstrap {channel}")
    for name in STATE_TABLES[:-1]:
        store.write(spark.createDataFrame([], TABLES[name]), name, b)
    saved = store.write(master, "stock_master", b)
    store.write(spark.createDataFrame([(channel,)], "channel string"), "bootstrap_source", b)
    store.write(spark.createDataFrame([], TABLES["sync_batches"]), "sync_batches", b)  # last: this commits
    return saved


def override_targets(overrides: DataFrame, master: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) operator overrides for SKUs known to master.

    Repeats with the same count count once; a SKU asked with different counts is
    rejected and left unchanged. SKU text is exact (a leading space is another SKU).
    """
    per_sku = overrides.groupBy("sku").agg(
        F.count_distinct("stock").alias("n_counts"), F.min("stock").alias("stock"),
        F.collect_set("stock").alias("asked"),
    )
    known = per_sku.join(master.select("sku"), "sku", "left_semi")
    accepted = known.where(F.col("n_counts") == 1).select("sku", F.col("stock").alias("target"))
    rejected = known.where(F.col("n_counts") > 1).select("sku", F.array_sort("asked").alias("asked"))
    return accepted, rejected


def override_stock(
    overrides: DataFrame, master: DataFrame, baseline: DataFrame, listings: DataFrame, batches: DataFrame,
    channels: ChannelSet, store: StateStore, receipts: DataFrame | None = None, send=None,
    started_at: dt.datetime | None = None, warehouse_id: str | None = None, tasks: int = 2,
    extra_requests: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Force operator counts into master, write them to the channels, and settle what these now hold.

    Returns the new (master, baseline). Only SKUs that master holds can be overridden.
    ``extra_requests`` defines the requests of further channels.
    """
    outbox.require_requests(channels, extra_requests)
    now = store.current(master, baseline, batches)
    accepted, rejected = override_targets(overrides, now.master)
    b = store.open_batch(now.last_batch, f"override {fingerprint(overrides)}")
    store.write_once(rejected, "override_rejected", b)
    return force_counts(
        accepted, now, b, listings, channels, store, receipts, send, started_at, warehouse_id, tasks, extra_requests
    )


def force_counts(
    forced: DataFrame, now: Current, b: int, listings: DataFrame, channels: ChannelSet, store: StateStore,
    receipts: DataFrame | None, send, started_at: dt.datetime | None, warehouse_id: str | None, tasks: int = 2,
    extra_requests: dict | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Set the ``forced`` SKUs to their ``target`` (no floor) in a batch of their own.

    Pending channel deltas are discarded: every channel that lists a forced SKU unambiguously
    gets a write, and its baseline follows the write's outcome, so that the next run does not
    take the forced count for sales or restocks. Receipts come from ``send``, else from
    ``receipts`` (recorded results of a batch not committed); a write without one is unknown.
    """
    forced = store.write_once(forced, "forced_counts", b)
    saved = store.write_once(settle.upsert_master(now.master, forced, b), "stock_master", b)
    of_forced = listings.join(forced.select("sku"), "sku", "left_semi")
    deltas = reconcile.stock_deltas(resolve_duplicates(of_forced, channels, count_listings=False), now.baseline)
    pairs = store.write_once(deltas.join(forced, "sku"), "plan", b)
    every_pair = pairs.where(~F.col("ambiguous"))
    box = sync.write_outbox(every_pair, store, b, warehouse_id, extra_requests)
    if send is not None:
        receipts = sync.deliver(box, send, store, b, tasks)
    elif receipts is None:
        receipts = box.sparkSession.createDataFrame([], TABLES["push_receipts"])
    confirmed = settle.confirm_pushes(reconcile.pushes_of(pairs), settle.open_receipts(receipts, now.batches))
    settled = store.write_once(settle.settle_baseline(pairs, confirmed, now.baseline, b), "stock_baseline", b)
    store.write_once(settle.log_pushes(confirmed, b, started_at or dt.datetime.now(dt.timezone.utc)), "push_audit", b)
    store.commit(b, started_at, __version__)
    return saved, settled


def restore_to_batch(
    master: DataFrame, baseline: DataFrame, audit: DataFrame, movements: DataFrame, listings: DataFrame,
    batches: DataFrame, channels: ChannelSet, store: StateStore, batch_id: int, receipts: DataFrame | None = None,
    send=None, warehouse_id: str | None = None, tasks: int = 2, extra_requests: dict | None = None,
) -> DataFrame:
    """Reset every SKU's count to its value as of ``batch_id``, and write it to the channels.

    The master saved with that batch gives the counts, SKUs deleted since included. Where none
    was saved, logged writes and the journal give them (see :func:`history.counts_as_of`). SKUs
    without a known count at that time keep theirs and are listed in the table ``not_restored``.
    """
    outbox.require_requests(channels, extra_requests)
    now = store.current(master, baseline, batches)
    if batch_id in store.committed():
        then = store.read("stock_master", batch_id)
    else:  # a batch from before this folder: the given tables tell of it
        then = history.counts_as_of(master, audit, movements, batches, batch_id).where(F.col("stock").isNotNull())
        then = then.join(now.master.select("sku"), "sku", "left_semi")
    b = store.open_batch(now.last_batch, f"restore {batch_id}")
    then = store.write_once(then.select("sku", F.col("stock").alias("target")), "restored_counts", b)
    store.write_once(now.master.join(then, "sku", "left_anti").select("sku", "stock"), "not_restored", b)
    return force_counts(
        then, now, b, listings, channels, store, receipts, send, None, warehouse_id, tasks, extra_requests
    )[0]


# ---- reference SQL (DuckDB) ------------------------------------------------------------

BOOTSTRAP_STATE_SQL = """
WITH l AS (
  SELECT DISTINCT * FROM channel_listings
  WHERE channel = 'OPENCART' AND sku IS NOT NULL AND NOT regexp_full_match(sku, '[ \\t\\n\\r\\f\\v]*'))
SELECT sku, arg_max(stock, seq) AS stock, CAST(-1 AS BIGINT) AS batch_id FROM l GROUP BY sku
"""

APPLY_OVERRIDES_SQL = """
WITH o AS (
  SELECT sku, min(stock) AS stock FROM stock_overrides GROUP BY sku HAVING count(DISTINCT stock) = 1),
b AS (SELECT coalesce(max(batch_id), 0) + 1 AS b FROM sync_batches)
SELECT m.sku, coalesce(o.stock, m.stock) AS stock,
       CASE WHEN o.sku IS NOT NULL THEN (SELECT b FROM b) ELSE m.batch_id END AS batch_id
FROM stock_master m LEFT JOIN o ON m.sku = o.sku
"""

# Last known counts after the override; its writes are those of pairs whose count differs.
SETTLE_OVERRIDES_SQL = "WITH " + reconcile.DELTAS_CTE + """,
o AS (
  SELECT sku, min(stock) AS target FROM stock_overrides
  WHERE sku IN (SELECT sku FROM stock_master) GROUP BY sku HAVING count(DISTINCT stock) = 1),
receipt AS (
  SELECT channel, sku, count(DISTINCT (error_code, error_text, readback_stock, readback_failed)) AS versions,
         bool_or(readback_failed) AS rb_failed, min(error_code) AS code, min(readback_stock) AS rb
  FROM push_receipts WHERE batch_id NOT IN (SELECT batch_id FROM sync_batches) GROUP BY channel, sku),
pair AS (
  SELECT d.channel, d.sku, d.observed_stock AS seen, o.target, coalesce(b.flagged, false) AS flagged,
         CASE WHEN d.observed_stock = o.target THEN 'in sync'
              WHEN r.sku IS NULL OR r.rb_failed OR r.versions > 1 THEN 'unknown'
              WHEN r.rb <> o.target THEN 'unconfirmed' WHEN r.code = '0' THEN 'applied' ELSE 'rejected' END AS outcome
  FROM delta d JOIN o ON d.sku = o.sku
  LEFT JOIN base b ON b.channel = d.channel AND b.sku = d.sku
  LEFT JOIN receipt r ON r.channel = d.channel AND r.sku = d.sku
  WHERE NOT d.ambiguous)
SELECT channel, sku, CASE WHEN outcome IN ('applied', 'unconfirmed') THEN target ELSE seen END AS stock,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM sync_batches) AS batch_id,
       CASE WHEN outcome IN ('applied', 'rejected') THEN false WHEN outcome = 'unconfirmed' THEN true
            ELSE flagged END AS unreliable
FROM pair
UNION ALL
SELECT DISTINCT channel, sku, stock, batch_id, unreliable FROM stock_baseline s
WHERE NOT EXISTS (SELECT 1 FROM pair p WHERE p.channel = s.channel AND p.sku = s.sku)
"""

PRUNE_BASELINE_SQL = """
SELECT DISTINCT channel, sku, stock, batch_id, unreliable FROM stock_baseline
WHERE sku NOT IN (
  SELECT sku FROM stock_master WHERE sku NOT IN (
    SELECT sku FROM channel_listings WHERE channel = 'OPENCART' AND sku IS NOT NULL AND sku <> ''))
"""
