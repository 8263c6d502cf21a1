"""Settling a run: matching writes to receipts, and the state rows that follow.

Outcomes of a planned write:
  in_sync      observed already equals target; no write, baseline takes observed
  applied      accepted, read-back (if any) matches: baseline target, flag cleared
  rejected     refused, read-back (if any) matches: baseline observed, flag cleared
  unconfirmed  read-back differs, whatever the code: baseline target, flag set
  unknown      no receipt, read-back failed, or receipts disagree: baseline observed
Master always takes the target, because it is written before any write is sent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.reconcile import TARGETS_CTE


def next_batch_id(batches: DataFrame) -> int:
    """Largest committed batch id plus one; ids of runs that never committed are skipped."""
    top = batches.agg(F.max("batch_id").alias("m")).first()["m"]
    return int(top or 0) + 1


def record_batch(
    spark: SparkSession, batches: DataFrame, started_at: dt.datetime, engine_version: str,
    batch_id: int | None = None,
) -> DataFrame:
    """The batch record that opens a run. Append it only after the run's other writes.

    ``batch_id`` is the id the run already took from :func:`next_batch_id`, if any.
    """
    b = next_batch_id(batches) if batch_id is None else batch_id
    return spark.createDataFrame(
        [(b, started_at, engine_version)],
        "batch_id long, started_at timestamp, engine_version string",
    )


def open_receipts(receipts: DataFrame, batches: DataFrame) -> DataFrame:
    """Receipts of the run in progress: batch ids not yet committed; exact repeats once.

    Per (channel, sku) the receipts either agree (one distinct content) or not.
    """
    pending = receipts.join(batches.select("batch_id"), "batch_id", "left_anti").distinct()
    content = F.struct("error_code", "error_text", "readback_stock", "readback_failed")
    return pending.groupBy("channel", "sku").agg(
        F.count_distinct(content).alias("n_versions"),
        F.bool_or("readback_failed").alias("any_readback_failed"),
        F.max("error_code").alias("error_code"),
        F.max("error_text").alias("error_text"),
        F.max("readback_stock").alias("readback_stock"),
    )


def receipts_landed_at(receipts: DataFrame, batches: DataFrame) -> dt.datetime | None:
    """When the last receipt of the run in progress came back (one scalar)."""
    pending = receipts.join(batches.select("batch_id"), "batch_id", "left_anti")
    return pending.agg(F.max("received_at").alias("t")).first()["t"]


def confirm_pushes(pushes: DataFrame, pending: DataFrame, *carried: str) -> DataFrame:
    """Assign each planned write its outcome from its receipt and read-back.

    Pairs given along that need no write get none. ``carried`` names further columns of
    ``pushes`` to keep.
    """
    r = pending.withColumn("has_receipt", F.lit(True))
    j = pushes.join(r, ["channel", "sku"], "left")
    unknown = (
        F.col("has_receipt").isNull() | F.col("any_readback_failed") | (F.col("n_versions") > 1)
    )
    outcome = (
        F.when(unknown, "unknown")
        .when(
            F.col("readback_stock").isNotNull() & (F.col("readback_stock") != F.col("target")),
            "unconfirmed",
        )
        .when(F.col("error_code") == "0", "applied")
        .otherwise("rejected")
    )
    outcome = F.when(F.col("observed_stock") != F.col("target"), outcome)
    known = outcome != "unknown"
    return j.select(
        "channel", "sku", "observed_stock", "target", outcome.alias("outcome"),
        F.when(known, F.col("error_code")).alias("error_code"),
        F.when(known, F.col("error_text")).alias("error_text"),
        F.when(known, F.col("readback_stock")).alias("readback_stock"),
        *carried,
    )


def unconfirmed_note(readback: Column, target: Column) -> Column:
    """Audit text for a write whose read-back did not match."""
    return F.format_string("read-back mismatch: channel reports %d, expected %d", readback, target)


def log_pushes(confirmed: DataFrame, batch_id: int, logged_at: dt.datetime) -> DataFrame:
    """Audit rows for every write with a known outcome (none for unknown)."""
    o = F.col("outcome")
    return confirmed.where(o.isin("applied", "rejected", "unconfirmed")).select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.lit(logged_at).cast("timestamp").alias("logged_at"),
        "channel", "sku",
        F.col("observed_stock").alias("previous_stock"),
        F.col("target").alias("target_stock"),
        F.when(o == "rejected", F.col("error_code")).otherwise(F.lit("0")).alias("error_code"),
        F.when(o == "unconfirmed", unconfirmed_note(F.col("readback_stock"), F.col("target")))
        .otherwise(F.col("error_text"))
        .alias("error_text"),
    )


def flag_unreliable(in_sync: Column, outcome: Column, was_flagged: Column) -> Column:
    """The unreliable flag a refreshed pair keeps after the run.

    Set by a read-back that differs from what was written; cleared by a write that came
    back without one (applied or rejected); otherwise (already in sync, or outcome
    unknown) the old flag stays, false for a new pair.
    """
    return (
        F.when(in_sync, was_flagged)
        .when(outcome.isin("applied", "rejected"), F.lit(False))
        .when(outcome == "unconfirmed", F.lit(True))
        .otherwise(was_flagged)
    )


def upsert_baseline(pairs: DataFrame, pending: DataFrame, baseline: DataFrame, batch_id: int) -> DataFrame:
    """New baseline after a run: pairs of SKUs with a target replace their rows, the rest stay.

    ``pairs`` carry their SKU's target. All are matched to the receipts at once, written or
    not: picking the writes first would compute the merge behind the pairs twice.
    """
    confirmed = confirm_pushes(pairs, pending, "ambiguous", "was_flagged")
    return settle_baseline(confirmed, None, baseline, batch_id)


def settle_baseline(
    pairs: DataFrame, confirmed: DataFrame | None, baseline: DataFrame, batch_id: int
) -> DataFrame:
    """New baseline from pairs that carry their SKU's target (null: the pair is not refreshed).

    ``confirmed`` holds the outcomes of the writes, or is None when the pairs carry them.
    Ambiguous pairs are not refreshed either; other baseline rows stay, exact repeats once.
    """
    j = pairs.where(~F.col("ambiguous") & F.col("target").isNotNull())
    if confirmed is not None:
        j = j.join(confirmed.select("channel", "sku", "outcome"), ["channel", "sku"], "left")
    obs, tgt, o = F.col("observed_stock"), F.col("target"), F.col("outcome")
    in_sync = obs == tgt
    stock = F.when(in_sync, obs).when(o.isin("applied", "unconfirmed"), tgt).otherwise(obs)
    flag = flag_unreliable(in_sync, o, F.col("was_flagged"))
    new_rows = j.select(
        "channel", "sku", stock.cast("long").alias("stock"),
        F.lit(batch_id).cast("long").alias("batch_id"), flag.alias("unreliable"),
    )
    return replace_pairs(baseline.select(*new_rows.columns), new_rows)


def replace_pairs(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """``new_rows`` and the stored rows of all other pairs, exact repeats once.

    New and stored rows meet in one shuffle by pair, new ones first, which displace stored
    ones. An anti-join would compute ``new_rows`` a second time for its keys.
    """
    rows = stored.withColumn("is_new", F.lit(False)).unionByName(new_rows.withColumn("is_new", F.lit(True)))
    of_pair = Window.partitionBy("channel", "sku").orderBy(F.desc("is_new"), "stock", "batch_id", "unreliable")
    ranked = rows.withColumns({
        "refreshed": F.first("is_new").over(of_pair),
        "place": F.row_number().over(of_pair),
        "rank": F.rank().over(of_pair),  # equal rows share the place of the first of them
    })
    kept = (F.col("is_new") == F.col("refreshed")) & (F.col("place") == F.col("rank"))
    return ranked.where(kept).select(*stored.columns)


def upsert_master(master: DataFrame, target_frame: DataFrame, batch_id: int) -> DataFrame:
    """Master with every targeted SKU set to its target and stamped with the batch id.

    A SKU is rewritten even when its count is unchanged; others keep their row.
    """
    t = target_frame.select("sku", F.col("target").alias("t"))
    j = master.select("sku", "stock", "batch_id").join(t, "sku", "full_outer")
    has_t = F.col("t").isNotNull()
    return j.select(
        "sku",
        F.when(has_t, F.col("t")).otherwise(F.col("stock")).cast("long").alias("stock"),
        F.when(has_t, F.lit(batch_id)).otherwise(F.col("batch_id")).cast("long").alias("batch_id"),
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------

CONFIRM_CTE = TARGETS_CTE + """,
receipt AS (
  SELECT DISTINCT * FROM push_receipts WHERE batch_id NOT IN (SELECT batch_id FROM sync_batches)),
per_pair AS (
  SELECT channel, sku,
         count(DISTINCT (error_code, error_text, readback_stock, readback_failed)) AS versions,
         bool_or(readback_failed) AS rb_failed,
         any_value(error_code) AS error_code, any_value(error_text) AS error_text,
         any_value(readback_stock) AS readback_stock,
         max(received_at) AS received_at
  FROM receipt GROUP BY channel, sku),
confirmed AS (
  SELECT p.channel, p.sku, p.observed_stock, p.target,
         CASE WHEN r.sku IS NULL OR r.rb_failed OR r.versions > 1 THEN 'unknown'
              WHEN r.readback_stock IS NOT NULL AND r.readback_stock <> p.target THEN 'unconfirmed'
              WHEN r.error_code = '0' THEN 'applied' ELSE 'rejected' END AS outcome,
         r.error_code, r.error_text, r.readback_stock
  FROM pushes p LEFT JOIN per_pair r ON p.channel = r.channel AND p.sku = r.sku),
confirmed_out AS (
  SELECT channel, sku, observed_stock, target, outcome,
         CASE WHEN outcome <> 'unknown' THEN error_code END AS error_code,
         CASE WHEN outcome <> 'unknown' THEN error_text END AS error_text,
         CASE WHEN outcome <> 'unknown' THEN readback_stock END AS readback_stock
  FROM confirmed)
"""

CONFIRM_PUSHES_SQL = "WITH " + CONFIRM_CTE + "SELECT * FROM confirmed_out"

UPSERT_BASELINE_SQL = "WITH " + CONFIRM_CTE + """,
refreshed AS (
  SELECT d.channel, d.sku, d.observed_stock, t.target, coalesce(b.flagged, false) AS flagged
  FROM delta d JOIN targets t ON d.sku = t.sku
  LEFT JOIN base b ON d.channel = b.channel AND d.sku = b.sku
  WHERE NOT d.ambiguous),
new_rows AS (
  SELECT r.channel, r.sku,
         CASE WHEN r.observed_stock = r.target THEN r.observed_stock
              WHEN c.outcome IN ('applied', 'unconfirmed') THEN r.target ELSE r.observed_stock END AS stock,
         (SELECT coalesce(max(batch_id), 0) + 1 FROM sync_batches) AS batch_id,
         CASE WHEN r.observed_stock = r.target THEN r.flagged
              WHEN c.outcome IN ('applied', 'rejected') THEN false
              WHEN c.outcome = 'unconfirmed' THEN true ELSE r.flagged END AS unreliable
  FROM refreshed r LEFT JOIN confirmed_out c ON r.channel = c.channel AND r.sku = c.sku)
SELECT * FROM new_rows
UNION ALL
SELECT DISTINCT channel, sku, stock, batch_id, unreliable FROM stock_baseline s
WHERE NOT EXISTS (SELECT 1 FROM refreshed r WHERE r.channel = s.channel AND r.sku = s.sku)
"""

# logged_at: when the last receipt of the run came back.
LOG_PUSHES_SQL = "WITH " + CONFIRM_CTE + """
SELECT (SELECT coalesce(max(batch_id), 0) + 1 FROM sync_batches) AS batch_id,
       (SELECT max(received_at) FROM receipt) AS logged_at,
       channel, sku, observed_stock AS previous_stock, target AS target_stock,
       CASE WHEN outcome = 'rejected' THEN error_code ELSE '0' END AS error_code,
       CASE WHEN outcome = 'unconfirmed'
            THEN printf('read-back mismatch: channel reports %d, expected %d', readback_stock, target)
            ELSE error_text END AS error_text
FROM confirmed_out WHERE outcome IN ('applied', 'rejected', 'unconfirmed')
"""
