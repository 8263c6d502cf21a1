"""Rebuilding agreed counts from the movement journal.

The merge floors each run's result at zero, so counts cannot be rebuilt by a plain
running sum. For one SKU with opening count x0 and per-batch net changes n1..nk, the
count after batch k is x_k = max(0, x_{k-1} + n_k), whose closed form is

    x_k = S_k - min(-x0, min(S_1, ..., S_k)),   S_j = n_1 + ... + n_j

(Lindley's recursion). Both terms are running window aggregates, so the replay is two
window functions over per-(sku, batch) nets, never a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.journal import committed


def batch_nets(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Net change per SKU and committed batch; exact repeated rows count once.

    Pre-aggregating per (sku, batch) before any per-SKU window keeps best-selling SKUs
    from skewing it: a SKU has at most one row per batch afterwards.
    """
    return (
        committed(movements.distinct(), batches)
        .groupBy("sku", "batch_id")
        .agg(F.sum("delta").cast("long").alias("net_delta"))
    )


def replay_movements(master: DataFrame, movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Count per SKU after every committed batch later than its master row."""
    nets = batch_nets(movements, batches)
    m = master.select("sku", F.col("stock").alias("x0"), F.col("batch_id").alias("m_batch"))
    later = nets.join(m, "sku").where(F.col("batch_id") > F.col("m_batch"))
    w = Window.partitionBy("sku").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.sum("net_delta").over(w)
    smin = F.min("s").over(w)
    return (
        later.withColumn("s", s)
        .withColumn("stock", F.col("s") - F.least(-F.col("x0"), smin))
        .select("sku", "batch_id", "net_delta", F.col("stock").cast("long").alias("stock"))
    )


def journal_vs_master(master: DataFrame, movements: DataFrame, batches: DataFrame) -> DataFrame:
    """SKUs whose master count disagrees with the count replayed from it.

    A master row written at batch m already includes every change up to m; committed
    journal rows after m mean master was not updated by those runs (a lost write, an
    override, or a restore). Reports the master count, the replayed count and the gap.
    """
    replayed = replay_movements(master, movements, batches)
    last = replayed.groupBy("sku").agg(
        F.max("batch_id").alias("last_batch_id"), F.max_by("stock", "batch_id").alias("replayed_stock")
    )
    return master.join(last, "sku").where(F.col("stock") != F.col("replayed_stock")).select(
        "sku", F.col("stock").alias("master_stock"), F.col("batch_id").alias("master_batch_id"), "last_batch_id",
        "replayed_stock", (F.col("replayed_stock") - F.col("stock")).alias("difference"),
    )


def oversold_units(master: DataFrame, movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Units sold beyond the agreed count, per SKU and batch: orders that cannot be filled.

    The zero floor of the merge hides them. ``available`` is the count before the batch.
    """
    replayed = replay_movements(master, movements, batches)
    before = F.lag("stock").over(Window.partitionBy("sku").orderBy("batch_id"))
    opening = master.select("sku", F.col("stock").alias("opening"))
    counts = replayed.withColumn("before", before).join(opening, "sku").select(
        "sku", "batch_id", F.greatest(F.coalesce("before", "opening"), F.lit(0)).alias("available"), "net_delta"
    )
    short = -(F.col("available") + F.col("net_delta"))
    return counts.where(short > 0).join(batches.select("batch_id", "started_at"), "batch_id").select(
        "sku", "batch_id", "started_at", "available", "net_delta", short.alias("oversold_units")
    )


def known_counts(master: DataFrame, audit: DataFrame, movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Every SKU's count after each batch that touched it, and the ground for it (``source``).

    ``master``: the master row. ``logged``: the one count that the batch wrote to channels; ``conflict``
    when it wrote several. Each of these starts the replay afresh, so it also holds across an operator's
    override. ``journal``: the count before, moved by the batch's changes, not below zero. ``unknown``:
    nothing tells the count before. ``before`` is the count that all changed channels had last.
    """
    moved = committed(movements.distinct(), batches).groupBy("sku", "batch_id").agg(
        F.sum("delta").alias("net"), F.min("baseline_stock").alias("least"), F.max("baseline_stock").alias("most")
    )
    logged = committed(audit, batches).groupBy("sku", "batch_id").agg(
        F.min("target_stock").alias("lowest"), F.max("target_stock").alias("highest")
    )
    rows = master.select("sku", "batch_id", F.col("stock").alias("agreed"))
    rows = rows.unionByName(logged, True).unionByName(moved, True).groupBy("sku", "batch_id").agg(
        *(F.max(c).alias(c) for c in ("agreed", "lowest", "highest", "net", "least", "most"))
    )
    given = F.when(F.col("agreed").isNotNull(), "master").when(F.col("lowest") == F.col("highest"), "logged").when(F.col("lowest").isNotNull(), "conflict")
    rows = rows.withColumn("given", given).withColumn(
        "opening", F.when(F.col("given") == "master", F.col("agreed")).when(F.col("given") == "logged", F.col("lowest"))
    )
    # at most one row per batch in a SKU's window
    by_sku = Window.partitionBy("sku").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("segment", F.count("given").over(by_sku))
    within = Window.partitionBy("sku", "segment").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start", F.first("opening").over(within))
    rows = rows.withColumn("s", F.sum(F.when(F.col("given").isNull(), F.col("net"))).over(within))
    replayed = F.when(F.col("start").isNotNull(), F.col("s") - F.least(-F.col("start"), F.min("s").over(within)))
    stock = F.when(F.col("given").isNotNull(), F.col("opening")).otherwise(replayed)
    source = F.coalesce("given", F.when(F.col("start").isNotNull(), "journal").otherwise("unknown"))
    before = F.when(F.col("least") == F.col("most"), F.col("least"))
    return rows.select("sku", "batch_id", stock.cast("long").alias("stock"), source.alias("source"), "net", before.alias("before"))


def stock_history(master: DataFrame, audit: DataFrame, movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Every SKU's agreed count after each past run, and from when to when it held.

    See :func:`known_counts` for ``source``. A batch that never committed has no time.
    """
    rows = known_counts(master, audit, movements, batches).drop("net", "before")
    rows = rows.join(batches.select("batch_id", F.col("started_at").alias("valid_from")), "batch_id", "left")
    until = F.lead("valid_from").over(Window.partitionBy("sku").orderBy("batch_id"))
    return rows.select("sku", "batch_id", "stock", "source", "valid_from", until.alias("valid_to"))


def counts_as_of(
    master: DataFrame, audit: DataFrame, movements: DataFrame, batches: DataFrame, as_of_batch: int
) -> DataFrame:
    """Each SKU's count as of ``as_of_batch``; null where nothing tells it.

    The count after the SKU's last batch up to then, by :func:`known_counts`. Where that is unknown,
    the counts that channels had before a change, as journalled, stand in for the agreed one: those of
    that last batch, moved by its changes, else those of the first batch afterwards.
    """
    rows = known_counts(master, audit, movements, batches)
    earlier, row = F.col("batch_id") <= as_of_batch, F.struct("stock", "source", "net", "before")
    rows = rows.groupBy("sku").agg(
        F.max_by(row, F.when(earlier, F.col("batch_id"))).alias("last"), F.min_by(row, F.when(~earlier, F.col("batch_id"))).alias("next")
    )
    moved = F.when(F.col("last.source") == "unknown", F.greatest(F.lit(0), F.col("last.before") + F.col("last.net")))
    return rows.select("sku", F.coalesce("last.stock", moved, "next.before").cast("long").alias("stock"))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

# Step-by-step recursion over each SKU's batches, as a check of the closed form.
REPLAY_CTE = """
RECURSIVE
m AS (SELECT DISTINCT * FROM stock_movements WHERE batch_id IN (SELECT batch_id FROM sync_batches)),
nets AS (
  SELECT m.sku, m.batch_id, CAST(sum(m.delta) AS BIGINT) AS net_delta
  FROM m JOIN stock_master s ON m.sku = s.sku AND m.batch_id > s.batch_id
  GROUP BY m.sku, m.batch_id),
steps AS (SELECT *, row_number() OVER (PARTITION BY sku ORDER BY batch_id) AS i FROM nets),
walk AS (
  SELECT s.sku, s.batch_id, s.net_delta, s.i, CAST(greatest(0, ms.stock + s.net_delta) AS BIGINT) AS stock
  FROM steps s JOIN stock_master ms ON s.sku = ms.sku WHERE s.i = 1
  UNION ALL
  SELECT s.sku, s.batch_id, s.net_delta, s.i, CAST(greatest(0, w.stock + s.net_delta) AS BIGINT)
  FROM walk w JOIN steps s ON s.sku = w.sku AND s.i = w.i + 1)
"""

REPLAY_MOVEMENTS_SQL = "WITH " + REPLAY_CTE + "SELECT sku, batch_id, net_delta, stock FROM walk"

JOURNAL_VS_MASTER_SQL = "WITH " + REPLAY_CTE + """
SELECT m.sku, m.stock AS master_stock, m.batch_id AS master_batch_id, w.batch_id AS last_batch_id,
       w.stock AS replayed_stock, w.stock - m.stock AS difference
FROM stock_master m JOIN walk w ON w.sku = m.sku
WHERE w.i = (SELECT max(i) FROM walk x WHERE x.sku = m.sku) AND w.stock <> m.stock
"""

OVERSOLD_UNITS_SQL = "WITH " + REPLAY_CTE + """
SELECT w.sku, w.batch_id, b.started_at, greatest(coalesce(p.stock, m.stock), 0) AS available, w.net_delta,
       -(greatest(coalesce(p.stock, m.stock), 0) + w.net_delta) AS oversold_units
FROM walk w JOIN stock_master m ON m.sku = w.sku JOIN sync_batches b ON b.batch_id = w.batch_id
LEFT JOIN walk p ON p.sku = w.sku AND p.i = w.i - 1
WHERE greatest(coalesce(p.stock, m.stock), 0) + w.net_delta < 0
"""

# Each SKU's batches one after another, each count from the one before.
STOCK_HISTORY_SQL = """
WITH RECURSIVE
seen AS (
  SELECT sku, batch_id, stock AS agreed, CAST(NULL AS BIGINT) AS target, CAST(NULL AS BIGINT) AS net FROM stock_master
  UNION ALL SELECT sku, batch_id, NULL, target_stock, NULL FROM push_audit WHERE batch_id IN (SELECT batch_id FROM sync_batches)
  UNION ALL SELECT sku, batch_id, NULL, NULL, CAST(sum(delta) AS BIGINT) FROM (SELECT DISTINCT * FROM stock_movements)
  WHERE batch_id IN (SELECT batch_id FROM sync_batches) GROUP BY sku, batch_id),
steps AS (
  SELECT sku, batch_id, max(agreed) AS agreed, min(target) AS lowest, max(target) AS highest, max(net) AS net,
         row_number() OVER (PARTITION BY sku ORDER BY batch_id) AS i
  FROM seen GROUP BY sku, batch_id),
given AS (
  SELECT *, CASE WHEN agreed IS NOT NULL THEN 'master' WHEN lowest = highest THEN 'logged'
                 WHEN lowest IS NOT NULL THEN 'conflict' END AS g FROM steps),
walk AS (
  SELECT sku, batch_id, i, CAST(CASE g WHEN 'master' THEN agreed WHEN 'logged' THEN lowest END AS BIGINT) AS stock,
         coalesce(g, 'unknown') AS source FROM given WHERE i = 1
  UNION ALL
  SELECT n.sku, n.batch_id, n.i,
         CAST(CASE WHEN g = 'master' THEN agreed WHEN g = 'logged' THEN lowest
                   WHEN g IS NULL AND w.stock IS NOT NULL THEN greatest(0, w.stock + n.net) END AS BIGINT),
         coalesce(g, CASE WHEN w.stock IS NULL THEN 'unknown' ELSE 'journal' END)
  FROM walk w JOIN given n ON n.sku = w.sku AND n.i = w.i + 1)
SELECT w.sku, w.batch_id, w.stock, w.source, b.started_at AS valid_from,
       lead(b.started_at) OVER (PARTITION BY w.sku ORDER BY w.batch_id) AS valid_to
FROM walk w LEFT JOIN sync_batches b ON b.batch_id = w.batch_id
"""
