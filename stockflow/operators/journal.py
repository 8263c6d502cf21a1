"""Analytics over the movement journal and the write audit.

Journal and audit rows may repeat exactly (a run retried its append); most reports count
such repeats once. Rows of batches that never committed are left out where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import utc_day
from stockflow.operators.stats import nearest_rank_quantiles


def committed(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows whose batch committed (has a batch record)."""
    return rows.join(batches.select("batch_id"), "batch_id", "left_semi")


def sold(delta):
    return F.when(delta < 0, -delta).otherwise(F.lit(0))


def restocked(delta):
    return F.when(delta > 0, delta).otherwise(F.lit(0))


def daily_channel_sales(movements: DataFrame, batches: DataFrame) -> DataFrame:
    """Units sold and restocked per channel and UTC day of the batch start."""
    rows = movements.distinct().join(
        batches.select("batch_id", utc_day(F.col("started_at")).alias("day")), "batch_id"
    )
    d = F.col("delta")
    return rows.groupBy("day", "channel").agg(
        F.sum(sold(d)).cast("long").alias("units_sold"),
        F.sum(restocked(d)).cast("long").alias("units_restocked"),
        F.count("*").alias("movements"),
        F.count_distinct("sku").alias("skus"),
    )


def top_moving_skus(movements: DataFrame, batches: DataFrame, n: int = 20) -> DataFrame:
    """The n SKUs with most units sold over committed runs; ties by SKU (binary order)."""
    per_sku = (
        committed(movements.distinct(), batches)
        .where(F.col("delta") < 0)
        .groupBy("sku")
        .agg(F.sum(-F.col("delta")).cast("long").alias("units_sold"))
        .where(F.col("units_sold") > 0)
    )
    # orderBy + limit plans as a per-partition top-n merged once; only n rows move
    top = per_sku.orderBy(F.col("units_sold").desc(), F.col("sku").asc()).limit(n)
    w = Window.orderBy(F.col("units_sold").desc(), F.col("sku").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "sku", "units_sold")


def push_error_rates(audit: DataFrame) -> DataFrame:
    """Share of writes per channel and error code ('0' is success)."""
    g = audit.distinct().groupBy("channel", "error_code").agg(
        F.count("*").alias("pushes"), F.count_distinct("sku").alias("skus")
    )
    total = F.sum("pushes").over(Window.partitionBy("channel"))
    return g.select("channel", "error_code", "pushes", "skus", (F.col("pushes") / total).alias("share"))


def _has_text(text):
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "") != ""


def unconfirmed_pushes(audit: DataFrame) -> DataFrame:
    """Writes logged as successes whose read-back failed, per channel and batch."""
    rows = audit.where((F.col("error_code") == "0") & _has_text(F.col("error_text"))).distinct()
    return rows.groupBy("channel", "batch_id").agg(
        F.count("*").alias("rows"), F.count_distinct("sku").alias("skus")
    )


def push_delay_stats(audit: DataFrame, batches: DataFrame) -> DataFrame:
    """Seconds from run start to each logged write, per channel (exact nearest-rank p50/p95)."""
    rows = audit.distinct().join(batches.select("batch_id", "started_at"), "batch_id")
    delay = (F.unix_micros("logged_at") - F.unix_micros("started_at")) / F.lit(1e6)
    rows = rows.select("channel", delay.alias("delay"))
    q = nearest_rank_quantiles(rows, "channel", "delay", {"p50_delay": 0.5, "p95_delay": 0.95})
    mm = rows.groupBy("channel").agg(F.min("delay").alias("min_delay"), F.max("delay").alias("max_delay"))
    return q.join(mm, "channel").select(
        "channel", F.col("rows").alias("pushes"), "min_delay", "p50_delay", "p95_delay", "max_delay"
    )


def uncommitted_batches(
    movements: DataFrame, audit: DataFrame, receipts: DataFrame, batches: DataFrame
) -> DataFrame:
    """Batch ids that left rows but never committed, with row counts per table."""
    tagged = (
        movements.select("batch_id", F.lit(1).alias("m"), F.lit(0).alias("a"), F.lit(0).alias("r"))
        .unionByName(audit.select("batch_id", F.lit(0).alias("m"), F.lit(1).alias("a"), F.lit(0).alias("r")))
        .unionByName(receipts.select("batch_id", F.lit(0).alias("m"), F.lit(0).alias("a"), F.lit(1).alias("r")))
    )
    g = tagged.where(F.col("batch_id") != -1).groupBy("batch_id").agg(
        F.sum("m").cast("long").alias("movements"),
        F.sum("a").cast("long").alias("audits"),
        F.sum("r").cast("long").alias("receipts"),
    )
    return g.join(batches.select("batch_id"), "batch_id", "left_anti")


def detect_count_resets(movements: DataFrame, threshold: int = 100) -> DataFrame:
    """Journal rows whose jump is far beyond normal sales: likely a manual reset."""
    b, o, d = F.col("baseline_stock"), F.col("observed_stock"), F.col("delta")
    jump = (F.abs(d) > threshold) & ((o >= 2 * b) | (2 * o <= b))
    return movements.distinct().where(jump).select(
        "batch_id", "channel", "sku", "baseline_stock", "observed_stock", "delta"
    )


def heavy_hitter_skus(movements: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """SKUs holding at least ``min_share`` of journal rows, with their share.

    Counting is map-side combined, so the hot keys this report looks for do not
    themselves skew it: each task ships one partial count per SKU.
    """
    total = movements.count()
    if total == 0:
        return movements.select("sku", F.lit(0.0).alias("est_share")).limit(0)
    counts = movements.groupBy("sku").agg(F.count("*").alias("n"))
    return counts.select("sku", (F.col("n") / F.lit(float(total))).alias("est_share")).where(
        F.col("est_share") >= min_share
    )


def approx_delta_quantiles(movements: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 of delta per channel (rank error about 0.01%)."""
    return movements.groupBy("channel").agg(
        F.count("*").alias("rows"),
        F.percentile_approx("delta", [0.5, 0.9, 0.99], 10000).alias("q"),
    ).select(
        "channel", "rows",
        F.col("q")[0].cast("long").alias("q50"),
        F.col("q")[1].cast("long").alias("q90"),
        F.col("q")[2].cast("long").alias("q99"),
    )


def approx_distinct_skus(listings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Distinct valid SKUs per channel and overall, from mergeable HLL sketches.

    One pass: per-channel sketches are unioned for the overall figure instead of
    scanning again. Relative standard error is about 1.04 / sqrt(2**lg_k).
    """
    valid = listings.where(F.col("sku").isNotNull() & (F.col("sku") != ""))
    per = valid.groupBy("channel").agg(F.hll_sketch_agg("sku", lg_k).alias("s"))
    overall = per.agg(F.hll_union_agg("s").alias("s")).select(F.lit("ALL").alias("channel"), "s")
    return per.unionByName(overall).select(
        "channel", F.hll_sketch_estimate("s").cast("double").alias("est_skus")
    )


def run_summary(movements: DataFrame, audit: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per committed run: what it journalled and what it wrote.

    Journal and audit rows (exact repeats once) are aggregated per batch, map-side
    first, before they meet the run table, so best-selling SKUs never reach a join.
    Runs that moved or wrote nothing show zeros.
    """
    d = F.col("delta")
    moved = movements.distinct().groupBy("batch_id").agg(
        F.count("*").alias("movements"),
        F.count_distinct("sku").alias("skus_moved"),
        F.sum(sold(d)).alias("units_sold"),
        F.sum(restocked(d)).alias("units_restocked"),
    )
    code = F.col("error_code")
    wrote = audit.distinct().groupBy("batch_id").agg(
        F.count("*").alias("writes"),
        F.count_if(code != "0").alias("failed_writes"),
        F.count_if((code == "0") & _has_text(F.col("error_text"))).alias("unconfirmed_writes"),
    )
    counts = ["movements", "skus_moved", "units_sold", "units_restocked", "writes", "failed_writes",
              "unconfirmed_writes"]
    j = (
        batches.select("batch_id", "started_at", "engine_version")
        .join(moved, "batch_id", "left")
        .join(wrote, "batch_id", "left")
    )
    return j.select(
        "batch_id", "started_at", "engine_version",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------

DAILY_CHANNEL_SALES_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements)
SELECT CAST(timezone('UTC', b.started_at) AS DATE) AS day, m.channel,
       CAST(coalesce(sum(-m.delta) FILTER (WHERE m.delta < 0), 0) AS BIGINT) AS units_sold,
       CAST(coalesce(sum(m.delta) FILTER (WHERE m.delta > 0), 0) AS BIGINT) AS units_restocked,
       count(*) AS movements, count(DISTINCT m.sku) AS skus
FROM m JOIN sync_batches b ON m.batch_id = b.batch_id
GROUP BY 1, 2
"""

TOP_MOVING_SKUS_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE batch_id IN (SELECT batch_id FROM sync_batches)),
s AS (SELECT sku, CAST(sum(-delta) AS BIGINT) AS units_sold FROM m WHERE delta < 0 GROUP BY sku)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC, sku COLLATE "binary" ASC) AS INTEGER) AS rank,
       sku, units_sold
FROM s WHERE units_sold > 0
ORDER BY units_sold DESC, sku ASC LIMIT 20
"""

PUSH_ERROR_RATES_SQL = """
WITH a AS (SELECT DISTINCT * FROM push_audit),
g AS (SELECT channel, error_code, count(*) AS pushes, count(DISTINCT sku) AS skus FROM a GROUP BY 1, 2)
SELECT channel, error_code, pushes, skus,
       pushes / sum(pushes) OVER (PARTITION BY channel) AS share
FROM g
"""

UNCONFIRMED_PUSHES_SQL = """
WITH a AS (SELECT DISTINCT * FROM push_audit
           WHERE error_code = '0' AND regexp_replace(coalesce(error_text, ''), '\\s', '', 'g') <> '')
SELECT channel, batch_id, count(*) AS rows, count(DISTINCT sku) AS skus FROM a GROUP BY 1, 2
"""

PUSH_DELAY_STATS_SQL = """
WITH a AS (SELECT DISTINCT a.* FROM push_audit a WHERE batch_id IN (SELECT batch_id FROM sync_batches)),
d AS (SELECT a.channel,
             (epoch_us(a.logged_at) - epoch_us(b.started_at)) / 1e6 AS delay
      FROM a JOIN sync_batches b ON a.batch_id = b.batch_id),
r AS (SELECT channel, delay, row_number() OVER (PARTITION BY channel ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY channel) AS n FROM d)
SELECT channel, any_value(n) AS pushes, min(delay) AS min_delay,
       min(delay) FILTER (WHERE rn >= greatest(1, ceil(0.5 * n))) AS p50_delay,
       min(delay) FILTER (WHERE rn >= greatest(1, ceil(0.95 * n))) AS p95_delay,
       max(delay) AS max_delay
FROM r GROUP BY channel
"""

RUN_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM stock_movements),
a AS (SELECT DISTINCT * FROM push_audit),
mv AS (
  SELECT batch_id, count(*) AS movements, count(DISTINCT sku) AS skus_moved,
         CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS units_sold,
         CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS units_restocked
  FROM m GROUP BY batch_id),
wr AS (
  SELECT batch_id, count(*) AS writes, count(*) FILTER (WHERE error_code <> '0') AS failed_writes,
         count(*) FILTER (WHERE error_code = '0'
                          AND regexp_replace(coalesce(error_text, ''), '\\s', '', 'g') <> '') AS unconfirmed_writes
  FROM a GROUP BY batch_id)
SELECT b.batch_id, b.started_at, b.engine_version,
       CAST(coalesce(mv.movements, 0) AS BIGINT) AS movements,
       CAST(coalesce(mv.skus_moved, 0) AS BIGINT) AS skus_moved,
       CAST(coalesce(mv.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(mv.units_restocked, 0) AS BIGINT) AS units_restocked,
       CAST(coalesce(wr.writes, 0) AS BIGINT) AS writes,
       CAST(coalesce(wr.failed_writes, 0) AS BIGINT) AS failed_writes,
       CAST(coalesce(wr.unconfirmed_writes, 0) AS BIGINT) AS unconfirmed_writes
FROM sync_batches b LEFT JOIN mv ON b.batch_id = mv.batch_id LEFT JOIN wr ON b.batch_id = wr.batch_id
"""

UNCOMMITTED_BATCHES_SQL = """
WITH ids AS (
  SELECT batch_id, 1 AS m, 0 AS a, 0 AS r FROM stock_movements
  UNION ALL SELECT batch_id, 0, 1, 0 FROM push_audit
  UNION ALL SELECT batch_id, 0, 0, 1 FROM push_receipts)
SELECT batch_id, CAST(sum(m) AS BIGINT) AS movements, CAST(sum(a) AS BIGINT) AS audits,
       CAST(sum(r) AS BIGINT) AS receipts
FROM ids WHERE batch_id <> -1 AND batch_id NOT IN (SELECT batch_id FROM sync_batches)
GROUP BY batch_id
"""

DETECT_COUNT_RESETS_SQL = """
SELECT DISTINCT batch_id, channel, sku, baseline_stock, observed_stock, delta
FROM stock_movements
WHERE abs(delta) > 100 AND (observed_stock >= 2 * baseline_stock OR observed_stock * 2 <= baseline_stock)
"""
