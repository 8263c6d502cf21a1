"""Discrepancy reports over the stored per-channel counts (the baseline).

The reports compare an anchor channel with two others. They read the state as left by
the last run, so pruned and delisted SKUs still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import fixed_width, utc_day


def count_combinations(
    baseline: DataFrame, anchor: str = "OPENCART", first: str = "LAZADA", second: str = "SHOPEE"
) -> DataFrame:
    """One row per combination of a SKU's anchor, first and second counts.

    SKUs need an anchor row. A pair stored with conflicting counts yields one row per
    count. Built with one grouping by SKU (counts per pair are few) rather than joins.
    """
    names = [anchor, first, second]
    g = (
        baseline.where(F.col("channel").isin(names))
        .groupBy("sku")
        .agg(*[
            F.collect_set(F.when(F.col("channel") == c, F.col("stock"))).alias(f"c{i}")
            for i, c in enumerate(names)
        ])
        .where(F.size("c0") > 0)
    )
    return (
        g.select("sku", F.explode("c0").alias("a"), "c1", "c2")
        .select("sku", "a", F.explode_outer("c1").alias("b"), "c2")
        .select("sku", "a", "b", F.explode_outer("c2").alias("c"))
    )


def _named(rows: DataFrame) -> DataFrame:
    return rows.select(
        "sku", F.col("a").alias("opencart"), F.col("b").alias("lazada"), F.col("c").alias("shopee")
    )


def discrepancies(baseline: DataFrame, anchor="OPENCART", first="LAZADA", second="SHOPEE") -> DataFrame:
    """Rows where a compared count is missing or differs from the anchor."""
    r = count_combinations(baseline, anchor, first, second)
    keep = F.col("b").isNull() | F.col("c").isNull() | (F.col("b") != F.col("a")) | (F.col("c") != F.col("a"))
    return _named(r.where(keep))


def listed_discrepancies(baseline: DataFrame, anchor="OPENCART", first="LAZADA", second="SHOPEE") -> DataFrame:
    """Rows where two present counts differ; missing counts are ignored."""
    r = count_combinations(baseline, anchor, first, second)
    # greatest/least skip nulls, so they compare only the present counts
    return _named(r.where(F.greatest("a", "b", "c") != F.least("a", "b", "c")))


def missing_in_channel(baseline: DataFrame, anchor="OPENCART", first="LAZADA", second="SHOPEE") -> DataFrame:
    """Rows held on the anchor and the first channel, with no count on the second."""
    r = count_combinations(baseline, anchor, first, second)
    return _named(r.where(F.col("b").isNotNull() & F.col("c").isNull()))


def channel_drift(baseline: DataFrame, master: DataFrame, batches: DataFrame) -> DataFrame:
    """How far each channel's last known counts sit from the agreed counts.

    Per channel and UTC day of the run that last wrote the pair's count (null for a
    bootstrap copy or a run that never committed): pairs with one stored count whose SKU
    has a master count, how many differ from master, and by how many units (absolute and
    net, channel minus master). Pairs stored with conflicting counts are left out; SKU text
    is exact. Each pair is reduced to one row before it meets master, and a SKU has at
    most one row per channel, so the join has no hot key.
    """
    pairs = (
        baseline.groupBy("channel", "sku")
        .agg(F.min("stock").alias("stock"), F.max("stock").alias("s_max"), F.max("batch_id").alias("batch_id"))
        .where(F.col("stock") == F.col("s_max"))
    )
    days = batches.select("batch_id", utc_day(F.col("started_at")).alias("day"))
    j = pairs.join(master.select("sku", F.col("stock").alias("m_stock")), "sku").join(days, "batch_id", "left")
    diff = F.col("stock") - F.col("m_stock")
    return j.groupBy("channel", "day").agg(
        F.count("*").alias("pairs"),
        F.count_if(diff != 0).alias("drifted_pairs"),
        F.sum(F.abs(diff)).cast("long").alias("drift_units"),
        F.sum(diff).cast("long").alias("net_drift"),
    )


def format_report(rows: DataFrame, labels=("NO OC", "NO LZ", "NO SH")) -> DataFrame:
    """Fixed-width text: SKU in 30 characters, each count in 5."""
    return rows.select(
        fixed_width(F.col("sku"), 30).alias("sku_text"),
        fixed_width(F.col("opencart"), 5, labels[0]).alias("oc_text"),
        fixed_width(F.col("lazada"), 5, labels[1]).alias("lz_text"),
        fixed_width(F.col("shopee"), 5, labels[2]).alias("sh_text"),
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------

CHANNEL_DRIFT_SQL = """
WITH p AS (
  SELECT channel, sku, min(stock) AS stock, max(batch_id) AS batch_id
  FROM stock_baseline GROUP BY channel, sku HAVING min(stock) = max(stock)),
j AS (
  SELECT p.channel, CAST(timezone('UTC', s.started_at) AS DATE) AS day, p.stock - m.stock AS diff
  FROM p JOIN stock_master m ON p.sku = m.sku LEFT JOIN sync_batches s ON p.batch_id = s.batch_id)
SELECT channel, day, count(*) AS pairs, count(*) FILTER (WHERE diff <> 0) AS drifted_pairs,
       CAST(sum(abs(diff)) AS BIGINT) AS drift_units, CAST(sum(diff) AS BIGINT) AS net_drift
FROM j GROUP BY channel, day
"""

COMBINATIONS_CTE = """
b AS (SELECT DISTINCT channel, sku, stock FROM stock_baseline),
combos AS (
  SELECT o.sku, o.stock AS opencart, l.stock AS lazada, s.stock AS shopee
  FROM (SELECT sku, stock FROM b WHERE channel = 'OPENCART') o
  LEFT JOIN (SELECT sku, stock FROM b WHERE channel = 'LAZADA') l ON o.sku = l.sku
  LEFT JOIN (SELECT sku, stock FROM b WHERE channel = 'SHOPEE') s ON o.sku = s.sku)
"""

DISCREPANCIES_SQL = "WITH " + COMBINATIONS_CTE + """
SELECT * FROM combos
WHERE lazada IS NULL OR shopee IS NULL OR lazada <> opencart OR shopee <> opencart
"""

LISTED_DISCREPANCIES_SQL = "WITH " + COMBINATIONS_CTE + """
SELECT * FROM combos
WHERE (lazada IS NOT NULL AND lazada <> opencart) OR (shopee IS NOT NULL AND shopee <> opencart)
   OR (lazada IS NOT NULL AND shopee IS NOT NULL AND lazada <> shopee)
"""

MISSING_IN_CHANNEL_SQL = "WITH " + COMBINATIONS_CTE + """
SELECT * FROM combos WHERE lazada IS NOT NULL AND shopee IS NULL
"""

FORMAT_REPORT_SQL = "WITH " + COMBINATIONS_CTE + """
SELECT rpad(sku, 30, ' ') AS sku_text,
       rpad(coalesce(CAST(opencart AS VARCHAR), 'NO OC'), 5, ' ') AS oc_text,
       rpad(coalesce(CAST(lazada AS VARCHAR), 'NO LZ'), 5, ' ') AS lz_text,
       rpad(coalesce(CAST(shopee AS VARCHAR), 'NO SH'), 5, ' ') AS sh_text
FROM combos
WHERE lazada IS NULL OR shopee IS NULL OR lazada <> opencart OR shopee <> opencart
"""
