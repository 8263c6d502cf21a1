"""Snapshot differencing and the additive merge.

For every channel and SKU the change since the last known count is observed minus
baseline; a SKU's target is its base count plus the sum of changes over channels,
floored at zero once, after summing. The base is the master count, else the default
channel's observed count. No SKU affects another, so everything partitions by SKU:
pairs are keyed (channel, sku), per-SKU totals by sku, and the joins between them are
equi-joins on those keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.catalog import RESOLVED_CTE, valid_listings, resolve_duplicates
from stockflow.tables import ChannelSet


def baseline_pairs(baseline: DataFrame) -> DataFrame:
    """One row per (channel, sku) of the baseline: its count, or none when rows conflict.

    Exact repeats are harmless to min/max/any, so no dedupe shuffle is needed; the
    aggregate combines map-side.
    """
    return baseline.groupBy("channel", "sku").agg(
        F.min("stock").alias("b_min"),
        F.max("stock").alias("b_max"),
        F.bool_or("unreliable").alias("b_flagged"),
    )


def stock_deltas(resolved: DataFrame, baseline: DataFrame) -> DataFrame:
    """Observed minus baseline per resolved pair, with the reason a change is zeroed.

    status, first match wins: ambiguous (rejected duplicate), no_baseline, conflict
    (baseline rows disagree), unreliable (a read-back mismatch was seen), else ok.
    A baseline pair with no listing has no row: delisting is not a sale.
    """
    b = baseline_pairs(baseline)
    j = resolved.join(b, ["channel", "sku"], "left")
    has_base = F.col("b_min").isNotNull()
    conflict = has_base & (F.col("b_min") != F.col("b_max"))
    status = (
        F.when(F.col("ambiguous"), "ambiguous")
        .when(~has_base, "no_baseline")
        .when(conflict, "conflict")
        .when(F.col("b_flagged"), "unreliable")
        .otherwise("ok")
    )
    base_stock = F.when(has_base & ~conflict, F.col("b_min"))
    diff = F.col("stock") - base_stock
    return j.select(
        "channel", "sku",
        status.alias("status"),
        F.col("stock").alias("observed_stock"),
        base_stock.alias("baseline_stock"),
        F.when(status == "ok", diff).otherwise(F.lit(0)).cast("long").alias("delta"),
        F.when(status == "unreliable", diff).cast("long").alias("suppressed_delta"),
        # carried for the merge and the pushes
        "ambiguous", "reserved", "product_ref", "variant_ref",
        F.coalesce(F.col("b_flagged"), F.lit(False)).alias("was_flagged"),
    )


DELTA_COLUMNS = ["channel", "sku", "status", "observed_stock", "baseline_stock", "delta", "suppressed_delta"]


def _total_columns(default_channel: str, prune_channel: str | None) -> dict[str, Column]:
    """Per-SKU totals by name: net change, pairs moved, pairs, the default channel's count.

    Bare aggregates (``delta`` is a long, so its sum is one), usable with ``agg`` or
    ``over``. The default channel's count is a conditional aggregate rather than a
    second join, so the seed costs nothing extra.
    """
    on_default = (F.col("channel") == default_channel) & ~F.col("ambiguous")
    cols = {
        "net_delta": F.sum("delta"),
        "n_moved": F.count_if(F.col("delta") != 0),
        "n_channels": F.count("*"),
        "default_stock": F.max(F.when(on_default, F.col("observed_stock"))),
        "on_default": F.max(on_default),
    }
    if prune_channel is not None:
        cols["on_prune"] = F.max(F.col("channel") == prune_channel)
    return cols


def sku_totals(deltas: DataFrame, default_channel: str, prune_channel: str | None) -> DataFrame:
    """One row per SKU with its totals (see :func:`_total_columns`).

    After duplicate resolution a SKU has at most one row per channel, so this grouping
    has no skew, and it combines map-side.
    """
    cols = _total_columns(default_channel, prune_channel)
    return deltas.groupBy("sku").agg(*[c.alias(n) for n, c in cols.items()])


def pairs_with_totals(deltas: DataFrame, default_channel: str, prune_channel: str | None) -> DataFrame:
    """Every pair with its SKU's totals attached, as window aggregates over the SKU.

    A run needs the per-pair rows together with their SKU's target. Aggregating and
    joining back would compute the pairs twice and shuffle them by SKU anyway; one
    window over ``sku`` (at most one row per channel in each) does both in one shuffle.
    """
    w = Window.partitionBy("sku")
    cols = _total_columns(default_channel, prune_channel)
    return deltas.select("*", *[c.over(w).alias(n) for n, c in cols.items()])


def seed(totals: DataFrame, master: DataFrame, default_enabled: bool, pruned: bool) -> DataFrame:
    """Attach each SKU's base: master count, else the default channel's count, else none.

    With ``pruned`` the master count is ignored for SKUs the prune channel no longer
    lists, exactly as if the prune had been written before the merge.
    """
    m = master.select("sku", F.col("stock").alias("m_stock"))
    j = totals.join(m, "sku", "left")
    in_master = F.col("m_stock").isNotNull()
    if pruned:
        in_master = in_master & F.col("on_prune")
    default_ok = F.col("on_default") if default_enabled else F.lit(False)
    source = F.when(in_master, "master").when(default_ok, "default").otherwise("none")
    base = F.when(in_master, F.col("m_stock")).when(default_ok, F.col("default_stock"))
    return j.withColumn("seed_source", source).withColumn("base", base.cast("long"))


def target_stock(base: Column, net: Column) -> Column:
    """max(0, base + net) applied once after summing; null base stays null.

    (Spark's greatest skips nulls, so the null guard matters.)
    """
    return F.when(base.isNotNull(), F.greatest(base + net, F.lit(0))).cast("long")


def targets(seeded: DataFrame) -> DataFrame:
    """SKUs that have a base, with their target count."""
    return seeded.where(F.col("base").isNotNull()).select(
        "sku", "base", "net_delta", target_stock(F.col("base"), F.col("net_delta")).alias("target")
    )


def plan_pushes(deltas: DataFrame, target_frame: DataFrame) -> DataFrame:
    """Stock writes a run must send: usable listings whose count differs from the target.

    Pairs with no, conflicting or unreliable baselines are written too; ambiguous pairs
    and unlisted pairs never are.
    """
    return pushes_of(deltas.join(target_frame.select("sku", "target"), "sku"))


def pushes_of(pairs: DataFrame) -> DataFrame:
    """The stock writes among pairs that already carry their SKU's target."""
    return pairs.where(~F.col("ambiguous") & (F.col("observed_stock") != F.col("target"))).select(
        "channel", "sku", "observed_stock", "target", "reserved", "product_ref", "variant_ref"
    )


def journal_movements(deltas: DataFrame, batch_id: Column) -> DataFrame:
    """Journal rows a run appends: every non-zero change, seeded or not."""
    return deltas.where(F.col("delta") != 0).select(
        batch_id.cast("long").alias("batch_id"), "channel", "sku",
        "baseline_stock", "observed_stock", "delta",
    )


class Plan:
    """The lazily evaluated merge of one snapshot against the stored state.

    ``resolved`` and ``deltas`` are keyed (channel, sku); ``seeded`` and ``targets`` by
    sku. Nothing is computed until an action runs on one of them.
    """

    def __init__(
        self,
        listings: DataFrame,
        master: DataFrame,
        baseline: DataFrame,
        channels: ChannelSet,
        default_channel: str = "OPENCART",
        prune_channel: str | None = "OPENCART",
    ):
        self.channels = channels
        self.default_channel = default_channel
        self.prune_channel = prune_channel
        self.master = master
        self.resolved = resolve_duplicates(listings, channels, count_listings=False)
        self.deltas = stock_deltas(self.resolved, baseline)
        self.totals = sku_totals(self.deltas, default_channel, prune_channel)
        self.seeded = seed(
            self.totals, master, channels.is_enabled(default_channel), prune_channel is not None
        )
        self.targets = targets(self.seeded)
        self.pushes = plan_pushes(self.deltas, self.targets)

    @property
    def pairs(self) -> DataFrame:
        """Every pair of :attr:`deltas` with its SKU's base and target (null when the
        SKU has none), from one window over each SKU's pairs."""
        with_totals = pairs_with_totals(self.deltas, self.default_channel, self.prune_channel)
        seeded = seed(
            with_totals, self.master, self.channels.is_enabled(self.default_channel),
            self.prune_channel is not None,
        )
        return seeded.withColumn("target", target_stock(F.col("base"), F.col("net_delta")))

    def movements(self, batch_id: Column) -> DataFrame:
        return journal_movements(self.deltas, batch_id)


def net_delta(deltas: DataFrame) -> DataFrame:
    """Net change per SKU of the universe, and how many of its pairs moved."""
    return deltas.groupBy("sku").agg(
        F.sum("delta").cast("long").alias("net_delta"),
        F.count_if(F.col("delta") != 0).alias("n_moved"),
    )


def unseeded_skus(seeded: DataFrame) -> DataFrame:
    """Listed SKUs with no base: no target, push or baseline refresh, yet journalled.

    n_channels counts enabled channels listing the SKU (ambiguous pairs included);
    journal_delta is the sum of its changes, journalled again by every run.
    """
    return seeded.where(F.col("seed_source") == "none").select(
        "sku", "n_channels", F.col("net_delta").alias("journal_delta")
    )


def suppressed_deltas(deltas: DataFrame) -> DataFrame:
    """Changes that a flagged (unreliable) baseline hides until a push clears the flag."""
    return deltas.where(
        (F.col("status") == "unreliable") & (F.col("suppressed_delta") != 0)
    ).select("channel", "sku", "baseline_stock", "observed_stock", "suppressed_delta")


def returning_skus(deltas: DataFrame, master: DataFrame, default_channel: str) -> DataFrame:
    """SKUs absent from master whose default-channel change would be counted twice.

    They are seeded from the current default count, which already holds the change,
    and then receive that channel's delta as well.
    """
    rows = deltas.where(
        (F.col("channel") == default_channel)
        & ~F.col("ambiguous")
        & (F.col("status") == "ok")
        & (F.col("delta") != 0)
    )
    return rows.join(master.select("sku"), "sku", "left_anti").select(
        "sku", "observed_stock", "baseline_stock", "delta"
    )


def orphan_baselines(baseline: DataFrame, listings: DataFrame, channels: ChannelSet) -> DataFrame:
    """Stored counts for pairs the (enabled) channel no longer lists."""
    listed = valid_listings(listings, channels).select("channel", "sku").distinct()
    return (
        baseline.where(channels.enabled_filter())
        .select("channel", "sku", "stock", "batch_id", "unreliable")
        .distinct()
        .join(listed, ["channel", "sku"], "left_anti")
    )


def channel_coverage(listings: DataFrame, deltas: DataFrame, channels: ChannelSet) -> DataFrame:
    """Per enabled channel: listings, SKUs, and how many pairs fall in each status."""
    n_listings = (
        valid_listings(listings, channels)
        .groupBy("channel")
        .agg(F.count_distinct("seq").alias("listings"))
    )
    statuses = ["ambiguous", "no_baseline", "conflict", "unreliable", "ok"]
    per_status = deltas.groupBy("channel").agg(
        F.count("*").alias("skus"),
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses],
        F.count_if(F.col("delta") != 0).alias("moved"),
    )
    spark = listings.sparkSession
    all_enabled = spark.createDataFrame([(c,) for c in channels.enabled], "channel string")
    out = all_enabled.join(n_listings, "channel", "left").join(per_status, "channel", "left")
    cols = ["listings", "skus", *statuses, "moved"]
    return out.select(
        "channel", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------

DELTAS_CTE = RESOLVED_CTE + """,
base AS (
  SELECT channel, sku, count(DISTINCT stock) AS n_counts, min(stock) AS b_stock,
         bool_or(unreliable) AS flagged
  FROM stock_baseline GROUP BY channel, sku),
deltas AS (
  SELECT r.channel, r.sku,
         CASE WHEN r.ambiguous THEN 'ambiguous' WHEN b.sku IS NULL THEN 'no_baseline'
              WHEN b.n_counts > 1 THEN 'conflict' WHEN b.flagged THEN 'unreliable' ELSE 'ok' END AS status,
         r.stock AS observed_stock,
         CASE WHEN b.n_counts = 1 THEN b.b_stock END AS baseline_stock,
         r.ambiguous, r.reserved, r.product_ref, r.variant_ref
  FROM resolved r LEFT JOIN base b ON r.channel = b.channel AND r.sku = b.sku),
delta AS (
  SELECT *, CAST(CASE WHEN status = 'ok' THEN observed_stock - baseline_stock ELSE 0 END AS BIGINT) AS delta,
         CAST(CASE WHEN status = 'unreliable' THEN observed_stock - baseline_stock END AS BIGINT) AS suppressed_delta
  FROM deltas)
"""

STOCK_DELTAS_SQL = "WITH " + DELTAS_CTE + """
SELECT channel, sku, status, observed_stock, baseline_stock, delta, suppressed_delta FROM delta
"""

NET_DELTA_SQL = "WITH " + DELTAS_CTE + """
SELECT sku, CAST(sum(delta) AS BIGINT) AS net_delta, count(*) FILTER (WHERE delta <> 0) AS n_moved
FROM delta GROUP BY sku
"""

# Seed without prune: master count, else the default channel's unambiguous count.
SEED_CTE = DELTAS_CTE + """,
universe AS (SELECT sku, count(*) AS n_channels, CAST(sum(delta) AS BIGINT) AS net FROM delta GROUP BY sku),
oc AS (SELECT sku, stock FROM resolved WHERE channel = 'OPENCART' AND NOT ambiguous),
seeded AS (
  SELECT u.sku, u.n_channels, u.net,
         CASE WHEN m.sku IS NOT NULL THEN 'master' WHEN oc.sku IS NOT NULL THEN 'default' ELSE 'none' END AS seed_source,
         CASE WHEN m.sku IS NOT NULL THEN m.stock ELSE oc.stock END AS base
  FROM universe u LEFT JOIN stock_master m ON u.sku = m.sku LEFT JOIN oc ON u.sku = oc.sku)
"""

SEED_MASTER_SQL = "WITH " + SEED_CTE + "SELECT sku, seed_source, base FROM seeded"

UNSEEDED_SKUS_SQL = "WITH " + SEED_CTE + """
SELECT sku, n_channels, net AS journal_delta FROM seeded WHERE seed_source = 'none'
"""

# Targets with the prune: master rows whose SKU OPENCART no longer lists are ignored.
TARGETS_CTE = DELTAS_CTE + """,
universe AS (SELECT sku, CAST(sum(delta) AS BIGINT) AS net FROM delta GROUP BY sku),
oc AS (SELECT sku, stock FROM resolved WHERE channel = 'OPENCART' AND NOT ambiguous),
pruned AS (
  SELECT * FROM stock_master
  WHERE sku IN (SELECT sku FROM channel_listings WHERE channel = 'OPENCART' AND sku IS NOT NULL AND sku <> '')),
targets AS (
  SELECT u.sku, coalesce(p.stock, oc.stock) AS base, u.net AS net_delta,
         CAST(greatest(coalesce(p.stock, oc.stock) + u.net, 0) AS BIGINT) AS target
  FROM universe u LEFT JOIN pruned p ON u.sku = p.sku LEFT JOIN oc ON u.sku = oc.sku
  WHERE coalesce(p.stock, oc.stock) IS NOT NULL),
pushes AS (
  SELECT d.channel, d.sku, d.observed_stock, t.target, d.reserved, d.product_ref, d.variant_ref
  FROM delta d JOIN targets t ON d.sku = t.sku
  WHERE NOT d.ambiguous AND d.observed_stock <> t.target)
"""

PLAN_PUSHES_SQL = "WITH " + TARGETS_CTE + "SELECT * FROM pushes"

JOURNAL_MOVEMENTS_SQL = "WITH " + DELTAS_CTE + """
SELECT (SELECT coalesce(max(batch_id), 0) + 1 FROM sync_batches) AS batch_id,
       channel, sku, baseline_stock, observed_stock, delta
FROM delta WHERE delta <> 0
"""

SUPPRESSED_DELTAS_SQL = "WITH " + DELTAS_CTE + """
SELECT channel, sku, baseline_stock, observed_stock, suppressed_delta
FROM delta WHERE status = 'unreliable' AND suppressed_delta <> 0
"""

RETURNING_SKUS_SQL = "WITH " + DELTAS_CTE + """
SELECT sku, observed_stock, baseline_stock, delta FROM delta
WHERE channel = 'OPENCART' AND NOT ambiguous AND status = 'ok' AND delta <> 0
  AND sku NOT IN (SELECT sku FROM stock_master)
"""

ORPHAN_BASELINES_SQL = "WITH " + RESOLVED_CTE + """
SELECT DISTINCT b.channel, b.sku, b.stock, b.batch_id, b.unreliable
FROM stock_baseline b
WHERE b.channel IN (SELECT channel FROM enabled)
  AND NOT EXISTS (SELECT 1 FROM listing l WHERE l.channel = b.channel AND l.sku = b.sku)
"""

CHANNEL_COVERAGE_SQL = "WITH " + DELTAS_CTE + """,
lst AS (SELECT channel, count(DISTINCT seq) AS listings FROM listing GROUP BY channel),
st AS (
  SELECT channel, count(*) AS skus,
         count(*) FILTER (WHERE status = 'ambiguous') AS ambiguous,
         count(*) FILTER (WHERE status = 'no_baseline') AS no_baseline,
         count(*) FILTER (WHERE status = 'conflict') AS conflict,
         count(*) FILTER (WHERE status = 'unreliable') AS unreliable,
         count(*) FILTER (WHERE status = 'ok') AS ok,
         count(*) FILTER (WHERE delta <> 0) AS moved
  FROM delta GROUP BY channel)
SELECT e.channel, coalesce(lst.listings, 0) AS listings, coalesce(st.skus, 0) AS skus,
       coalesce(st.ambiguous, 0) AS ambiguous, coalesce(st.no_baseline, 0) AS no_baseline,
       coalesce(st.conflict, 0) AS conflict, coalesce(st.unreliable, 0) AS unreliable,
       coalesce(st.ok, 0) AS ok, coalesce(st.moved, 0) AS moved
FROM enabled e LEFT JOIN lst ON e.channel = lst.channel LEFT JOIN st ON e.channel = st.channel
"""
