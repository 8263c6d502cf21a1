"""Operators on the listings snapshot: one row per listing, as read from each channel.

A listing is identified by (channel, seq); rows equal in both are copies of one listing
(pages landed twice). SKU text is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import blank_sku, fold_sku, valid_sku
from stockflow.tables import ChannelSet

# What a write to the channel needs besides the count.
_WRITE_FIELDS = ["reserved", "product_ref", "variant_ref"]


def valid_listings(listings: DataFrame, channels: ChannelSet) -> DataFrame:
    """Valid listings of enabled channels. Both filters reach the Parquet scan."""
    return listings.where(channels.enabled_filter() & valid_sku(F.col("sku")))


def resolve_duplicates(listings: DataFrame, channels: ChannelSet, count_listings: bool = True) -> DataFrame:
    """One row per enabled channel and valid SKU, applying the channel's duplicate policy.

    ``first`` keeps the listing with the smallest seq; ``reject`` marks a repeated pair
    ambiguous and blanks its listing columns. Grouping is map-side combined, so a code
    repeated on thousands of listings (a placeholder SKU) costs one partial row per task.

    Distinct listings have distinct seq, so a pair is repeated exactly when its smallest
    and largest seq differ; that needs one shuffle. The exact ``n_listings`` (a distinct
    count, a second shuffle) is computed only when ``count_listings`` is set.

    The count is aggregated apart from the references that only writes need, so a caller
    that uses just the count neither shuffles the references nor sorts for them.
    """
    aggs = [
        F.min_by("stock", "seq").alias("first_stock"),
        F.min_by(F.struct(*_WRITE_FIELDS), F.col("seq")).alias("first"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ]
    if count_listings:
        aggs.append(F.count_distinct("seq").alias("n_listings"))
    grouped = valid_listings(listings, channels).groupBy("channel", "sku").agg(*aggs)
    repeated = F.col("first_seq") != F.col("last_seq")
    ambiguous = repeated & ~channels.policy_is_first()
    extra = ["n_listings"] if count_listings else []
    return grouped.select(
        "channel", "sku", *extra, ambiguous.alias("ambiguous"),
        F.when(~ambiguous, F.col("first_stock")).alias("stock"),
        *[F.when(~ambiguous, F.col(f"first.{c}")).alias(c) for c in _WRITE_FIELDS],
        F.when(~ambiguous, F.col("first_seq")).alias("seq"),
    )


def sku_universe(listings: DataFrame, channels: ChannelSet) -> DataFrame:
    """Every distinct valid SKU on an enabled channel, with how widely it is listed."""
    per_pair = (
        valid_listings(listings, channels)
        .groupBy("sku", "channel")
        .agg(F.count_distinct("seq").alias("n"))
    )
    return per_pair.groupBy("sku").agg(
        F.count("*").alias("n_channels"), F.sum("n").cast("long").alias("n_listings")
    )


def availability(listings: DataFrame, channels: ChannelSet) -> DataFrame:
    """Channel and SKU pairs that each enabled channel lists, ambiguous pairs included."""
    return (
        valid_listings(listings, channels)
        .select("channel", "sku")
        .distinct()
        .select("channel", channels.pos_column().alias("pos"), "sku")
    )


def lookup_listings(resolved: DataFrame, wanted: DataFrame) -> DataFrame:
    """Resolved listings of the wanted SKUs (exact text) on every enabled channel."""
    keys = wanted.select("sku").where(F.col("sku").isNotNull()).distinct()
    return resolved.join(keys, "sku", "left_semi").select(
        "sku", "channel", "ambiguous", "stock", "reserved", "product_ref", "variant_ref"
    )


def listed_skus(listings: DataFrame, channel: str) -> DataFrame:
    """Distinct valid SKUs one channel lists (channel enabled or not)."""
    return (
        listings.where((F.col("channel") == channel) & valid_sku(F.col("sku")))
        .select("sku")
        .distinct()
    )


def listing_gaps(listings: DataFrame, source: str, destination: str) -> DataFrame:
    """SKUs live on ``source`` and absent from ``destination``, with their source listings."""
    src = (
        listings.where((F.col("channel") == source) & valid_sku(F.col("sku")))
        .groupBy("sku")
        .agg(F.count_distinct("seq").alias("n_source_listings"))
    )
    return src.join(listed_skus(listings, destination), "sku", "left_anti")


class Refused(ValueError):
    """A catalogue that must not be applied. Nothing was written."""


def require_listed(listings: DataFrame, channels: ChannelSet, channel: str) -> None:
    """Refuse to prune by a channel that is disabled or whose snapshot has no valid SKU.

    A missing catalogue would otherwise read as every SKU being delisted.
    """
    channels.require_enabled(channel)
    probe = listings.where((F.col("channel") == channel) & valid_sku(F.col("sku"))).limit(1)
    if probe.isEmpty():
        raise Refused(f"channel {channel!r} lists no valid SKU; refusing to prune by it")


def stale_skus(master: DataFrame, listings: DataFrame, channels: ChannelSet, channel: str) -> DataFrame:
    """Master rows whose SKU the channel no longer lists (exact text)."""
    require_listed(listings, channels, channel)
    return master.join(listed_skus(listings, channel), "sku", "left_anti").select(
        "sku", "stock", "batch_id"
    )


def prune_master(
    master: DataFrame, listings: DataFrame, channels: ChannelSet, channel: str, checked: bool = False
) -> DataFrame:
    """Master without the SKUs that the prune channel no longer lists.

    Refuses an unusable prune channel (see :func:`require_listed`) unless the caller
    has ``checked`` it already.
    """
    if not checked:
        require_listed(listings, channels, channel)
    return master.join(listed_skus(listings, channel), "sku", "left_semi").select(
        "sku", "stock", "batch_id"
    )


def validate_listings(listings: DataFrame, channels: ChannelSet) -> DataFrame:
    """One row per listing and rule it breaks, for quarantine.

    Rules: null, empty or blank SKU; negative stock; repeated row; unknown or disabled
    channel. Listings are grouped by (channel, seq) so repeats are counted once.
    """
    known = [c.channel for c in channels.all]
    per_listing = listings.groupBy("channel", "seq").agg(
        F.count("*").alias("copies"), F.first("sku").alias("sku"), F.first("stock").alias("stock")
    )
    sku = F.col("sku")
    checks = [
        ("null_sku", sku.isNull()),
        ("empty_sku", sku == ""),
        ("blank_sku", blank_sku(sku)),
        ("negative_stock", F.col("stock") < 0),
        ("repeated_row", F.col("copies") > 1),
        ("unknown_channel", ~F.col("channel").isin(known) if known else F.lit(True)),
        (
            "disabled_channel",
            F.col("channel").isin([c.channel for c in channels.all if not c.enabled]),
        ),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return per_listing.select(
        "channel", "seq", F.explode(reasons).alias("reason"), "sku", "stock"
    )


def sku_variants(listings: DataFrame) -> DataFrame:
    """Codes that differ only in case, surrounding space or Unicode form.

    Folding runs once per distinct raw SKU, so the Python step sees the code list,
    not the listings. Each code carries its few channels, so nothing is joined back.
    """
    codes = (
        listings.where(valid_sku(F.col("sku")))
        .groupBy("sku")
        .agg(F.collect_set("channel").alias("channels"))
        .withColumn("folded", fold_sku(F.col("sku")))
    )
    listed = codes.select("folded", "sku", F.explode_outer("channels").alias("channel"))
    out = listed.groupBy("folded").agg(
        F.array_sort(F.collect_set("sku")).alias("variants"), F.collect_set("channel").alias("channels")
    )
    # blank codes have no variants; a filter on ``folded`` alone would move down and fold every listing
    n_variants = F.when(F.col("folded") != "", F.size("variants"))
    return out.where(n_variants >= 2).select(
        "folded", F.size("variants").cast("long").alias("n_variants"), "variants",
        F.size("channels").cast("long").alias("n_channels"),
    )


# ---- reference SQL (DuckDB, tables registered as views under their names) -------------

# Valid listings of enabled channels, one row per listing (copies collapsed), and each
# channel and SKU resolved by the channel's duplicate policy.
RESOLVED_CTE = """
enabled AS (SELECT channel, pos, dup_policy FROM sync_channels WHERE enabled),
listing AS (
  SELECT DISTINCT l.channel, l.sku, l.stock, l.reserved, l.product_ref, l.variant_ref, l.seq
  FROM channel_listings l JOIN enabled e ON l.channel = e.channel
  WHERE l.sku IS NOT NULL AND l.sku <> ''),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY channel, sku ORDER BY seq) AS rn,
         count(*) OVER (PARTITION BY channel, sku) AS n
  FROM listing),
resolved AS (
  SELECT r.channel, r.sku, r.n AS n_listings,
         (r.n > 1 AND e.dup_policy = 'reject') AS ambiguous,
         CASE WHEN NOT (r.n > 1 AND e.dup_policy = 'reject') THEN r.stock END AS stock,
         CASE WHEN NOT (r.n > 1 AND e.dup_policy = 'reject') THEN r.reserved END AS reserved,
         CASE WHEN NOT (r.n > 1 AND e.dup_policy = 'reject') THEN r.product_ref END AS product_ref,
         CASE WHEN NOT (r.n > 1 AND e.dup_policy = 'reject') THEN r.variant_ref END AS variant_ref,
         CASE WHEN NOT (r.n > 1 AND e.dup_policy = 'reject') THEN r.seq END AS seq
  FROM ranked r JOIN enabled e ON r.channel = e.channel
  WHERE r.rn = 1)
"""

RESOLVE_DUPLICATES_SQL = "WITH " + RESOLVED_CTE + "SELECT * FROM resolved"

SKU_UNIVERSE_SQL = "WITH " + RESOLVED_CTE + """
SELECT sku, count(DISTINCT channel) AS n_channels, count(*) AS n_listings
FROM listing GROUP BY sku
"""

AVAILABILITY_SQL = "WITH " + RESOLVED_CTE + """
SELECT DISTINCT l.channel, e.pos, l.sku FROM listing l JOIN enabled e ON l.channel = e.channel
"""

LOOKUP_LISTINGS_SQL = "WITH " + RESOLVED_CTE + """
SELECT r.sku, r.channel, r.ambiguous, r.stock, r.reserved, r.product_ref, r.variant_ref
FROM resolved r WHERE r.sku IN (SELECT sku FROM stock_overrides)
"""

LISTING_GAPS_SQL = """
SELECT sku, count(DISTINCT seq) AS n_source_listings
FROM channel_listings
WHERE channel = 'LAZADA' AND sku IS NOT NULL AND sku <> ''
  AND sku NOT IN (SELECT sku FROM channel_listings
                  WHERE channel = 'SHOPEE' AND sku IS NOT NULL AND sku <> '')
GROUP BY sku
"""

STALE_SKUS_SQL = """
SELECT sku, stock, batch_id FROM stock_master
WHERE sku NOT IN (SELECT sku FROM channel_listings
                  WHERE channel = 'OPENCART' AND sku IS NOT NULL AND sku <> '')
"""

CLEANUP_MASTER_SQL = """
SELECT sku, stock, batch_id FROM stock_master
WHERE sku IN (SELECT sku FROM channel_listings
              WHERE channel = 'OPENCART' AND sku IS NOT NULL AND sku <> '')
"""

VALIDATE_LISTINGS_SQL = """
WITH l AS (
  SELECT channel, seq, count(*) AS copies, any_value(sku) AS sku, any_value(stock) AS stock
  FROM channel_listings GROUP BY channel, seq),
r AS (
  SELECT l.*, 'null_sku' AS reason FROM l WHERE sku IS NULL
  UNION ALL SELECT l.*, 'empty_sku' FROM l WHERE sku = ''
  UNION ALL SELECT l.*, 'blank_sku' FROM l WHERE sku <> '' AND regexp_full_match(sku, '[ \\t\\n\\r\\f\\v]+')
  UNION ALL SELECT l.*, 'negative_stock' FROM l WHERE stock < 0
  UNION ALL SELECT l.*, 'repeated_row' FROM l WHERE copies > 1
  UNION ALL SELECT l.*, 'unknown_channel' FROM l WHERE channel NOT IN (SELECT channel FROM sync_channels)
  UNION ALL SELECT l.*, 'disabled_channel' FROM l
    WHERE channel IN (SELECT channel FROM sync_channels WHERE NOT enabled))
SELECT channel, seq, reason, sku, stock FROM r
"""
