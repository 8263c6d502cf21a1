"""Listings that one channel lacks: create requests from supplied product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators import catalog
from stockflow.operators.catalog import resolve_duplicates
from stockflow.plans.state import StateStore
from stockflow.tables import ChannelSet

SHOPEE_CREATE_ENDPOINT = "/api/v1/item/add"
# Defaults of a new SHOPEE listing: product category, parcel weight in kg.
DEFAULT_CATEGORY_ID = 5067
DEFAULT_WEIGHT = 0.2
# Carrier of new SHOPEE listings.
CARRIER = {"logistic_id": 40013, "enabled": True, "size_id": 1}


def cross_list_requests(
    listings: DataFrame, channels: ChannelSet, details: DataFrame,
    source: str = "LAZADA", destination: str = "SHOPEE",
) -> DataFrame:
    """New-listing requests for SKUs live on ``source`` and absent from ``destination``.

    SKUs without supplied attributes get no request; SKUs ambiguous on the source are
    skipped. Image URLs starting with '//' get an 'https:' prefix.
    """
    gaps = catalog.listing_gaps(listings, source, destination).select("sku")
    on_source = listings.where(F.col("channel") == source)
    src = resolve_duplicates(on_source, channels, count_listings=False).where(~F.col("ambiguous"))
    j = gaps.join(src.select("sku", "stock"), "sku").join(details, "sku")
    images = F.transform(
        F.coalesce(F.col("images"), F.array().cast("array<string>")),
        lambda u: F.when(u.startswith("//"), F.concat(F.lit("https:"), u)).otherwise(u),
    )
    return j.select(
        "sku", "name", F.coalesce(F.col("description"), F.lit("")).alias("description"), "price",
        F.col("stock").cast("long").alias("stock"), images.alias("images"),
        F.lit(DEFAULT_CATEGORY_ID).cast("long").alias("category_id"),
        F.lit(DEFAULT_WEIGHT).alias("weight"), F.lit(SHOPEE_CREATE_ENDPOINT).alias("endpoint"),
    )


def outbox_new_listings(requests: DataFrame, batch_id: int, destination: str = "SHOPEE") -> DataFrame:
    """Outbox rows (POST with a JSON body) that create the requested listings.

    Images are sent as objects with a ``url``, and every listing names the carrier. An unknown
    price is left out.
    """
    images = F.transform("images", lambda u: F.struct(u.alias("url")))
    carrier = F.struct(*(F.lit(v).alias(k) for k, v in CARRIER.items()))
    body = F.to_json(F.struct(
        "name", "description", F.col("sku").alias("item_sku"), "price", "stock", images.alias("images"),
        "category_id", "weight", F.array(carrier).alias("logistics"),
    ))
    return requests.select(
        F.lit(batch_id).cast("long").alias("batch_id"), F.lit(destination).alias("channel"), "sku",
        F.lit("POST").alias("method"), "endpoint", body.alias("body"),
    )


def cross_list(
    listings: DataFrame, channels: ChannelSet, details: DataFrame, store: StateStore, batch_id: int,
    source: str = "LAZADA", destination: str = "SHOPEE",
) -> DataFrame:
    """Write new-listing requests to the outbox; they are not sent by default."""
    req = store.write(cross_list_requests(listings, channels, details, source, destination), "listing_requests", batch_id)
    store.write(outbox_new_listings(req, batch_id, destination), "outbox_new_listings", batch_id)
    return req


# ---- reference SQL (DuckDB) ------------------------------------------------------------

CROSS_LIST_SQL = """
WITH lz AS (
  SELECT sku, count(DISTINCT seq) AS n, min(stock) AS stock FROM (
    SELECT DISTINCT * FROM channel_listings WHERE channel = 'LAZADA' AND sku IS NOT NULL AND sku <> '')
  GROUP BY sku),
gaps AS (
  SELECT * FROM lz WHERE n = 1 AND sku NOT IN (
    SELECT sku FROM channel_listings WHERE channel = 'SHOPEE' AND sku IS NOT NULL AND sku <> ''))
SELECT g.sku, d.name, coalesce(d.description, '') AS description, d.price, g.stock,
       list_transform(coalesce(d.images, []), lambda u: CASE WHEN starts_with(u, '//') THEN 'https:' || u ELSE u END) AS images,
       CAST(5067 AS BIGINT) AS category_id, 0.2 AS weight, '/api/v1/item/add' AS endpoint
FROM gaps g JOIN listing_details d ON g.sku = d.sku
"""
