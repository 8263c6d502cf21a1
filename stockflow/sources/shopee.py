"""SHOPEE: an item index (ids only), then one detail record per item.

An item's position is its 1-based place across index pages in page order; its detail
is the ``detail`` page whose number is that position. Items with two or more
variations are replaced by their variations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import coerce_stock
from stockflow.sources.listings import LISTINGS, listing
from stockflow.sources.pages import classify, latest_good

INDEX = "struct<error:string,msg:string,more:boolean,items:array<struct<item_id:string>>>"
DETAIL = (
    "struct<error:string,msg:string,item:struct<item_id:string,item_sku:string,stock:string,"
    "variations:array<struct<variation_id:string,variation_sku:string,stock:string>>>>"
)


def index_items(pages: DataFrame) -> DataFrame:
    """Items of the good index pages with their 1-based position in the run's index."""
    return placed_items(latest_good(pages, "SHOPEE", "index").select(
        "run_id", "page", F.from_json("body", INDEX)["items"]["item_id"].alias("items")
    ))


def placed_items(good: DataFrame) -> DataFrame:
    """The ids in ``items``, one list for each index page, with their 1-based position in the run's index.

    Page offsets come from a running sum of item counts over a run's index pages: a
    window over one small row per page, joined back to the items.
    """
    sizes = good.select("run_id", "page", F.coalesce(F.size("items"), F.lit(0)).alias("n"))
    w = Window.partitionBy("run_id").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("run_id", "page", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("offset"))
    items = good.select("run_id", "page", F.posexplode("items").alias("idx", "item_id"))
    return items.join(offsets, ["run_id", "page"]).select(
        "run_id", (F.col("offset") + F.col("idx") + 1).cast("long").alias("item_pos"), "item_id"
    )


def join_item_details(pages: DataFrame) -> DataFrame:
    """Index items whose detail record is missing, or landed only as failed copies."""
    items = index_items(pages)
    detail = (
        classify(pages.where((F.col("channel") == "SHOPEE") & (F.col("kind") == "detail")))
        .groupBy("run_id", F.col("page").alias("item_pos"))
        .agg(F.bool_or(~F.col("failed")).alias("any_good"))
    )
    j = items.join(detail, ["run_id", "item_pos"], "left")
    reason = F.when(F.col("any_good").isNull(), "missing").when(~F.col("any_good"), "failed")
    return j.select("run_id", "item_pos", "item_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def expand_variants(item: Column) -> Column:
    """The listings of one detail record; none if it holds no item.

    An item with two or more variations is replaced by its variations; with zero or one,
    the item's own SKU and stock are used. Reserved stock is not read.
    """
    variations = item["variations"]
    as_rows = F.transform(variations, lambda v, i: listing(
        sub_pos=i, sku=v["variation_sku"], sent=v["stock"], product_ref=item["item_id"], variant_ref=v["variation_id"]
    )).cast(LISTINGS)
    parent = F.array(listing(sku=item["item_sku"], sent=item["stock"], product_ref=item["item_id"])).cast(LISTINGS)
    rows = F.when(F.coalesce(F.size(variations), F.lit(0)) >= 2, as_rows).otherwise(parent)
    return F.when(item.isNotNull(), rows)


def listings(body: Column) -> Column:
    return expand_variants(F.from_json(body, DETAIL)["item"])


def read_shopee(pages: DataFrame) -> DataFrame:
    """One listing per item, or per variation of items with two or more variations."""
    items = index_items(pages)
    details = latest_good(pages, "SHOPEE", "detail").select(
        "run_id", F.col("page").alias("item_pos"), listings(F.col("body")).alias("listings")
    )
    j = items.join(details, ["run_id", "item_pos"])
    rows = j.select("run_id", F.col("item_pos").alias("place"), "item_id", F.inline("listings"))
    stock, bad = coerce_stock(F.col("sent"))
    return rows.select(
        "run_id", F.col("place").alias("item_pos"), "sub_pos", "sku", stock.alias("stock"),
        F.coalesce("product_ref", "item_id").alias("product_ref"), "variant_ref", bad.alias("bad_count"),
    )
