"""LAZADA: pages of products, each with SKUs carrying quantity and sellable Available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import whole_number
from stockflow.sources.listings import listing, nested
from stockflow.sources.pages import latest_good

BODY = (
    "struct<code:string,message:string,data:struct<total_products:string,"
    "products:array<struct<item_id:string,skus:array<struct<SellerSku:string,SkuId:string,"
    "quantity:string,Available:string>>>>>>"
)


def parsed(body: Column) -> Column:
    return F.from_json(body, BODY)


def sellable_stock(quantity: Column, available: Column) -> tuple[Column, Column, Column]:
    """(stock, reserved, bad): stock is Available when present, else quantity.

    Units held by open orders are quantity - Available (0 when Available is absent).
    Any count that is not a whole number makes both null.
    """
    q, a = whole_number(quantity), whole_number(available)
    has_a = available.isNotNull()
    bad = F.when(has_a, a.isNull() | q.isNull()).otherwise(q.isNull())
    stock = F.when(~bad, F.when(has_a, a).otherwise(q))
    reserved = F.when(~bad, F.when(has_a, q - a).otherwise(F.lit(0)))
    return stock.cast("long"), reserved.cast("long"), bad


def listings(body: Column) -> Column:
    return nested(parsed(body)["data"]["products"], lambda p: p["skus"], lambda p, i, s, j: listing(
        item_pos=i, sub_pos=j, sku=s["SellerSku"], sent=s["quantity"], available=s["Available"],
        product_ref=p["item_id"], variant_ref=s["SkuId"],
    ))


def read_lazada(pages: DataFrame) -> DataFrame:
    """One listing per data.products[i].skus[j] of the last good copy of each page."""
    good = latest_good(pages, "LAZADA", "products")
    rows = good.select("run_id", "page", F.inline(listings(F.col("body"))))
    stock, reserved, bad = sellable_stock(F.col("sent"), F.col("available"))
    return rows.select(
        "run_id", "page", "item_pos", F.col("sub_pos").alias("sku_pos"), "sku", stock.alias("stock"),
        reserved.alias("reserved"), "product_ref", "variant_ref", bad.alias("bad_count"),
    )
