"""OPENCART: the whole catalogue as one JSON array of {product_id, model, quantity}."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions import coerce_stock
from stockflow.sources.listings import LISTINGS, listing
from stockflow.sources.pages import latest_good

BODY = "array<struct<product_id:string,model:string,quantity:string>>"


def items(body):
    return F.from_json(body, BODY)


def listings(body):
    return F.transform(items(body), lambda p, i: listing(
        item_pos=i, sku=p["model"], sent=p["quantity"], product_ref=p["product_id"]
    )).cast(LISTINGS)


def read_opencart(pages: DataFrame) -> DataFrame:
    """One listing per array element; counts sent as numbers or numeric text."""
    good = latest_good(pages, "OPENCART", "products")
    rows = good.select("run_id", "page", F.inline(listings(F.col("body"))))
    stock, bad = coerce_stock(F.col("sent"))
    return rows.select("run_id", "page", "item_pos", "sku", stock.alias("stock"), "product_ref", bad.alias("bad_count"))
