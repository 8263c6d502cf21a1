"""Landed pages: classification, copy selection and snapshot completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions import whole_number

PAGE_KEY = ["run_id", "channel", "kind", "page"]

_CODE_MESSAGE = "struct<code:string,message:string>"
_SHOPEE_ERROR = "struct<error:string,msg:string>"

# Page sizes used by the channels' paged catalogue calls.
LAZADA_PAGE_SIZE = 50
TIKTOK_PAGE_SIZE = 100


def _status_text() -> Column:
    return F.col("http_status").cast("string")


def classify(pages: DataFrame) -> DataFrame:
    """Add ``failed``, ``error_code`` and ``error_text`` by each channel's rules.

    LAZADA fails on a body code other than "0"; SHOPEE on HTTP status >= 300 or a
    non-empty body error (code is the status, text the message, else the error);
    WOOCOMMERCE on status >= 300 with the body's code and message; others on status
    >= 300 with the status as code. A body that is not JSON fails with the status.
    """
    ch, status, body = F.col("channel"), F.col("http_status"), F.col("body")
    invalid = F.try_parse_json(body).isNull()
    cm = F.from_json(body, _CODE_MESSAGE)
    se = F.from_json(body, _SHOPEE_ERROR)
    http_fail = status >= 300
    lz_fail = cm["code"].isNotNull() & (cm["code"] != "0")
    sh_fail = http_fail | (se["error"].isNotNull() & (se["error"] != ""))
    failed = (
        F.when(invalid, True)
        .when(ch == "LAZADA", lz_fail)
        .when(ch == "SHOPEE", sh_fail)
        .otherwise(http_fail)
    )
    code = (
        F.when(invalid, _status_text())
        .when(ch == "LAZADA", F.when(lz_fail, cm["code"]))
        .when(ch == "SHOPEE", F.when(sh_fail, _status_text()))
        .when(ch == "WOOCOMMERCE", F.when(http_fail, cm["code"]))
        .otherwise(F.when(http_fail, _status_text()))
    )
    text = (
        F.when(invalid, F.lit(None))
        .when(ch == "LAZADA", F.when(lz_fail, cm["message"]))
        .when(ch == "SHOPEE", F.when(sh_fail, F.coalesce(se["msg"], se["error"])))
        .when(ch == "WOOCOMMERCE", F.when(http_fail, cm["message"]))
    )
    return pages.withColumn("failed", failed).withColumn("error_code", code).withColumn(
        "error_text", text.cast("string")
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """One row per landed page with whether the call failed, its code and text."""
    return classify(pages).select(
        "run_id", "channel", "kind", "page", "landed_at", "failed", "error_code", "error_text"
    )


def latest_good(pages: DataFrame, channel: str, kind: str) -> DataFrame:
    """The last landed copy that did not fail, per (run_id, page) of one channel and kind.

    Filters before classifying, and keeps only the winning body per key in each
    map-side partial aggregate.
    """
    rows = classify(pages.where((F.col("channel") == channel) & (F.col("kind") == kind)))
    return (
        rows.where(~F.col("failed"))
        .groupBy("run_id", "page")
        .agg(F.max_by(F.struct("body", "landed_at"), F.struct("landed_at", "body")).alias("k"))
        .select("run_id", "page", F.col("k.body").alias("body"), F.col("k.landed_at").alias("landed_at"))
    )


def dedupe_pages(pages: DataFrame) -> DataFrame:
    """One row per run, channel, kind and page: the copy to use, and how many landed.

    The kept copy is the last landed good copy, else the last landed copy.
    """
    rows = classify(pages)
    rank = F.struct((~F.col("failed")).alias("good"), "landed_at", "body")
    return rows.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("copies"),
        F.bool_or(~F.col("failed")).alias("ok"),
        F.max_by(F.struct("http_status", "landed_at", "body"), rank).alias("k"),
    ).select(
        *PAGE_KEY, "copies", "ok",
        F.col("k.http_status").alias("http_status"),
        F.col("k.landed_at").alias("landed_at"),
        F.col("k.body").alias("body"),
    )


def default_warehouse(pages: DataFrame, configured: str | None = None) -> DataFrame:
    """Per run with a TIKTOK warehouses page: the warehouse that stock writes go to.

    The configured id when given, else the first warehouse of type 1 in the last
    landed good copy. ``found`` is false when there is none.
    """
    runs = pages.where((F.col("channel") == "TIKTOK") & (F.col("kind") == "warehouses")).select("run_id").distinct()
    if configured is not None:
        return runs.select("run_id", F.lit(configured).alias("warehouse_id"), F.lit(True).alias("found"))
    good = (
        latest_good(pages, "TIKTOK", "warehouses")
        .groupBy("run_id")
        .agg(F.max_by("body", F.struct("landed_at", "page")).alias("body"))
    )
    schema = "struct<data:struct<warehouse_list:array<struct<warehouse_id:string,warehouse_type:string>>>>"
    lst = F.from_json("body", schema)["data"]["warehouse_list"]
    first = F.get(F.filter(lst, lambda w: whole_number(w["warehouse_type"]) == 1), 0)["warehouse_id"]
    picked = good.select("run_id", first.alias("warehouse_id"))
    return runs.join(picked, "run_id", "left").select(
        "run_id", "warehouse_id", F.col("warehouse_id").isNotNull().alias("found")
    )
