"""Encoding planned writes as request rows, and delivering them.

Each planned write becomes one outbox row (batch_id, channel, sku, method, endpoint, body),
encoded by its channel's rules. Rows hold no credentials or
signatures; request signing belongs to the sender passed to :func:`deliver_outbox`.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.shipping import ship_by_value
from stockflow.tables import ChannelSet

ship_by_value(__name__)

OUTBOX_COLUMNS = ["batch_id", "channel", "sku", "method", "endpoint", "body"]

# Endpoints and methods of each channel's stock update call.
OPENCART_ENDPOINT = "module/store_sync/setlocalquantity"
LAZADA_ENDPOINT = "/product/price_quantity/update"
SHOPEE_ITEM_ENDPOINT = "/api/v1/items/update_stock"
SHOPEE_VARIATION_ENDPOINT = "/api/v1/items/update_variation_stock"
TIKTOK_ENDPOINT = "/api/products/stocks"
WOOCOMMERCE_ENDPOINT_PREFIX = "products/"


def _request(method: str, endpoint: Column | str, body: Column) -> Column:
    endpoint = endpoint if isinstance(endpoint, Column) else F.lit(endpoint)
    return F.struct(F.lit(method).alias("method"), endpoint.alias("endpoint"), body.alias("body"))


def opencart_request() -> Column:
    """Form body ``model=<sku>&quantity=<target>``, with the SKU form-encoded."""
    body = F.concat(
        F.lit("model="), F.url_encode(F.col("sku")),
        F.lit("&quantity="), F.col("target").cast("string"),
    )
    return _request("POST", OPENCART_ENDPOINT, body)


def lazada_request() -> Column:
    """XML ``Request/Product/Skus/Sku`` with ids, SKU and quantity.

    The channel counts units held by open orders as part of the quantity, so the
    quantity sent is target + reserved.
    """
    sku = F.struct(
        F.col("sku").alias("SellerSku"),
        F.col("product_ref").alias("ItemId"),
        F.col("variant_ref").alias("SkuId"),
        (F.col("target") + F.coalesce(F.col("reserved"), F.lit(0))).alias("Quantity"),
    )
    doc = F.struct(F.struct(F.struct(sku.alias("Sku")).alias("Skus")).alias("Product"))
    body = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>'),
        F.to_xml(F.struct(doc.alias("Request")).getField("Request"), {"rowTag": "Request", "indent": ""}),
    )
    return _request("POST", LAZADA_ENDPOINT, body)


def shopee_request() -> Column:
    """JSON body; variations and plain items go to separate endpoints.

    Ids are sent as JSON numbers (they can exceed 32 bits, so longs).
    """
    is_var = F.col("variant_ref").isNotNull()
    item_id = F.col("product_ref").try_cast("long")
    var_body = F.to_json(F.struct(
        item_id.alias("item_id"), F.col("variant_ref").try_cast("long").alias("variation_id"),
        F.col("target").alias("stock"),
    ))
    item_body = F.to_json(F.struct(item_id.alias("item_id"), F.col("target").alias("stock")))
    endpoint = F.when(is_var, F.lit(SHOPEE_VARIATION_ENDPOINT)).otherwise(F.lit(SHOPEE_ITEM_ENDPOINT))
    return _request("POST", endpoint, F.when(is_var, var_body).otherwise(item_body))


def tiktok_request(warehouse_id: str | None) -> Column:
    """JSON body putting the whole target in one warehouse.

    Stock read from other warehouses is not written, so a seller with stock in several
    warehouses sees the others as a restock on the next run.
    """
    info = F.struct(F.lit(warehouse_id).cast("string").alias("warehouse_id"), F.col("target").alias("available_stock"))
    sku = F.struct(F.col("variant_ref").alias("id"), F.array(info).alias("stock_infos"))
    body = F.to_json(F.struct(F.col("product_ref").alias("product_id"), F.array(sku).alias("skus")))
    return _request("PUT", TIKTOK_ENDPOINT, body)


def woocommerce_request() -> Column:
    """PUT ``products/<id>`` with ``{"stock_quantity": target}``."""
    endpoint = F.concat(F.lit(WOOCOMMERCE_ENDPOINT_PREFIX), F.col("product_ref"))
    return _request("PUT", endpoint, F.to_json(F.struct(F.col("target").alias("stock_quantity"))))


def channel_requests(warehouse_id: str | None = None, extra: dict[str, Column] | None = None) -> dict[str, Column]:
    """The request of a planned write by channel: a struct of method, endpoint and body.

    ``extra`` adds channels, or replaces the request of a known one.
    """
    known = {
        "OPENCART": opencart_request(), "LAZADA": lazada_request(), "SHOPEE": shopee_request(),
        "TIKTOK": tiktok_request(warehouse_id), "WOOCOMMERCE": woocommerce_request(),
    }
    return {**known, **(extra or {})}


def require_requests(channels: ChannelSet, extra: dict[str, Column] | None = None) -> None:
    """Refuse a run that could not write to one of its enabled channels."""
    missing = sorted(set(channels.enabled) - set(channel_requests(extra=extra)))
    if missing:
        raise ValueError(f"no request is defined for the enabled channels {missing}")


def build_outbox(
    pushes: DataFrame, batch_id: int, warehouse_id: str | None = None, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One request row per planned write, in one pass over the writes."""
    request = F.lit(None)
    for channel, columns in channel_requests(warehouse_id, extra).items():
        request = F.when(F.col("channel") == channel, columns).otherwise(request)
    return pushes.select("channel", "sku", request.alias("r")).select(
        F.lit(batch_id).cast("long").alias("batch_id"), "channel", "sku", "r.method", "r.endpoint", "r.body"
    )


RECEIPT_SCHEMA = (
    "batch_id long, channel string, sku string, error_code string, error_text string, "
    "readback_stock long, readback_failed boolean, received_at timestamp, attempts int"
)

Sender = Callable[[dict], dict]


class Throttled(Exception):
    """Raised by a sender when the channel asks the caller to slow down.

    Any exception with a true ``throttled`` attribute is treated the same way, so
    senders need not import this class.
    """

    throttled = True


class ReceiptLog:
    """One JSON line per answered write, saved as the answer comes back.

    Every attempt of a task writes a file of its own. A later attempt of the task first reads
    what earlier ones left, and does not repeat those writes.
    """

    def __init__(self, folder: str, delivery: str):
        from pyarrow import fs as pafs

        files, path = pafs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        prefix = f"{delivery}-{TaskContext.get().partitionId()}-"
        self.answered = {}
        for f in files.get_file_info(pafs.FileSelector(path)):
            if f.base_name.startswith(prefix):
                with files.open_input_stream(f.path) as lines:
                    for line in lines.read().split(b"\n")[:-1]:  # what follows the last line end was cut off
                        row = json.loads(line)
                        self.answered[row["channel"], row["sku"]] = row
        self.out = files.open_output_stream(f"{path}/{prefix}{uuid.uuid4().hex}.json")

    def add(self, row: dict) -> None:
        self.out.write(json.dumps(row).encode() + b"\n")
        self.out.flush()


def _answer(send: Sender, row: dict, retries: int, pause: float) -> dict:
    """Send one row, again while the channel throttles, and return its receipt."""
    attempts = 0
    while True:
        attempts += 1
        try:
            result = send(row)
            break
        except Exception as exc:  # a failure of one row must not stop the others
            if not getattr(exc, "throttled", False):
                result = {"error_code": "communication_error", "error_text": str(exc), "readback_failed": True}
                break
            if attempts > retries:
                result = {"error_code": "throttled", "error_text": str(exc)}
                break
            time.sleep(pause)
    readback = result.get("readback_stock")
    return {
        "batch_id": int(row["batch_id"]), "channel": row["channel"], "sku": row["sku"],
        "error_code": str(result.get("error_code", "0")),
        "error_text": result.get("error_text"),
        "readback_stock": None if readback is None else int(readback),
        "readback_failed": bool(result.get("readback_failed", False)),
        "received_at": dt.datetime.now(dt.timezone.utc).isoformat(),
        "attempts": attempts,
    }


def _deliver_partition(send: Sender, retries: int, pause: float, log_folder: str | None, delivery: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        log = ReceiptLog(log_folder, delivery) if log_folder else None
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                receipt = log.answered.get((row["channel"], row["sku"])) if log else None
                if receipt is None:
                    receipt = _answer(send, row, retries, pause)
                    if log:
                        log.add(receipt)
                out.append(receipt)
            if not out:
                continue
            frame = pd.DataFrame(out, columns=[f.split()[0] for f in RECEIPT_SCHEMA.split(", ")])
            frame["readback_stock"] = frame["readback_stock"].astype("Int64")
            frame["received_at"] = pd.to_datetime(frame["received_at"], format="ISO8601", utc=True)
            yield frame
    return run


def deliver_outbox(
    outbox: DataFrame, send: Sender, partitions: int = 2, retries: int = 3, pause: float = 1.0,
    log_folder: str | None = None, limits: dict[str, int] | None = None,
) -> DataFrame:
    """Send every outbox row with ``send`` and return one receipt per row.

    ``send(row) -> dict`` returns error_code ('0' for success), error_text and, where the
    channel reads back, readback_stock / readback_failed. A throttled call is retried
    ``retries`` times, ``pause`` seconds apart. Each channel gets tasks of its own, so one that
    throttles does not hold up the others: ``partitions`` bounds the calls made to a channel at
    once, ``limits`` those to single channels. With ``log_folder`` (a folder all executors share) each receipt is saved as
    its call returns; see :func:`logged_receipts`. A lost task then repeats one call at most.
    """
    lane, lanes = F.lit(0), 0
    for r in outbox.select("channel").distinct().orderBy("channel").collect():  # one row per sales channel
        own = (limits or {}).get(r["channel"], partitions)
        lane = F.when(F.col("channel") == r["channel"], lanes + F.pmod(F.hash("sku"), F.lit(own))).otherwise(lane)
        lanes += own
    return outbox.repartitionById(max(lanes, 1), lane.cast("int")).mapInPandas(
        _deliver_partition(send, retries, pause, log_folder, uuid.uuid4().hex), RECEIPT_SCHEMA
    )


def logged_receipts(spark: SparkSession, log_folder: str) -> DataFrame:
    """Receipts saved in the log of a delivery, finished or not."""
    rows = spark.read.schema(RECEIPT_SCHEMA).option("mode", "DROPMALFORMED").json(log_folder)
    return rows.where(F.col("attempts").isNotNull())  # the last field of a line that is whole
