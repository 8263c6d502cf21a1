"""Small tables built by tests, written as Parquet in a fresh folder."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from stockflow.schemas import TABLES

CHANNELS = [
    ("OPENCART", 1, "first", True), ("LAZADA", 2, "reject", True), ("SHOPEE", 3, "first", True),
    ("WOOCOMMERCE", 4, "reject", True), ("TIKTOK", 5, "reject", True), ("MAGENTO", 6, "first", False),
]

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def write_tables(spark, **tables) -> str:
    """Write each named table (list of tuples) under a new folder; missing ones are empty."""
    d = tempfile.mkdtemp(prefix="stockflow-case-")
    tables.setdefault("sync_channels", CHANNELS)
    for name, schema in TABLES.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{d}/{name}.parquet")
    return d


def page(run, channel, kind, page_no, body, status=200, headers=None, minutes=0):
    text = body if isinstance(body, str) else json.dumps(body)
    return (run, channel, kind, page_no, status, headers or {}, text, T0 + dt.timedelta(minutes=minutes))
