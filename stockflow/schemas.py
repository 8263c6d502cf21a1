"""Explicit schemas of the stored tables; nothing is inferred from data."""

from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAGES = _struct(
    ("run_id", L), ("channel", S), ("kind", S), ("page", L), ("http_status", I),
    ("headers", T.MapType(S, S)), ("body", S), ("landed_at", TS),
)

TABLES = {
    "sync_channels": _struct(("channel", S), ("pos", I), ("dup_policy", S), ("enabled", B)),
    "channel_listings": _struct(
        ("channel", S), ("sku", S), ("stock", L), ("reserved", L),
        ("product_ref", S), ("variant_ref", S), ("seq", L),
    ),
    "catalog_pages": PAGES,
    "snapshot_pages": PAGES,
    "stock_master": _struct(("sku", S), ("stock", L), ("batch_id", L)),
    "stock_baseline": _struct(("channel", S), ("sku", S), ("stock", L), ("batch_id", L), ("unreliable", B)),
    "stock_movements": _struct(
        ("batch_id", L), ("channel", S), ("sku", S),
        ("baseline_stock", L), ("observed_stock", L), ("delta", L),
    ),
    "push_audit": _struct(
        ("batch_id", L), ("logged_at", TS), ("channel", S), ("sku", S),
        ("previous_stock", L), ("target_stock", L), ("error_code", S), ("error_text", S),
    ),
    "sync_batches": _struct(("batch_id", L), ("started_at", TS), ("engine_version", S)),
    "push_receipts": _struct(
        ("batch_id", L), ("channel", S), ("sku", S), ("error_code", S), ("error_text", S),
        ("readback_stock", L), ("readback_failed", B), ("received_at", TS),
    ),
    "stock_overrides": _struct(("sku", S), ("stock", L)),
    "listing_details": _struct(
        ("sku", S), ("name", S), ("description", S), ("price", D), ("images", T.ArrayType(S)),
    ),
    "outbox": _struct(
        ("batch_id", L), ("channel", S), ("sku", S), ("method", S), ("endpoint", S), ("body", S),
    ),
}
