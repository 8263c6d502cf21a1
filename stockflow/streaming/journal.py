"""Running totals over journal and audit rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions import utc_hour
from stockflow.operators.journal import restocked, sold
from stockflow.streaming.source import EpochWriter, latest_per_key, stream_table

MOVEMENT_TOTALS_SCHEMA = (
    "channel string, sku string, net_delta bigint, units_sold bigint, units_restocked bigint, "
    "movements bigint, epoch long"
)
PUSH_FAILURES_SCHEMA = "channel string, hour timestamp, pushes bigint, failures bigint, unconfirmed bigint, epoch long"


def movement_totals(rows: DataFrame) -> DataFrame:
    """Per channel and SKU: net change, units sold and restocked, rows.

    Exact repeats count once however far apart they arrive, so every distinct row is
    remembered in state (no watermark can bound it); the RocksDB state store of
    ``stockflow.session.RECOMMENDED_CONF`` keeps that on disk rather than in memory.
    """
    d = F.col("delta")
    return rows.dropDuplicates().groupBy("channel", "sku").agg(
        F.sum(d).cast("long").alias("net_delta"),
        F.sum(sold(d)).cast("long").alias("units_sold"),
        F.sum(restocked(d)).cast("long").alias("units_restocked"),
        F.count("*").alias("movements"),
    )


def push_failures(rows: DataFrame) -> DataFrame:
    """Writes, failed writes and unconfirmed writes per channel and UTC hour.

    No watermark: a row counts however late it lands. State is one row per channel
    and hour, which grows with time only.
    """
    text = F.regexp_replace(F.coalesce(F.col("error_text"), F.lit("")), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    code = F.col("error_code")
    return rows.groupBy("channel", utc_hour(F.col("logged_at")).alias("hour")).agg(
        F.count("*").alias("pushes"),
        F.count_if(code != "0").alias("failures"),
        F.count_if((code == "0") & (text != "")).alias("unconfirmed"),
    )


def _run_updates(spark, agg: DataFrame, state_dir: str, name: str, keys: list[str], schema: str) -> DataFrame:
    """Run ``agg`` over everything available now, writing only the keys each trigger
    changed (update mode), and return the current value of every key."""
    out = f"{state_dir}/{name}"
    q = (
        agg.writeStream.outputMode("update")
        .foreachBatch(EpochWriter(out))
        .option("checkpointLocation", f"{state_dir}/{name}_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_per_key(spark, out, keys, schema)


def stream_movement_totals(spark: SparkSession, data_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    rows = stream_table(spark, data_dir, "stock_movements", max_files)
    return _run_updates(
        spark, movement_totals(rows), state_dir, "movement_totals", ["channel", "sku"], MOVEMENT_TOTALS_SCHEMA
    )


def stream_push_failures(spark: SparkSession, data_dir: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    rows = stream_table(spark, data_dir, "push_audit", max_files)
    return _run_updates(
        spark, push_failures(rows), state_dir, "push_failures", ["channel", "hour"], PUSH_FAILURES_SCHEMA
    )
