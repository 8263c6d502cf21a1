"""Demand forecasting from the movement journal.

Runs are irregular, so the daily rate of a SKU is its units sold divided by the time that
passed, both weighted: what happened ``d`` days before the latest run weighs
``(1 - alpha) ** d``. Runs in which a SKU sold nothing still add their time. The weighted
sum is a plain per-SKU aggregate against a small per-run weight table, so it scales
with the journal and needs no per-SKU loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions import utc_day
from stockflow.operators.journal import committed


def run_weights(batches: DataFrame, alpha: float) -> DataFrame:
    """Per committed run but the first: its day, days since the previous run, and weight.

    The previous run is found within the day, or else is the last one of the day before; only
    the table of days, which the calendar bounds, is ordered as a whole.
    """
    runs = batches.select("batch_id", "started_at", utc_day(F.col("started_at")).alias("day"))
    days = runs.groupBy("day").agg(F.max("started_at").alias("last"))
    days = days.select("day", F.lag("last").over(Window.orderBy("day")).alias("day_before"))
    within = F.lag("started_at").over(Window.partitionBy("day").orderBy("started_at", "batch_id"))
    runs = runs.withColumn("prev", within).join(days, "day").withColumn("prev", F.coalesce("prev", "day_before"))
    latest = batches.agg(F.max("started_at").alias("t")).first()["t"]
    day = F.lit(86_400_000_000.0)
    return runs.where(F.col("prev").isNotNull()).select(
        "batch_id",
        "day",
        ((F.unix_micros("started_at") - F.unix_micros("prev")) / day).alias("days"),
        F.pow(F.lit(1.0 - alpha), (F.unix_micros(F.lit(latest)) - F.unix_micros("started_at")) / day).alias("weight"),
    )


def daily_demand(movements: DataFrame, batches: DataFrame, alpha: float = 0.3):
    """(rates, last_day): forecast units sold per day for each SKU that sold, and the day
    of the latest committed run. Both are None when no time passed between runs."""
    weights = run_weights(batches, alpha)
    # one row per run: the weighted time and the last run day are two scalars
    summary = weights.agg(F.sum(F.col("weight") * F.col("days")).alias("w"), F.max("day").alias("last_day")).first()
    if not summary["w"]:
        return None, None
    sales = (
        committed(movements.distinct(), batches)
        .where(F.col("delta") < 0)
        .groupBy("sku", "batch_id")
        .agg(F.sum(-F.col("delta")).alias("units"))
    )
    rates = sales.join(weights, "batch_id").groupBy("sku").agg(
        (F.sum(F.col("weight") * F.col("units")) / F.lit(float(summary["w"]))).alias("daily_units")
    )
    return rates, summary["last_day"]


def forecast_daily_demand(
    movements: DataFrame, batches: DataFrame, horizon_days: int = 7, alpha: float = 0.3
) -> DataFrame:
    """Forecast units sold per SKU for each of the next ``horizon_days`` days."""
    rates, last_day = daily_demand(movements, batches, alpha)
    if rates is None:
        return movements.sparkSession.createDataFrame([], "sku string, day date, forecast_units double")
    steps = F.sequence(F.lit(1), F.lit(horizon_days))
    return rates.select("sku", F.explode(steps).alias("step"), "daily_units").select(
        "sku",
        F.date_add(F.lit(last_day), F.col("step")).alias("day"),
        F.col("daily_units").alias("forecast_units"),
    )


def stockout_risk(
    movements: DataFrame, batches: DataFrame, master: DataFrame, horizon_days: int = 7, alpha: float = 0.3
) -> DataFrame:
    """Agreed counts against forecast demand, for restocking before a channel sells out.

    One row per master SKU with forecast demand: its count, daily demand, days of cover
    (count over daily demand; 0 when nothing is left) and whether demand over the next
    ``horizon_days`` exceeds what is left.
    """
    rates, _last = daily_demand(movements, batches, alpha)
    schema = ("sku string, stock bigint, daily_units double, days_of_cover double, "
              "horizon_units double, at_risk boolean")
    if rates is None:
        return movements.sparkSession.createDataFrame([], schema)
    left = F.greatest(F.col("stock"), F.lit(0))
    need = F.col("daily_units") * F.lit(float(horizon_days))
    return (
        master.select("sku", "stock")
        .join(rates.where(F.col("daily_units") > 0), "sku")
        .select(
            "sku", "stock", "daily_units",
            (left / F.col("daily_units")).alias("days_of_cover"),
            need.alias("horizon_units"),
            (need > left).alias("at_risk"),
        )
    )
