"""Tracking landed catalogue pages as a stream, per run and channel.

The stream's state is a built-in aggregate with one small row per landed copy of a catalogue page,
never its body, so a channel of any size spreads over all tasks. Other pages (per-item detail
records, the bulk of a SHOPEE run) only move the earliest landing time: one row for all of them.
Each trigger adds the rows that it changed to the table ``landed_copies`` of the state folder and
works out anew, from that table, the runs that it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.sources.snapshots import page_facts, status_of_pages, with_every_channel
from stockflow.streaming.source import EpochWriter, latest_per_key, stream_table

RUN = ["run_id", "channel"]
COPY = [*RUN, "page", "at"]
COPIES = "run_id long, channel string, page long, at timestamp, first_landed_at timestamp, good boolean, expected long, more_false boolean, kept struct<bad: boolean, n_rows: long>"
COMPLETED = "run_id long, channel string, complete_at timestamp"
LANDING = "run_id long, channel string, pages_expected long, pages_ok long, complete boolean, first_landed_at timestamp, complete_at timestamp, epoch int"


def merged_copies(rows: DataFrame) -> DataFrame:
    """One row per copy. Merging rows again, or a row twice, changes nothing."""
    return rows.groupBy(*COPY).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.bool_or("good").alias("good"), F.max("expected").alias("expected"),
        F.bool_or("more_false").alias("more_false"), F.max("kept").alias("kept"),
    )


def landed_copies(pages: DataFrame) -> DataFrame:
    """Facts of each catalogue page's copy by landing time ``at``; both are null for all other pages."""
    facts = page_facts(pages)
    catalog, good = F.col("catalog"), F.col("catalog") & ~F.col("failed")
    return merged_copies(facts.select(
        *RUN, F.when(catalog, F.col("page")).cast("long").alias("page"), F.when(catalog, F.col("landed_at")).alias("at"),
        F.col("landed_at").alias("first_landed_at"), good.alias("good"), "expected", "more_false", F.when(good, F.struct("bad", "n_rows")).alias("kept"),
    ))


def completed_at(copies: DataFrame) -> DataFrame:
    """When each catalogue first was whole, by the copies landed up to then: ``complete_at``.

    What a catalogue still lacks changes only when a good copy lands. At each such time it must have
    all pages from the first to the last one then expected, and no unreadable count in the copies
    then kept, each page's newest good one.
    """
    good = copies.where("good")
    page_before = F.lag("kept").over(Window.partitionBy(*RUN, "page").orderBy("at"))
    bad, n_rows = F.col("kept.bad").cast("int"), F.col("kept.n_rows")
    changes = good.withColumn("before", page_before).groupBy(*RUN, "at").agg(
        F.sum(bad - F.coalesce(F.col("before.bad").cast("int"), F.lit(0))).alias("bad"),
        F.sum(n_rows - F.coalesce("before.n_rows", F.lit(0))).alias("n_rows"),
        F.max("expected").alias("expected"), F.min(F.when(F.col("more_false"), F.col("page"))).alias("end"),
    )
    so_far = Window.partitionBy(*RUN).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    announced = F.greatest(F.lit(1), F.max("expected").over(so_far))
    times = changes.select(
        *RUN, "at", F.sum("bad").over(so_far).alias("bad"), F.sum("n_rows").over(so_far).alias("n_rows"),
        F.when(F.col("channel") == "SHOPEE", F.min("end").over(so_far)).otherwise(announced).cast("long").alias("page"),
    )
    # the time by which all pages up to this one had landed, where none is missing
    in_order = Window.partitionBy(*RUN).orderBy("page").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    landed = good.where(F.col("page") >= 1).groupBy(*RUN, "page").agg(F.min("at").alias("landed"))
    reached = landed.select(*RUN, "page", F.max("landed").over(in_order).alias("reached"), F.count("*").over(in_order).alias("have"))
    whole = times.join(reached.where(F.col("have") == F.col("page")), [*RUN, "page"]).where(
        (F.col("reached") <= F.col("at")) & (F.col("bad") == 0) & ((F.col("channel") != "OPENCART") | (F.col("n_rows") > 0))
    )
    return whole.groupBy(*RUN).agg(F.min("at").alias("complete_at"))


def landing_status(copies: DataFrame) -> DataFrame:
    """Per run and channel: completeness now, the first landing, and when the catalogue became whole."""
    catalog = copies.where(F.col("at").isNotNull())
    per_page = catalog.groupBy(*RUN, "page").agg(
        F.bool_or("good").alias("good"), F.max("expected").alias("expected"), F.bool_or("more_false").alias("more_false"),
        F.max_by("kept", F.when(F.col("good"), F.col("at"))).alias("kept"),
    )
    first = copies.groupBy(*RUN).agg(F.min("first_landed_at").alias("first_landed_at"))
    status = with_every_channel(first.select(*RUN), status_of_pages(per_page)).drop("any_bad", "n_rows")
    return status.join(first, RUN).join(completed_at(catalog), RUN, "left")


class LandingSink:
    """Writes the status of the runs that a micro-batch touched, and appends snapshots that just
    became whole to ``completed_snapshots`` (each (run, channel) is emitted once)."""

    def __init__(self, root: str):
        self.copies = EpochWriter(f"{root}/landed_copies")
        self.updates = EpochWriter(f"{root}/page_landing")
        self.completed = EpochWriter(f"{root}/completed_snapshots")

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        self.copies(df, epoch_id)
        known = self.copies.rows(spark, COPIES)
        touched = known.where(F.col("epoch") == epoch_id).select(*RUN).distinct()
        ids = touched.agg(F.min("run_id").alias("first"), F.max("run_id").alias("last")).first()
        near = known.where(F.col("run_id").between(ids["first"], ids["last"]))  # lets the scan skip files of other runs
        self.updates(landing_status(merged_copies(near.join(touched, RUN, "left_semi"))), epoch_id)
        whole = self.updates.rows(spark, COMPLETED).where((F.col("epoch") == epoch_id) & F.col("complete_at").isNotNull())
        emitted = self.completed.rows(spark, COMPLETED).where(F.col("epoch") < epoch_id)
        self.completed(whole.drop("epoch").join(emitted, RUN, "left_anti"), epoch_id)


def stream_page_landing(
    spark: SparkSession, data_dir: str, state_dir: str, max_files: int | None = None
) -> DataFrame:
    """Run the landing tracker over all pages available now; return the latest status."""
    pages = stream_table(spark, data_dir, "catalog_pages", max_files)
    q = (
        landed_copies(pages).writeStream.outputMode("update")
        .foreachBatch(LandingSink(state_dir))
        .option("checkpointLocation", f"{state_dir}/page_landing_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return latest_per_key(spark, f"{state_dir}/page_landing", RUN, LANDING)
