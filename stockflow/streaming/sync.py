"""Applying the sync to each complete catalogue run as it lands.

Pages stream in; the landing tracker emits a (run, channel) once its catalogue is
whole. A run is applied once every enabled channel has emitted it. Runs
are applied in run order, each against the state the previous one left; a run whose id
is not above the last applied run is skipped (its snapshot is older than the state).
Runs must be applied one at a time: a snapshot taken before the previous run's writes
landed would show those writes as sales.

A run that must not be applied does not stop the others: the stream records it with its
reasons in the table ``refused_runs`` of the state folder and goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import runs
from stockflow.operators.catalog import Refused
from stockflow.plans import landed
from stockflow.plans.state import StateStore
from stockflow.schemas import TABLES
from stockflow.streaming.pages import LandingSink, landed_copies
from stockflow.streaming.source import EpochWriter, stream_table
from stockflow.tables import Tables

REFUSED = "run_id long, channel string, reason string"


class SyncRuns:
    """foreachBatch sink: record landing, then sync every newly whole run in order.

    A run's id is part of its batch record, so a stop at any point applies each run once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, state_dir: str, send=None):
        self.spark = spark
        self.tables = Tables(spark, data_dir)
        landed.require_readers(self.tables.channels)
        self.store = StateStore(spark, state_dir)
        self.landing = LandingSink(state_dir)
        self.refused = EpochWriter(f"{state_dir}/refused_runs")
        self.state_dir = state_dir
        self.send = send

    def new_runs(self) -> list[int]:
        """Whole runs that are newer than the last applied one."""
        t, last = self.tables, self.store.last_run()
        done = self.spark.read.parquet(f"{self.state_dir}/completed_snapshots").where(t.channels.enabled_filter())
        if last is not None:
            done = done.where(F.col("run_id") > last)
        per_run = done.groupBy("run_id").agg(F.count_distinct("channel").alias("n"))
        whole = per_run.where(F.col("n") == len(t.channels.enabled))
        return sorted(int(r["run_id"]) for r in whole.collect())  # one row per run

    def passed_by(self) -> list[int]:
        """Runs older than the last applied one that were not applied themselves."""
        seen = self.spark.read.parquet(f"{self.state_dir}/page_landing").select("run_id").distinct()
        old = seen.where(F.col("run_id") < (self.store.last_run() or 0))
        return [r["run_id"] for r in old.join(self.store.records(), "run_id", "left_anti").collect()]  # one row per run

    def reasons(self, refused: dict[int, str]) -> DataFrame:
        """Why each run was refused: what is wrong with its pages, else the given reason."""
        given = self.spark.createDataFrame([(r, None, why) for r, why in refused.items()], REFUSED)
        pages = self.tables.catalog_pages.where(F.col("run_id").isin(list(refused)))
        found = runs.refused_runs(pages, self.tables.channels)
        return found.unionByName(given.join(found, "run_id", "left_anti").select("run_id", "channel", "reason"))

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        self.landing(df, epoch_id)
        t, refused = self.tables, {}
        no_receipts = self.spark.createDataFrame([], TABLES["push_receipts"])
        for run in self.new_runs():
            pages = t.catalog_pages.where(F.col("run_id") == run)
            try:
                landed.sync_landed_run(
                    self.spark, pages, t.stock_master, t.stock_baseline, t.sync_batches, t.channels, self.store, run,
                    receipts=no_receipts, send=self.send,
                )
            except Refused as reason:
                refused[run] = str(reason)
        refused.update({run: "a later run was applied first" for run in self.passed_by()})
        if refused:
            self.refused(self.reasons(refused), epoch_id)


def refused_runs(spark: SparkSession, state_dir: str) -> DataFrame:
    """Runs that the stream has not applied, with each reason: ``run_id``, ``channel``, ``reason``.

    A run refused at first that was mended and applied later is not among them.
    """
    store = StateStore(spark, state_dir)
    if not store.started("refused_runs"):
        return spark.createDataFrame([], REFUSED)
    rows = spark.read.parquet(f"{state_dir}/refused_runs")  # each epoch tells all reasons that held then
    newest = rows.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    rows = rows.join(newest, ["run_id", "epoch"], "left_semi").join(store.records(), "run_id", "left_anti")
    return rows.select("run_id", "channel", "reason")


def stream_sync(spark: SparkSession, data_dir: str, state_dir: str, send=None, max_files: int | None = None) -> DataFrame:
    """Sync every whole run available now; return the master after the last one."""
    sink = SyncRuns(spark, data_dir, state_dir, send)
    q = (
        landed_copies(stream_table(spark, data_dir, "catalog_pages", max_files))
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{state_dir}/sync_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    t = sink.tables
    return sink.store.current(t.stock_master, t.stock_baseline, t.sync_batches).master
