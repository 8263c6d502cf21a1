"""Parquet state written by jobs.

Each table of a batch is written under ``<root>/<table>/batch=<id>/``. Master and baseline
are written whole for every batch; journal, audit, outbox and receipts hold that batch's rows.
The batch record is written last: a batch without one never committed, and its staged tables
are reused when the same work resumes. Once a folder holds a committed batch, the next job
starts from that batch's master and baseline, not from the tables it was given.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import settle
from stockflow.schemas import TABLES

# What a batch's record holds: besides the public columns, the snapshot and landed run it applied.
RECORD = "batch_id long, started_at timestamp, engine_version string, snapshot string, run_id long"


def fingerprint(rows: DataFrame) -> str:
    """A digest of all rows, whatever their order, from one aggregate."""
    fields = [x for i, c in enumerate(rows.columns) for x in (F.lit(i), F.col(c))]  # positions tell nulls apart
    total = F.sum(F.xxhash64(*fields).cast("decimal(38,0)"))
    r = rows.agg(F.count("*").alias("n"), total.alias("h")).first()
    return f"{r['n']}-{r['h'] or 0}"


@dataclass(frozen=True)
class Current:
    """The state a job starts from, and the ids of every batch committed so far."""

    master: DataFrame
    baseline: DataFrame
    batches: DataFrame
    last_batch: int


class StateStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{table}" + (f"/batch={batch_id}" if batch_id is not None else "")

    def _files(self, path: str):
        """File system and path object of ``path``."""
        sc = self.spark.sparkContext
        p = sc._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(sc._jsc.hadoopConfiguration()), p

    def exists(self, table: str, batch_id: int | None = None) -> bool:
        """True when the table was written completely (Spark's success marker exists)."""
        return self.started(table, batch_id, "/_SUCCESS")

    def started(self, table: str, batch_id: int | None = None, marker: str = "") -> bool:
        """True when anything was written for the table, complete or not."""
        fs, p = self._files(self.path(table, batch_id) + marker)
        return fs.exists(p)

    def ids(self, table: str) -> set[int]:
        """Batches that hold a complete copy of the table (one folder per batch)."""
        fs, p = self._files(f"{self.path(table)}/batch=*/_SUCCESS")
        return {int(f.getPath().getParent().getName().split("=")[1]) for f in fs.globStatus(p) or []}

    def committed(self) -> list[int]:
        """Committed batches, oldest first."""
        return sorted(self.ids("sync_batches") & self.ids("stock_master") & self.ids("stock_baseline"))

    def current(self, master: DataFrame, baseline: DataFrame, batches: DataFrame) -> Current:
        """State of the newest committed batch here, else the given tables."""
        done = self.committed()
        last = max([settle.next_batch_id(batches) - 1, *done])
        if done:
            master, baseline = self.read("stock_master", done[-1]), self.read("stock_baseline", done[-1])
        ours = self.spark.createDataFrame([(b,) for b in done], "batch_id long")
        return Current(master, baseline, batches.select("batch_id").unionByName(ours), last)

    def records(self) -> DataFrame:
        """Records of the batches since the last bootstrap, which starts the history afresh."""
        done = self.committed()
        fresh = max(self.ids("bootstrap_source") & set(done), default=None)
        paths = [self.path("sync_batches", b) for b in done if fresh is None or b > fresh]
        if not paths:
            return self.spark.createDataFrame([], RECORD)
        return self.spark.read.schema(RECORD).parquet(*paths)

    def applied(self, snapshot: str) -> bool:
        return not self.records().where(F.col("snapshot") == snapshot).isEmpty()

    def name_snapshot(self, listings: DataFrame, last_batch: int) -> str:
        """The identity of a catalogue without a name: its digest and the batch it follows.

        Only a catalogue equal to the last applied one is that one again, a retry. One that went back
        to an earlier state is new, since it follows another batch.
        """
        digest = fingerprint(listings)
        newest = self.records().where(F.col("snapshot").isNotNull()).orderBy(F.desc("batch_id")).first()
        if newest is not None and newest["snapshot"].startswith(f"{digest} after "):
            return newest["snapshot"]
        return f"{digest} after {last_batch}"

    def last_run(self) -> int | None:
        """The newest landed run applied so far."""
        return self.records().agg(F.max("run_id")).first()[0]

    def open_batch(self, last_batch: int, work: str) -> int:
        """The batch id for ``work``: its own unfinished batch, else the first free id.

        Tables staged by other work that stopped are never reused.
        """
        b = last_batch + 1
        while self.exists("opened_batches", b):
            if self.read("opened_batches", b, schema="work string").first()["work"] == work:
                return b
            b += 1
        self.write(self.spark.createDataFrame([(work,)], "work string"), "opened_batches", b)
        return b

    def commit(
        self, batch_id: int, started_at: dt.datetime | None, engine_version: str,
        snapshot: str | None = None, run_id: int | None = None,
    ) -> None:
        """Write the batch record; everything else of the batch must be written before."""
        started_at = started_at or dt.datetime.now(dt.timezone.utc)
        row = (batch_id, started_at, engine_version, snapshot, run_id)
        self.write(self.spark.createDataFrame([row], RECORD), "sync_batches", batch_id)

    def read(self, table: str, batch_id: int | None = None, schema=None) -> DataFrame:
        reader = self.spark.read
        schema = schema if schema is not None else TABLES.get(table)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, batch_id))

    def write(
        self, df: DataFrame, table: str, batch_id: int | None = None, mode: str = "overwrite", folders: str | None = None
    ) -> DataFrame:
        """Write ``df`` and return it read back, which also cuts its lineage.

        ``folders`` names a column whose values get a folder each, so that reading one skips the rest.
        """
        df.write.mode(mode).parquet(self.path(table, batch_id), partitionBy=folders)
        return self.read(table, batch_id, schema=df.schema)

    def write_once(self, df: DataFrame, table: str, batch_id: int | None = None) -> DataFrame:
        """Write unless a complete copy exists (a resumed run reuses it)."""
        if self.exists(table, batch_id):
            return self.read(table, batch_id, schema=df.schema)
        return self.write(df, table, batch_id)
