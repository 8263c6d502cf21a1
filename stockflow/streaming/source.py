"""File stream sources over stored tables, and result tables written per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schemas import TABLES


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name``: a folder of files, or one file.

    New files landing in the folder arrive as new micro-batches.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


class EpochWriter:
    """foreachBatch sink writing each micro-batch's rows under ``<root>/epoch=<id>``.

    Overwriting by epoch id makes a replayed micro-batch idempotent after a restart.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch_id}")

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """All rows written so far, with their ``epoch``; none before the first one."""
        schema = f"{schema}, epoch long"
        return spark.read.schema(schema).parquet(self.root) if _is_dir(spark, self.root) else spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, root: str, keys: list[str], schema: str) -> DataFrame:
    """The current result of an update-mode aggregation written by :class:`EpochWriter`.

    Each epoch holds only the keys it changed, each with its full running value, so a
    key's current row is the one from its newest epoch. ``schema`` lists the columns,
    epoch included; the result is empty when no epoch ran.
    """
    if not _is_dir(spark, root):
        return spark.createDataFrame([], schema).drop("epoch")
    df = spark.read.parquet(root)  # the epoch column comes from the folder names
    values = [c for c in df.columns if c not in keys and c != "epoch"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )
