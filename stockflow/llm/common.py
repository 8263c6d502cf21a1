"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.session import new_work_dir

class TooFewLabels(ValueError):
    """The labelled rows do not tell two classes apart, so no model can be fitted on them."""


UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(column, UPPER, UPPER.lower())


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` and its lambdas use it."""
    return F.get(F.transform(F.array(value), body), 0)


def constant_doubles(values: Iterable[float]) -> Column:
    """A long array constant: one text that the optimizer turns into an array once per query."""
    return F.split(F.lit(",".join(map(repr, values))), ",").cast("array<double>")


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads files that all executors share instead of
    computing ``df`` again, and several readers share one computation. ``options`` are the writer's.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Meanwhile Spark removes the shuffle files of each query as it ends, not when the driver collects garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def saved_meanwhile(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`saved`, and deletes at the end what it wrote."""
    folders = []

    def save(df: DataFrame, label: str) -> DataFrame:
        folders.append(new_work_dir(spark, label))
        df.write.parquet(f"{folders[-1]}/rows")
        return spark.read.schema(df.schema).parquet(f"{folders[-1]}/rows")

    try:
        with shuffles_removed(spark):
            yield save
    finally:
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
