"""Reading stored tables, and the channel configuration."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schemas import TABLES

# The channel table is configuration, not data: one row per sales channel. It is collected
# to the driver so enabled-channel filters become literals that reach the Parquet scan.
MAX_CHANNELS = 1000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def read_state(spark: SparkSession, data_dir: str, name: str, keys: DataFrame | None = None) -> DataFrame:
    """A stored state table, whole or only the rows of the given keys.

    ``keys`` holds the key columns to fetch (``sku`` for master, ``channel`` and ``sku``
    for baseline), matched exactly. The lookup is a semi join, so it stays distributed
    however many keys are asked for, and the table's own filters still reach the scan.
    """
    table = read_table(spark, data_dir, name)
    if keys is None:
        return table
    return table.join(keys, keys.columns, "left_semi")


class Tables:
    """Lazy access to the tables of one data directory."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._channels: ChannelSet | None = None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

    @property
    def channels(self) -> "ChannelSet":
        if self._channels is None:
            self._channels = ChannelSet.from_frame(self.sync_channels)
        return self._channels


@dataclass(frozen=True)
class Channel:
    channel: str
    pos: int
    dup_policy: str
    enabled: bool


class ChannelSet:
    """The configured sales channels, their order and duplicate policy."""

    def __init__(self, channels: list[Channel]):
        self.all = sorted(channels, key=lambda c: (c.pos, c.channel))
        self.by_name = {c.channel: c for c in self.all}

    @classmethod
    def from_frame(cls, frame: DataFrame) -> "ChannelSet":
        rows = frame.select("channel", "pos", "dup_policy", "enabled").limit(MAX_CHANNELS + 1).collect()
        if len(rows) > MAX_CHANNELS:
            raise ValueError(f"more than {MAX_CHANNELS} channels configured")
        return cls([Channel(r.channel, r.pos, r.dup_policy, bool(r.enabled)) for r in rows])

    @property
    def enabled(self) -> list[str]:
        return [c.channel for c in self.all if c.enabled]

    def is_enabled(self, channel: str) -> bool:
        c = self.by_name.get(channel)
        return bool(c and c.enabled)

    def require_enabled(self, channel: str) -> None:
        if not self.is_enabled(channel):
            raise ValueError(f"channel {channel!r} is not an enabled channel")

    def enabled_filter(self, column: str = "channel"):
        """Predicate keeping rows of enabled channels; pushed down to the scan."""
        names = self.enabled
        return F.col(column).isin(names) if names else F.lit(False)

    def policy_is_first(self, column: str = "channel"):
        """True where the channel keeps its first listing of a repeated SKU."""
        first = [c.channel for c in self.all if c.dup_policy == "first"]
        return F.col(column).isin(first) if first else F.lit(False)

    def pos_column(self, column: str = "channel"):
        expr = F.lit(None).cast("int")
        for c in reversed(self.all):
            expr = F.when(F.col(column) == c.channel, F.lit(c.pos)).otherwise(expr)
        return expr
