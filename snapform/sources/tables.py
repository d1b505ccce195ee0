"""Readers for the raw layer: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The raw tables of the warehouse: the fantasy snapshot log (players, gameweeks,
# teams, positions), the match provider's current state (matches, league tables),
# the load ledger and the landed API documents.
RAW_TABLES = (
    "player_snapshots",
    "gameweek_snapshots",
    "team_snapshots",
    "position_snapshots",
    "fixture_feed",
    "standing_feed",
    "load_ledger",
    "landed_payloads",
)


def table_path(root: str, name: str) -> str:
    """Path of a raw table: `<root>/<name>.parquet` if present, else `<root>/<name>`."""
    root = root.rstrip("/")
    single = f"{root}/{name}.parquet"
    return single if _exists(single) else f"{root}/{name}"


def _exists(path: str) -> bool:
    """Whether a file or folder is there, in whatever store the path names."""
    if "://" not in path:
        return os.path.exists(path)
    context = SparkSession.active().sparkContext
    found = context._jvm.org.apache.hadoop.fs.Path(path)
    return bool(found.getFileSystem(context._jsc.hadoopConfiguration()).exists(found))


def stream_path(root: str, name: str) -> str:
    """Path a file stream watches for a raw table: its folder, where new files
    land, or for a single-file table a glob matching that file (a stream source
    must name a folder or a pattern)."""
    path = table_path(root, name)
    return f"{path}*" if path.endswith(".parquet") else path


def read_with_text_loads(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose `load_id` is text even where it partitions the folder and
    looks like a number."""
    found = spark.read.parquet(path)
    if "load_id" not in found.columns or found.schema["load_id"].dataType == StringType():
        return found
    fields = [StructField(f.name, StringType()) if f.name == "load_id" else f for f in found.schema]
    return spark.read.schema(StructType(fields)).parquet(path)


class RawTables:
    """Lazy access to the raw tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_with_text_loads(self.spark, table_path(self.root, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.read(name)
        raise AttributeError(name)
