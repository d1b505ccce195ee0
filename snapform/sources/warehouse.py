"""Layout of a Parquet warehouse and the write rules that make loads rerunnable.

Raw tables are logs partitioned by load: a rerun of a load overwrites exactly its
own partitions (dynamic partition overwrite), so it never duplicates, and loads
absent from a run keep their rows. A ledger row is appended per load only after
its data is written, and readers take only loads the ledger lists, so a load
stopped mid-write is invisible until it is rewritten and ledgered. Snapshot tables
keep the loads of one run together in a batch folder, which is noted like a load.

Replaced tables (matches, league tables) are logs too: the current table of a
scope is the rows of its newest ledgered load, so replacing a scope, even with
no rows, is one new load. Fixture versions are merged on read: each landed
version is stored once and the current row of a fixture is its newest version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapform import SCOPE
from snapform.functions.numeric import load_order

T_ = TypeVar("T_")

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("schema_name", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("competition", T.StringType()),
        T.StructField("season_year", T.IntegerType()),
        T.StructField("batch", T.IntegerType()),
    ]
)


def run_concurrently(tasks: Sequence[Callable[[], T_]], workers: int = 4) -> list[T_]:
    """Run independent Spark actions from a few driver threads so their jobs
    share the cluster; the first failure is raised once all have stopped."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        wait(futures)
    return [f.result() for f in futures]


class Warehouse:
    """Paths and log-table reads and writes under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return bool(p.getFileSystem(conf).exists(p))

    def complete(self, layer: str, name: str) -> bool:
        """Whether a write of the table has ended; a stopped first write leaves a folder
        without the mark."""
        return self.exists(layer, f"{name}/_SUCCESS")

    def write_log(self, df: DataFrame, layer: str, name: str, partition_cols: Sequence[str], small: bool = False) -> None:
        """Write rows, replacing only the partitions present in `df`.

        The rebalance hint lets AQE cluster rows by partition value before the
        write, so a load lands in few files rather than one per task, and splits a
        hot load across several tasks instead of sending it to one. AQE also joins
        small partitions into one task, which then writes their files one by one;
        where every partition is `small`, all cores share them instead.
        """
        cores = self.spark.sparkContext.defaultParallelism
        rows = df.repartition(cores, *partition_cols) if small else df.hint("rebalance", *partition_cols)
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .parquet(self.path(layer, name))
        )

    def read(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Read a stored table; partition values keep the declared types (load ids
        stay text instead of being inferred as doubles)."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, name))

    def read_or_empty(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        if self.exists(layer, name):
            return self.read(layer, name, schema)
        return self.spark.createDataFrame([], schema)

    def write_table(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Fully rebuild a model table and return a reader of it."""
        df.write.mode("overwrite").parquet(self.path(layer, name))
        return self.spark.read.parquet(self.path(layer, name))

    # ledger
    def record_loads(self, loads: DataFrame, schema_name: str, batch: int | None = None) -> None:
        """Append one ledger row per (scope, load_id) of `loads`; call after the data
        is written. The ledger is append-only and holds one row per load and
        scope, so a batch is a single small file (its size is the number of loads
        in the batch, not their rows); a load that is already recorded is left out.
        `batch` names the folder of loads that were written together."""
        rows = loads.select("load_id", *SCOPE).distinct().select(
            "load_id",
            F.lit(schema_name).alias("schema_name"),
            F.lit(0).alias("status"),
            F.current_timestamp().alias("inserted_at"),
            *SCOPE,
            F.lit(batch).cast("int").alias("batch"),
        )
        done = self.ledger().where(F.col("schema_name") == schema_name).select("load_id", *SCOPE)
        rows = rows.join(done, ["load_id", *SCOPE], "left_anti").select(rows.columns)
        rows.coalesce(1).write.mode("append").partitionBy("schema_name").parquet(self.path("raw", "_loads"))

    def ledger(self) -> DataFrame:
        """Completed loads, one row per load, schema name and scope."""
        return self.read_or_empty("raw", "_loads", LEDGER_SCHEMA).dropDuplicates(["schema_name", "load_id", *SCOPE])

    def ledgered(self, df: DataFrame, schema_name: str) -> DataFrame:
        """Rows of loads the ledger lists as completed."""
        done = self.ledger().where(F.col("schema_name") == F.lit(schema_name)).select("load_id").distinct()
        return df.join(done, "load_id", "left_semi")

    def current_loads(self, df: DataFrame, schema_name: str) -> DataFrame:
        """Rows of each scope's newest ledgered load: the current state of a table
        that each load replaces per scope."""
        done = self.ledger().where(F.col("schema_name") == F.lit(schema_name))
        newest = done.groupBy(*SCOPE).agg(F.max_by("load_id", load_order(F.col("load_id"))).alias("load_id"))
        return df.join(newest, [*SCOPE, "load_id"], "left_semi")
