"""Where a job keeps its tables, and model tables written and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapform.session import fresh_dir


def warehouse_root(spark: SparkSession, warehouse: str | None, name: str) -> str:
    """The given warehouse folder, or a new folder for this run under the shared folder."""
    return warehouse.rstrip("/") if warehouse else fresh_dir(spark, name)


def table_location(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def materialize_table(spark: SparkSession, df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Fully rebuild a model as a Parquet table and return a reader of it."""
    path = table_location(root, layer, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
