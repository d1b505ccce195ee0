"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the jobs rely on. All are runtime-settable, so they can be
# applied to a session that someone else started.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # A snapshot log has one folder per load. Up to ~1k folders are listed on the
    # driver (cheaper than one listing task per folder); beyond that the listing
    # is a distributed job of at most 256 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Rows go to Python functions in batches of at most so many bytes, however long they are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on and return the session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, which jobs also use for their tables.

    Read from the session; a job never picks a machine-local folder itself.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir on the cluster, "
            "or pass an explicit warehouse path"
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of a job, under `root` or the shared folder."""
    base = (root or shared_dir(spark)).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
