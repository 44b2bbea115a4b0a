"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics with explicit try_* functions,
# a fixed session zone so date arithmetic never depends on the host, and AQE
# so shuffle partition counts and skewed joins are re-planned at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Small results are still written by several tasks: a day's file takes longer to open than to fill.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # A store has a folder per day; a few tasks list them all, instead of one task per folder.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the session options the library's results depend on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir``. When the setting is absent
    and the session runs in local mode (tests, a laptop), a fresh folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on the cluster's shared storage)"
        )
    local = tempfile.mkdtemp(prefix="casewait-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
