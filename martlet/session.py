"""Spark session helpers and the shared working folder for persisted state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the mart relies on: zone-less timestamps rendered in UTC,
# adaptive execution for runtime coalescing and skew splitting, exact ANSI casts.
# A task sorts what it reads, from a table or a shuffle, so it reads little enough to sort in memory.
MART_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "martlet") -> SparkSession:
    """Create (or reuse) a local session configured for the mart; used by tests and tools."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in MART_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_mart_conf(spark: SparkSession) -> None:
    """Apply the session settings the mart depends on to an existing session."""
    for key, value in MART_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for persisted tables and stream checkpoints.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only a
    local session without that setting gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mart jobs on a cluster")
    root = tempfile.mkdtemp(prefix="martlet-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unique folder below the checkpoint root for one job's state."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
