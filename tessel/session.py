"""Session settings and the shared folder that written tables go to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings this library is tuned for. AQE re-plans joins from runtime sizes
# (a join side is broadcast only when its measured size is under the
# threshold, otherwise it stays a sort-merge join), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# Local sessions run every task in the driver JVM.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; used by tests and local runs."""
    builder = SparkSession.builder.master(master).appName("tessel")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        conf["spark.driver.memory"] = LOCAL_DRIVER_MEMORY
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables and lineage cuts go here so that every executor can read
    them back after a lost task. There is no fallback to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder.

    The shared folder is the checkpoint folder, or else the session's warehouse
    folder, which a cluster also shares. Each run writes into its own folder,
    so no run ever deletes what another made.
    """
    try:
        base = shared_dir(spark)
    except RuntimeError:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/tessel-runs/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Set the checkpoint folder only when the session has none."""
    if spark.sparkContext.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        os.makedirs(path, exist_ok=True)
        configured = path
    spark.sparkContext.setCheckpointDir(configured)
