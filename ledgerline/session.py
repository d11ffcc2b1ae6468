"""Spark session defaults and shared-storage helpers.

``build_session`` gives a session with adaptive execution (runtime
coalescing, skew-join splitting and broadcast conversion based on measured
shuffle sizes) and UTC as the session zone, so date and timestamp handling
does not depend on the host.  On a cluster the submitting environment
normally supplies the master and resources; the helper only fills settings
that are unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on.  Adaptive execution decides join strategies
# from real shuffle statistics, so no join needs a hard-coded broadcast.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Shuffle and scan settings sized for ``input_bytes`` of input.

    The initial shuffle partition count is large enough that each reducer
    starts near ``target_bytes`` of input (adaptive execution then merges
    small partitions and splits skewed ones at that advisory size), scans are
    split at the same size, and a partition counts as skewed when it is five
    times the median and over twice the target.  For 100 TB this gives about
    409,600 partitions, capped at 200,000.
    """
    partitions = max(200, min(200_000, -(-input_bytes // target_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_bytes),
    }


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Create or fetch a session with the library defaults applied.

    ``input_bytes`` (the size of the tables a run reads) sizes shuffles and
    scans through ``scale_conf``; explicit settings win over it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes is not None:
        conf.update(scale_conf(input_bytes))
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    The location comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context).  It must be storage every executor shares
    (HDFS, an object store); on a cluster the library never falls back to a
    machine-local folder and fails instead.  Only a ``local`` master, where
    driver and executors share one machine, gets a fresh temporary folder
    when nothing is configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="ledgerline-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    Later steps then start from the written table: nothing before it runs
    again, also when executors are lost.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), "runs", f"{purpose}-{uuid.uuid4().hex}")
