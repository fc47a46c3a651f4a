"""Spark session and checkpoint helpers."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "cohortlab",
                  shuffle_partitions: int | None = None,
                  initial_shuffle_partitions: int | None = None,
                  target_partition_bytes: int | None = None) -> SparkSession:
    """Build (or reuse) a session with adaptive execution switched on.

    On a cluster pass ``master=None`` and let spark-submit decide; locally
    ``local[N]`` with a shuffle-partition count near the core count.

    For large inputs, ``initial_shuffle_partitions`` sets how finely each
    shuffle starts out (adaptive execution then merges small partitions up
    to ``target_partition_bytes``), so the big aggregates never start with
    too few, oversized partitions; skewed partitions of a join are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if initial_shuffle_partitions:
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = \
            str(initial_shuffle_partitions)
    if target_partition_bytes:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(target_partition_bytes)
        conf["spark.sql.files.maxPartitionBytes"] = str(target_partition_bytes)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or one already set on the
    context). Only a local-mode session without one gets a fresh private
    folder, because on a single machine a local folder is shared by all tasks;
    a cluster session without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared "
            "checkpoint folder on a cluster")
    folder = tempfile.mkdtemp(prefix="cohortlab-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the session's checkpoint folder, cutting lineage.

    Iterative fits read the returned frame many times; a lost executor then
    re-reads checkpoint files instead of recomputing the whole cohort build.
    The frame is cached while it is written, so writing the checkpoint does
    not compute it a second time; the cache is dropped once the files exist.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
