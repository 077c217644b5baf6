"""SparkSession setup tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Inputs are small in local mode, so the defaults would leave most cores idle.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Without Hadoop's native library, the default manager spawns several processes to rename one
    # local checkpoint file. The plain local file system does it in one atomic system call.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.LocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_parallel_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose small partitions Spark cannot coalesce."""
    num_tasks = get_shuffle_partitions(spark)
    return (
        min(num_tasks, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_tasks
    )


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` master, or locally if `local_cores` is set."""
    builder = SparkSession.builder.appName("dwelltrace").config(map=_SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()
