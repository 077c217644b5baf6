"""Replay a stored table as a stream, so that the live streaming jobs can reprocess history."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.scratch import COMPRESSION, temporary_folder, unique_name
from dwelltrace.session import get_parallel_task_count
from dwelltrace.sources.files import SharedPath

_MAX_ROWS_PER_FILE = 5_000_000
_MAX_CONCURRENT_MOVES = 32
_READY_MARKER = "ready.json"


def replay(
    df: DataFrame,
    order_by: Sequence[str] = ("seq",),
    refreshes: int = 3,
    folder: str | None = None,
) -> DataFrame:
    """Return a stream that delivers all rows of the batch DataFrame `df` in `order_by` order.

    The replay takes about `refreshes` micro-batches, or more if a core would otherwise get too many
    rows per batch. Ordering is guaranteed across micro-batches, but not within one.

    The rows are range-partitioned into files, with enough files per micro-batch to keep the cluster
    busy. By default the files are kept in the shared directory until the application exits. If
    `folder` is given, they persist there and are reused, so that a job can resume from them.
    """
    spark = df.sparkSession
    root = SharedPath(spark, folder or temporary_folder(spark, "replay"))
    if not (root / _READY_MARKER).exists():
        dir_name = unique_name("ranges")
        files_per_batch = get_parallel_task_count(spark)
        staging_dir = root / dir_name / "_drafts"
        _write_ranges(df, order_by, refreshes * files_per_batch, staging_dir)
        _move_to_inbox(staging_dir, root / dir_name, files_per_batch)
        (root / _READY_MARKER).write_text(json.dumps([dir_name, files_per_batch]))

    dir_name, files_per_batch = json.loads((root / _READY_MARKER).read_text())
    input_dir = root / dir_name
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.option("maxCachedFiles", len(input_dir.names())).parquet(
        str(input_dir)
    )


def _write_ranges(
    df: DataFrame, order_by: Sequence[str], min_files: int, staging_dir: SharedPath
) -> None:
    """Range-partition `df` into at least `min_files` partitions and write one file for each."""
    num_files = max(min_files, math.ceil(df.count() / _MAX_ROWS_PER_FILE))
    input_partition_id = (
        F.spark_partition_id()
    )  # Avoids skew when many rows tie on `order_by`.
    partitioned_df = df.repartitionByRange(num_files, *order_by, input_partition_id)
    partitioned_df.write.parquet(str(staging_dir), compression=COMPRESSION)


def _move_to_inbox(
    staging_dir: SharedPath, input_dir: SharedPath, files_per_batch: int
) -> None:
    """Move staged files to `input_dir` and give them increasing modification times.

    The file source reads the oldest files first. Stores that cannot set modification times order
    files by when they were moved, so micro-batches are moved sequentially and only the files within
    one micro-batch are moved concurrently.
    """
    file_names = sorted(
        (name for name in staging_dir.names() if name.endswith(".parquet")),
        key=_task_no,
    )
    base_mtime_ms = int(time.time() - len(file_names)) * 1_000

    def move_file(index: int) -> None:
        target = input_dir / f"{index:09d}.parquet"
        (staging_dir / file_names[index]).move_to(target)
        target.set_modified(base_mtime_ms + index * 1_000)

    indices = range(len(file_names))
    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        for batch_start in indices[::files_per_batch]:
            list(
                pool.map(
                    move_file, indices[batch_start : batch_start + files_per_batch]
                )
            )


def _task_no(file_name: str) -> int:
    """Parse the partition index from a file name such as `part-00012-<uuid>.parquet`."""
    return int(file_name.split("-")[1])
