"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from dwelltrace.session import is_local, get_parallel_task_count
from dwelltrace.sources.files import SharedPath

Materializer = Callable[[DataFrame], DataFrame]

COMPRESSION = "zstd"

_MAX_BUCKETS = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _get_local_temp_folder())
    return sc.getCheckpointDir()


def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="dwelltrace-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def unique_name(prefix: str) -> str:
    """Return a table or folder name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder that is deleted when the application exits."""
    work_folder = SharedPath(spark, get_shared_folder(spark)).new_work_folder(
        unique_name(prefix)
    )
    work_folder.discard_at_exit()
    return str(work_folder / prefix)


def write_and_read(rows: DataFrame, folder: str) -> DataFrame:
    """Write `rows` as Parquet to `folder`, which must not exist yet, and read them back."""
    rows.write.parquet(folder, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame, columnar: bool = False) -> DataFrame:
    """Compute `rows` once, save them to the shared folder and truncate their lineage.

    The default is a checkpoint, which has little setup cost and which Spark can clean up once it is
    unused. `columnar` writes Parquet instead, which pays off for event-scale data: it is far
    smaller and supports column pruning. Iterative algorithms need it too: a checkpoint retains its
    size estimate, whose digit count doubles with every join until query planning stalls.
    """
    if columnar:
        return write_and_read(rows, temporary_folder(rows.sparkSession, "rows"))
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_totals(
    rows: DataFrame, columnar: bool = False, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect the values of small global aggregates.

    An `Observation` would avoid the second pass, but it blocks on a listener event that a busy
    application may drop, and in Spark 4.1 it breaks regression models in the same session.
    """
    rows = materialize(rows, columnar)
    return rows, dict(zip(aggregates, rows.agg(*aggregates.values()).collect()[0]))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Store `rows` as Parquet in the shared folder until the context exits."""
    spark = rows.sparkSession
    work_folder = SharedPath(spark, get_shared_folder(spark)).new_work_folder(
        unique_name("stored")
    )
    try:
        yield write_and_read(rows, str(work_folder / "rows"))
    finally:
        work_folder.discard()


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Like `stored`, but bucketed by `key` so that joins on that key do not reshuffle `rows`."""
    spark = rows.sparkSession
    table_name = unique_name("bucketed")
    num_buckets = min(get_parallel_task_count(spark), _MAX_BUCKETS)
    work_folder = SharedPath(spark, get_shared_folder(spark)).new_work_folder(
        table_name
    )
    try:
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, "parquet", path=str(work_folder / "rows"))
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        work_folder.discard()


@contextmanager
def workspace() -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames with `stored` until the context exits."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(stored(rows))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` until the context exits."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
