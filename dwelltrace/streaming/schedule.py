"""Trigger and checkpoint handling for `foreachBatch` streaming queries."""

from __future__ import annotations

import json
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.plans.scratch import cached, unique_name
from dwelltrace.session import get_parallel_task_count
from dwelltrace.sources.files import SharedPath

Refresh = Callable[[DataFrame, str], None]

# Defaults for the streams started here: keep state on disk rather than on the heap, and merge
# session windows before the shuffle, so that a hot key sends one row per task.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_STREAM_START_LOCK = threading.Lock()
_INTERNAL_INPUTS_DIR = "own_inputs"
# Description substrings that identify internal sources, which carry no messages.
_INTERNAL_SOURCES = ("RatePerMicroBatchStream", f"/{_INTERNAL_INPUTS_DIR}/")


@dataclass(frozen=True)
class Schedule:
    """The trigger, checkpoint location and stop conditions of a streaming job.

    Attributes:
        checkpoint: The job's checkpoint directory. The job resumes from it if it exists.
        interval_ms: The trigger interval. None selects the `availableNow` trigger, which processes
            the input available at startup as fast as possible and then terminates.
        stop_after: Predicate called with each processed micro-batch. If it returns True, the query
            stops and leaves the remaining input for a later run.
        until_silent: Whether to stop one micro-batch after the first that found no new input.
    """

    checkpoint: str
    interval_ms: int | None = 5_000
    stop_after: Callable[[DataFrame], bool] | None = None
    until_silent: bool = False

    def start(
        self,
        stream: DataFrame,
        refresh: Refresh,
        mode: str = "append",
        on_silence: Callable[[int], None] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `refresh(batch, refresh_id)` on each cached micro-batch.

        After a stop or a failure, the last micro-batch may be replayed with the same rows and ID.
        Refresh IDs are otherwise unique, even across checkpoints. `on_silence` is called with the
        timestamp of each trigger at which the sources had no new input, valid or invalid.
        """
        spark = stream.sparkSession
        query_future: Future[StreamingQuery] = Future()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with _cache_in_session(spark, batch) as cached_batch:
                refresh(cached_batch, f"{query_future.result().id}/{batch_id}")
                should_stop = self.stop_after is not None and self.stop_after(
                    cached_batch
                )
            idle_trigger_ms = _last_idle_trigger_ms(query_future.result())
            if idle_trigger_ms is not None and on_silence:
                on_silence(idle_trigger_ms)
            if should_stop or (idle_trigger_ms is not None and self.until_silent):
                _request_stop(query_future.result())

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.interval_ms is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.interval_ms} milliseconds")
        with _override_stream_settings(spark):
            query_future.set_result(writer.start(checkpointLocation=self.checkpoint))
        return query_future.result()

    def own_input(self, spark: SparkSession, name: str) -> SharedPath:
        """Create and return a checkpoint subdirectory for feeding rows into the job's stream."""
        input_dir = SharedPath(spark, self.checkpoint) / _INTERNAL_INPUTS_DIR / name
        input_dir.make_folder()
        return input_dir

    def has_issued(self, spark: SparkSession, refresh_id: str) -> bool:
        """Return whether `refresh_id` belongs to this checkpoint's query."""
        metadata = SharedPath(spark, self.checkpoint) / "metadata"
        return metadata.exists() and refresh_id.startswith(
            json.loads(metadata.read_text())["id"]
        )

    def watermark_before(self, spark: SparkSession, refresh_id: str) -> int:
        """Return the late-data cutoff for a refresh: the previous micro-batch's watermark."""
        previous_batch_id = int(refresh_id.rpartition("/")[2]) - 1
        if previous_batch_id < 0:
            return 0
        offset_entry = (
            SharedPath(spark, self.checkpoint) / "offsets" / str(previous_batch_id)
        ).read_text()
        return json.loads(offset_entry.splitlines()[1])["batchWatermarkMs"]


def _last_idle_trigger_ms(query: StreamingQuery) -> int | None:
    """Return the last completed trigger's start time if no message source had new input."""
    progress = query.lastProgress
    if progress is None:
        return None
    for source in progress.sources:
        is_internal = any(
            pattern in source.description for pattern in _INTERNAL_SOURCES
        )
        if source.startOffset != source.endOffset and not is_internal:
            return None
    trigger_time = datetime.fromisoformat(progress.timestamp.replace("Z", "+00:00"))
    return round(trigger_time.timestamp() * 1_000)


@contextmanager
def _cache_in_session(spark: SparkSession, batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch and expose it in the job's SparkSession, as the stream's disables AQE."""
    view = unique_name("micro_batch")
    with cached(batch):
        batch.createGlobalTempView(view)
        try:
            yield spark.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view)


@contextmanager
def _override_stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the Spark config so that a starting query can copy it."""
    with _STREAM_START_LOCK:
        overrides = {
            key: spark.conf.get(key, value) for key, value in _STREAM_DEFAULTS.items()
        }
        overrides["spark.sql.shuffle.partitions"] = str(get_parallel_task_count(spark))
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _request_stop(query: StreamingQuery) -> None:
    """Stop a query from its own batch callback, where calling `stop` directly would deadlock."""
    threading.Thread(target=query.stop).start()
    while query.isActive:
        time.sleep(0.01)
