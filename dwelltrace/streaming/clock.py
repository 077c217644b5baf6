"""Heartbeats that advance time in a stream while no events arrive.

Spark runs a micro-batch only when a source has new rows. A *heartbeat* is a row with a null session
ID that triggers one. For jobs that run on arrival time, it also carries the current time.
"""

from __future__ import annotations

import json
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.streaming.schedule import Refresh, Schedule


def now_ms(clock_ms: int | None = None) -> int:
    """Return `clock_ms` if given, otherwise the wall-clock time in epoch milliseconds."""
    return time.time_ns() // 1_000_000 if clock_ms is None else clock_ms


def with_heartbeats(events: DataFrame, clock_ms: int | None) -> DataFrame:
    """Add heartbeats so that a wall-clock job runs at every trigger interval, even without events.

    The heartbeats are a second streaming source, so checkpoints are not compatible between a
    wall-clock job and one with a fixed `clock_ms`.
    """
    if clock_ms is not None:
        return events
    heartbeats = events.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return events.unionByName(heartbeats.select(), allowMissingColumns=True)


def with_final_heartbeat(events: DataFrame, clock_ms: int) -> DataFrame:
    """Append a heartbeat to stored events so that replaying them advances time to `clock_ms`."""
    heartbeat = events.sparkSession.range(1, numPartitions=1).select(
        F.lit(clock_ms).cast("long").alias("received_ms")
    )
    return events.unionByName(heartbeat, allowMissingColumns=True)


def drop_heartbeats(df: DataFrame) -> DataFrame:
    """Filter out heartbeats and any other rows with a null `session_id`."""
    return df.where(F.col("session_id").isNotNull())


class IdleHeartbeats:
    """Advances arrival time with the wall clock while a live stream is idle.

    A heartbeat is emitted only for a time at which all input had been read, so the clock never runs
    ahead of a job that is processing a backlog. As with `with_heartbeats`, checkpoints are not
    compatible between jobs with and without `wall_clock`.
    """

    def __init__(
        self, spark: SparkSession, schedule: Schedule, wall_clock: bool
    ) -> None:
        self._schedule = schedule
        self._folder = schedule.own_input(spark, "ticks") if wall_clock else None

    def added_to(self, events: DataFrame) -> DataFrame:
        """Union `events` with the heartbeat stream, if `wall_clock` is enabled."""
        if self._folder is None:
            return events
        reader = events.sparkSession.readStream.schema("received_ms BIGINT")
        heartbeats = reader.json(str(self._folder), pathGlobFilter="*.json")
        return events.unionByName(heartbeats, allowMissingColumns=True)

    def start(self, stream: DataFrame, process_batch: Refresh) -> StreamingQuery:
        """Start a job on a stream derived from `added_to`."""
        if self._folder is None:
            return self._schedule.start(stream, process_batch)
        return self._schedule.start(
            with_heartbeats(stream, None), process_batch, on_silence=self._tick
        )

    def _tick(self, clock_ms: int) -> None:
        heartbeat_file = self._folder / f"{clock_ms}.json"
        if self._schedule.interval_ms is not None and not heartbeat_file.exists():
            heartbeat_file.write_text(json.dumps({"received_ms": clock_ms}))
