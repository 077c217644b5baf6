"""Base class for jobs that run on arrival time and finalize their records with a watermark."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.streaming.clock import IdleHeartbeats, drop_heartbeats
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.table import Table
from dwelltrace.tables.warehouse import Warehouse

ARRIVAL_COLUMNS = ("seq", "session_id", "activity_type", "ts_ms", "received_ms")

_ARRIVAL_SCHEMA = "seq BIGINT, session_id STRING, activity_type STRING, ts_ms BIGINT, received_ms BIGINT"


class WatermarkedJob(ABC):
    """Writes each record finalized by the watermark to a table exactly once.

    Spark drops rows that are behind the watermark, such as those from a stalled shard. These events
    are saved to the `late` table, because the records for their sessions may be incomplete.

    Args:
        warehouse: The warehouse that holds the late events table.
        name: The name prefix of the late events table.
        output_table: The table that finalized records are written to.
        wall_clock: Whether to advance time with the wall clock while a live stream is idle.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, output_table: Table, wall_clock: bool
    ) -> None:
        self.late = warehouse.table(
            f"{name}_late_events", _ARRIVAL_SCHEMA, ["seq"], time="received_ms"
        )
        self._closed = output_table
        self._wall_clock = wall_clock

    @abstractmethod
    def _records(self, events: DataFrame) -> DataFrame:
        """Return the stream of finalized records."""

    @abstractmethod
    def _watermarked_ms(self) -> Column:
        """Return the time expression that the watermark is defined on."""

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on an arrival-ordered `ARRIVAL_COLUMNS` stream, with optional heartbeats."""
        spark = events.sparkSession
        heartbeats = IdleHeartbeats(spark, schedule, self._wall_clock)
        arrivals = drop_heartbeats(events).select(
            F.struct(*ARRIVAL_COLUMNS).alias("event")
        )
        stream = self._records(heartbeats.added_to(events)).unionByName(
            arrivals, allowMissingColumns=True
        )

        def write_batch(batch_df: DataFrame, refresh_id: str) -> None:
            self._closed.append_once(drop_heartbeats(batch_df), refresh_id)
            watermark_ms = schedule.watermark_before(spark, refresh_id)
            late_events = batch_df.select("event.*").where(
                self._watermarked_ms() <= watermark_ms
            )
            if late_events.count():
                self.late.insert_missing(late_events)

        return heartbeats.start(stream, write_batch)
