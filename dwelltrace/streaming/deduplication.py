"""Deduplicate resent events so that retries neither inflate counts nor reopen sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace import schemas
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.warehouse import Warehouse

_DEDUP_KEY = ("session_id", "user_id", "activity_type", "ts_ms")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first event to arrive for each deduplication key. Streams must use update mode.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all of them
    to one task. An aggregation picks the first and combines duplicates before the shuffle. It also
    tracks the timestamps of the micro-batches that contained each key, and emits the key only in
    the first one. State is unbounded, so a duplicate is detected no matter how late it arrives.
    """
    return (
        events.withColumn("seen_at", F.current_timestamp())
        .groupBy(*_DEDUP_KEY)
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received_ms", "seq").alias("received_ms"),
            F.min_by("batch_id", "seq").alias("batch_id"),
            (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
        )
        .where("is_new")
        .select("seq", *_DEDUP_KEY, "received_ms", "batch_id")
    )


class Deduplication:
    """Writes each event from `deduplicate_events` to the `unique_events` table exactly once."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.unique_events = warehouse.dated_table(
            "unique_events",
            schemas.EVENT,
            key=["seq"],
            time="received_ms",
            day="arrival_day",
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on an arrival-ordered stream of events."""
        return schedule.start(
            deduplicate_events(events), self.unique_events.append_once, mode="update"
        )
