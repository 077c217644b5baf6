"""Ingest a message stream into a date-partitioned event archive, quarantining invalid messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace import schemas
from dwelltrace.functions.epoch import HOUR_MS, floor_to
from dwelltrace.operators.decode import (
    select_valid_events,
    select_rejected_messages,
    validate_messages,
)
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.sources.broker import subscribe
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.table import Table
from dwelltrace.tables.warehouse import Warehouse

_ARRIVAL_TABLE_OPTIONS = {"key": ["seq"], "time": "received_ms", "day": "arrival_day"}


def open_event_archive(warehouse: Warehouse) -> Table:
    """Open the `archive` table of events and their `topic`, partitioned by arrival date."""
    return warehouse.dated_table(
        "archive", f"{schemas.EVENT}, topic STRING", **_ARRIVAL_TABLE_OPTIONS
    )


class MessageIngest:
    """Writes each message exactly once to `archive` or `quarantine`, partitioned by arrival date.

    Duplicates of a message share its `seq` and arrival time, so checking the stored rows at those
    times detects a duplicate of any age without streaming state. Small files are compacted as they
    accumulate.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        topics: Sequence[str] | None = None,
        rules: SessionRules = DEFAULT_RULES,
    ) -> None:
        self.topics = topics
        self.rules = rules
        self.archive = open_event_archive(warehouse)
        self.quarantine = warehouse.dated_table(
            "quarantine",
            f"{schemas.MESSAGE}, reject_reason STRING",
            **_ARRIVAL_TABLE_OPTIONS,
        )

    def start(self, messages: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on a stream of raw messages, filtered to `topics` (all by default)."""
        return schedule.start(
            validate_messages(subscribe(messages, self.topics)), self._land
        )

    def _land(self, validated: DataFrame, _refresh_id: str) -> None:
        events = select_valid_events(validated, self.rules, keep=["topic"])
        run_concurrently(
            validated.sparkSession,
            lambda: self.archive.insert_missing(events),
            lambda: self.quarantine.insert_missing(select_rejected_messages(validated)),
        )

    def hourly_counts(self) -> DataFrame:
        """Return ingestion statistics per topic and arrival hour."""
        ingested = self.archive.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return ingested.groupBy(
            "topic", floor_to("received_ms", HOUR_MS).alias("hour_ms")
        ).agg(
            F.count("session_id").alias("accepted"),
            F.count("reject_reason").alias("rejected"),
            F.count_distinct("session_id").alias("sessions"),
            F.min("ts_ms").alias("min_ts_ms"),
            F.max("ts_ms").alias("max_ts_ms"),
        )
