"""A keyed index of the sessions a stream has seen, which avoids table scans for new sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.sessions import SessionsTable


class SessionRegistry:
    """Tracks each session ID's occurrence count and periods in Spark's state store.

    Sessions written to the table outside the stream, such as by a backfill, are registered at
    startup. The registry only prunes lookups: the tables remain the source of truth.
    """

    def __init__(self, sessions: SessionsTable, schedule: Schedule) -> None:
        table = sessions.table
        self._periods = table.partitioning
        input_dir = str(schedule.own_input(table.spark, "known_sessions"))
        known_sessions = table.read().select(
            "session_id", self._periods.of("end_ms").alias("period")
        )
        is_last_writer = schedule.has_issued(table.spark, sessions.last_refresh_id())
        # A micro-batch planned before a restart does not see the sessions registered here.
        self._may_be_behind = bool(table.partitions()) and not is_last_writer
        if self._may_be_behind:
            known_sessions.write.mode("append").parquet(input_dir)
        self._known = table.spark.readStream.schema(known_sessions.schema).parquet(
            input_dir
        )

    def added_to(self, events: DataFrame) -> DataFrame:
        """Add one `sighting` row per session and micro-batch. Requires update output mode."""
        seen_sessions = (
            events.select("session_id", self._periods.of("ts_ms").alias("period"))
            .union(self._known)
            .groupBy("session_id")
            .agg(
                F.count("*").alias("times_seen"),
                F.collect_set("period").alias("seen_in"),
            )
            .select(F.struct("*").alias("sighting"))
        )
        return events.unionByName(seen_sessions, allowMissingColumns=True)

    def sightings_in(self, batch: DataFrame) -> DataFrame | None:
        """Extract `sighting` rows for `SessionsTable.changes`; None if they may be incomplete."""
        may_be_stale, self._may_be_behind = self._may_be_behind, False
        return (
            None
            if may_be_stale
            else batch.dropna(subset="sighting").select("sighting.*")
        )
