"""Archival of sessions past their retention period, to keep the live tables small."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from dwelltrace import schemas
from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.skew import Lookup
from dwelltrace.tables.published import PublishedTables
from dwelltrace.tables.segments import SEGMENT_KEY
from dwelltrace.tables.sessions import is_open
from dwelltrace.tables.warehouse import Warehouse


class SessionArchive:
    """Archive tables in `warehouse` for the `live` tables, partitioned by session end date."""

    def __init__(self, warehouse: Warehouse, live: PublishedTables) -> None:
        self.live = live
        self.archived_sessions = warehouse.dated_table(
            "archived_sessions",
            f"{schemas.SESSION}, event_count BIGINT",
            key=["end_ms", "session_id"],
            time="end_ms",
            day="archive_day",
        )
        self.archived_segments = warehouse.dated_table(
            "archived_segments",
            f"{schemas.SEGMENT}, session_end_ms BIGINT",
            key=["session_end_ms", *SEGMENT_KEY],
            time="session_end_ms",
            day="archive_day",
        )

    def expire_and_move(self, clock_ms: int, retention_ms: int = DAY_MS) -> None:
        """Expire idle sessions, and archive those idle beyond `retention_ms` with their segments.

        Rows are written to the archive before they are deleted from the live tables, and sessions
        are deleted last. A failed run therefore loses no data, and a retry completes it without
        creating duplicates. Orphaned segments stay in the live table. The timelines and journal
        entries of archived sessions are deleted, so a later event restarts the session from scratch.
        """
        live = self.live
        sessions = self.live.sessions.table
        should_archive = F.col("end_ms") < clock_ms - retention_ms
        status = live.rules.expired_status(clock_ms)
        stale_sessions = sessions.read().where(
            should_archive | live.rules.expires(clock_ms)
        )
        stale_lookup = Lookup(stale_sessions, "session_id")
        sessions_to_archive = stale_lookup.rows.where(should_archive).withColumn(
            "status", status
        )
        end_times = stale_lookup.select(
            F.col("end_ms").alias("session_end_ms"), where=should_archive
        )

        copy_tasks = [
            partial(self.archived_sessions.insert_missing, sessions_to_archive)
        ]
        if live.segments:
            segments_to_archive = end_times.attach(live.segments.read())
            copy_tasks.append(
                partial(self.archived_segments.insert_missing, segments_to_archive)
            )
        run_concurrently(live.spark, *copy_tasks)
        run_concurrently(
            live.spark,
            *(partial(table.delete, end_times) for table in live.derived_tables()),
        )

        expired = stale_lookup.rows.where(~should_archive).withColumn("status", status)
        sessions.replace(
            stale_lookup, expired, is_open(live.rules.recent_from(clock_ms))
        )
