"""The published tables, managed as a unit: sessions, segments and, optionally, timelines."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from dwelltrace.operators.segments import linked_segments
from dwelltrace.operators.timelines import nest_timelines
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.skew import Lookup
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.sources.json_lines import SEGMENT_JSON, SESSION_JSON
from dwelltrace.tables.changes import SessionChanges
from dwelltrace.tables.segments import HistoryReader, SegmentsTable, is_recent
from dwelltrace.tables.sessions import SessionsTable, is_open
from dwelltrace.tables.table import Table
from dwelltrace.tables.timelines import TimelinesTable
from dwelltrace.tables.warehouse import Warehouse

TABLES = ("sessions", "segments", "timelines")
DEFAULT_TABLES = ("sessions", "segments")


class PublishedTables:
    """Opens the tables, creating any that are missing, and keeps them in sync.

    Args:
        warehouse: The warehouse that stores the tables.
        tables: Which of `TABLES` to maintain. Each depends on those before it.
        rules: The rules that determine when sessions end.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Collection[str] = DEFAULT_TABLES,
        rules: SessionRules = DEFAULT_RULES,
    ) -> None:
        if not tables or set(tables) != set(TABLES[: len(tables)]):
            raise ValueError(
                f"tables must be the first one, two or three of {TABLES}: {tables}"
            )
        self.spark = warehouse.spark
        self.rules = rules
        self.sessions = SessionsTable(warehouse, rules)
        self.segments = SegmentsTable(warehouse) if "segments" in tables else None
        self.timelines = TimelinesTable(warehouse) if "timelines" in tables else None

    def rebuild(
        self,
        events: DataFrame,
        clock_ms: int,
        stored_sessions: DataFrame | None = None,
        sessions_first: bool = False,
    ) -> None:
        """Recompute and overwrite all tables from `events`. This operation is idempotent.

        A session's `status` in `stored_sessions`, if present, overrides its end markers.
        Sessions and segments are built concurrently. With `sessions_first`, segments are built
        afterwards and detect hot keys from the sessions table, which saves scans of `events`.
        """
        recent_ms = self.rules.recent_from(clock_ms)
        steps = [lambda: self.sessions.rebuild(events, clock_ms, stored_sessions)]
        if self.segments and not sessions_first:
            steps.append(lambda: self.segments.rebuild(events, recent_ms))
        run_concurrently(self.spark, *steps)
        if self.segments and sessions_first:
            self.segments.rebuild(events, recent_ms, self.sessions.read("event_count"))
        if self.timelines:
            timelines = nest_timelines(self.sessions.read(), self.segments.read())
            self.timelines.table.replace_all(timelines, is_open(recent_ms))

    def rebuild_some(self, keys: Lookup, events: DataFrame, clock_ms: int) -> None:
        """Rebuild the sessions in `keys` from `events`, which holds all their remaining events."""
        recent_ms = self.rules.recent_from(clock_ms)
        sessions = self.sessions.rows_of(events, clock_ms)
        segments = linked_segments(events)
        replacements = (
            (self.sessions, sessions, is_open(recent_ms)),
            (self.segments, segments, is_recent(recent_ms)),
            (self.timelines, nest_timelines(sessions, segments), is_open(recent_ms)),
        )
        self.sessions.note_writer()
        steps = (
            partial(target.table.replace, keys, df, in_head)
            for target, df, in_head in replacements
            if target
        )
        run_concurrently(self.spark, *steps)

    def absorb(
        self, changes: SessionChanges, history: HistoryReader | None
    ) -> DataFrame | None:
        """Merge the result of `sessions.changes` into the tables; only segments need `history`.

        Writes are not atomic across tables. After a failure, recompute the changes with the same
        refresh ID and retry. Returns the replaced segments if that table is maintained.
        """

        def merge_segments_and_timelines() -> DataFrame | None:
            replaced_segments = (
                self.segments.absorb(changes, history) if self.segments else None
            )
            if self.timelines:
                self.timelines.absorb(changes, self.segments)
            return replaced_segments

        steps = (lambda: self.sessions.absorb(changes), merge_segments_and_timelines)
        return run_concurrently(self.spark, *steps)[-1]

    def forget(self, sessions: DataFrame) -> None:
        """Delete all rows whose `session_id` is in `sessions`, rewriting only affected partitions.

        The sessions table is updated last, so an input derived from it is still complete if the
        call has to be retried.
        """
        keys = Lookup(sessions.select("session_id").distinct(), "session_id")
        run_concurrently(
            self.spark,
            *(partial(table.delete, keys) for table in self.derived_tables()),
        )
        self.sessions.table.delete(keys)

    def derived_tables(self) -> list[Table]:
        """Return the tables other than `sessions` with per-session rows."""
        return [
            published.table
            for published in (self.segments, self.timelines)
            if published
        ]

    def create_views(self, sessions_view: str, segments_view: str) -> None:
        """Create views of sessions and segments that use the JSON field names, like `startTime`."""
        for view, published, json_format in (
            (sessions_view, self.sessions, SESSION_JSON),
            (segments_view, self.segments, SEGMENT_JSON),
        ):
            if published:
                published.table.create_view(view, json_format.keys)

    def preview(self, num_rows: int) -> None:
        """Print each table's name and up to `num_rows` of its rows."""
        for published in filter(None, (self.sessions, self.segments, self.timelines)):
            print(published.table.name)
            published.read().show(num_rows)
