"""The tracking job: a single stream maintains the sessions, segments and timelines tables.

The tables are the job's state. A refresh rewrites their head partitions, which hold the open
sessions, and locates other sessions through a session ID registry, so its cost scales with the
micro-batch rather than the history. Each refresh also records its events in the `journal` table,
so that arbitrarily late events can be merged in event-time order.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace import schemas
from dwelltrace.functions.barrier import with_shuffle_barrier
from dwelltrace.operators.decode import decode_messages
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.sources.broker import subscribe
from dwelltrace.streaming.clock import with_heartbeats, now_ms, drop_heartbeats
from dwelltrace.streaming.register import SessionRegistry
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.changes import SessionChanges
from dwelltrace.tables.published import DEFAULT_TABLES, PublishedTables
from dwelltrace.tables.table import Table
from dwelltrace.tables.warehouse import Warehouse

# The archive and the broker assign sequence numbers independently, so `seq` alone cannot
# distinguish a redelivery from a different event.
_DELIVERY_KEY = ("seq", "received_ms", "session_id")


class SessionTracker(PublishedTables):
    """Maintains the published tables from a stream.

    Args:
        warehouse: The warehouse that stores the tables.
        tables: The tables to maintain; see `PublishedTables`.
        rules: The rules that determine when sessions end.
        clock_ms: A fixed time for evaluating idle timeouts, instead of the wall clock.
        preview_rows: The number of rows to print from each table after a refresh.
        drop_redeliveries: Whether to deduplicate broker redeliveries against the journal.
            Redeliveries would inflate a session's `event_count`, but affect nothing else.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tables: Collection[str] = DEFAULT_TABLES,
        rules: SessionRules = DEFAULT_RULES,
        clock_ms: int | None = None,
        preview_rows: int = 0,
        drop_redeliveries: bool = False,
    ) -> None:
        super().__init__(warehouse, tables, rules)
        self.clock_ms = clock_ms
        self.preview_rows = preview_rows
        self.drop_redeliveries = drop_redeliveries
        self.journal = warehouse.table(
            "journal",
            f"{schemas.EVENT}, refresh_id STRING",
            key=_DELIVERY_KEY,
            time="ts_ms",
        )

    def seed(self, events: DataFrame, stored_sessions: DataFrame | None = None) -> None:
        """Backfill the tables and the journal from historical events before starting a stream."""
        steps = [lambda: self.rebuild(events, now_ms(self.clock_ms), stored_sessions)]
        if self.segments:
            entries = events.withColumn("refresh_id", F.lit(None).cast("string"))
            steps.append(lambda: self.journal.replace_all(entries))
        run_concurrently(self.spark, *steps)

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of decoded events."""
        registry = SessionRegistry(self.sessions, schedule)

        def process_batch(batch: DataFrame, refresh_id: str) -> None:
            # Materialize the cache first, or concurrent steps would each recompute the batch. The
            # registry also needs the batch evaluated when the tables have already applied it.
            batch.count()
            self.refresh(
                batch.select(*events.columns), refresh_id, registry.sightings_in(batch)
            )

        stream = with_heartbeats(registry.added_to(events), self.clock_ms)
        return schedule.start(stream, process_batch, mode="update")

    def start_on_messages(
        self,
        messages: DataFrame,
        schedule: Schedule,
        topics: Sequence[str] | None = None,
    ) -> StreamingQuery:
        """Start the query on raw messages from the given topics, dropping invalid messages."""
        events = decode_messages(subscribe(messages, topics), self.rules)
        return self.start(with_shuffle_barrier(events), schedule)

    def refresh(
        self, events: DataFrame, refresh_id: str, seen_sessions: DataFrame | None = None
    ) -> None:
        """Apply a micro-batch to all tables. The last refresh is safe to retry, even if it failed.

        If it was already applied to every table, a retry only ends sessions that timed out since.
        """
        finished_id = f"{refresh_id}/finished"
        if self.sessions.last_refresh_id() == finished_id:
            events, refresh_id = events.limit(0), finished_id
        changes = self._record(drop_heartbeats(events), refresh_id, seen_sessions)
        self.absorb(changes, self.journal.read_within)
        if not changes.is_empty:
            self.sessions.note_writer(finished_id)
        if self.preview_rows:
            self.preview(self.preview_rows)

    def derived_tables(self) -> list[Table]:
        """Return the tables other than `sessions` with per-session rows, including the journal."""
        return [*super().derived_tables(), self.journal]

    def _record(
        self, events: DataFrame, refresh_id: str, seen_sessions: DataFrame | None
    ) -> SessionChanges:
        """Write events to the journal, if needed, and compute the resulting session changes."""
        entries = events.withColumn("refresh_id", F.lit(refresh_id))
        steps = []
        if self.drop_redeliveries:
            events = self.journal.insert_missing(entries).where(
                F.col("refresh_id") == refresh_id
            )
        elif self.segments:
            steps.append(lambda: self.journal.append_distinct(entries))
        clock_ms = now_ms(self.clock_ms)
        steps.append(
            lambda: self.sessions.changes(events, clock_ms, refresh_id, seen_sessions)
        )
        return run_concurrently(self.spark, *steps)[-1]
