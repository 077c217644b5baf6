"""The `sessions` table, which stores one row per session, including its incremental state."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace import schemas
from dwelltrace.operators.sessions import combine_states, aggregate_partial_states
from dwelltrace.plans.skew import Lookup
from dwelltrace.rules import DEFAULT_RULES, ENDED, SessionRules
from dwelltrace.tables.changes import SessionChanges
from dwelltrace.tables.partitioning import HEAD_PARTITION
from dwelltrace.tables.warehouse import Warehouse

_SCHEMA = (
    f"{schemas.SESSION}, event_count BIGINT, batch_id BIGINT, first_seq BIGINT, "
    "marker_batch_id BIGINT, periods ARRAY<BIGINT>, refresh_id STRING, previous_end_ms BIGINT"
)
_MIN_BATCH_ID = -(2**63)


def is_open(recent_ms: int) -> Column:
    """Return a predicate for active or recently ended sessions, which go in the head partition."""
    return (F.col("status") != ENDED) | (F.col("end_ms") >= recent_ms)


class SessionsTable:
    """Sessions partitioned by last event time, with open ones stored in the head partition.

    In addition to the public columns and those from `aggregate_session_states`, each row stores:
        periods: The periods in which the session has events. Its rows in the other tables are in
            these partitions, so a refresh does not have to scan for them.
        refresh_id: The ID of the last refresh that changed the session.
        previous_end_ms: The session's `end_ms` before that refresh, or null if it was new.
    """

    def __init__(
        self, warehouse: Warehouse, rules: SessionRules = DEFAULT_RULES
    ) -> None:
        self.table = warehouse.table(
            "sessions", _SCHEMA, key=["session_id"], time="end_ms"
        )
        self.rules = rules
        self._periods = warehouse.periods
        self._last_writer = self.table.location / "_last_writer"

    def read(self, *extra_columns: str) -> DataFrame:
        """Read the table's public columns plus any `extra_columns`, such as `event_count`."""
        return self.table.read().select(*schemas.SESSION_COLUMNS, *extra_columns)

    def last_refresh_id(self) -> str:
        """Return the ID of the refresh that started the last write; empty for any other writer."""
        return "".join(
            unquote(name.removeprefix("id-")) for name in self._last_writer.names()
        )

    def note_writer(self, refresh_id: str = "") -> None:
        """Set `last_refresh_id`, stored as an empty directory's name so that updates are atomic."""
        marker = f"id-{quote(refresh_id, safe='')}"
        existing = self._last_writer.names()
        if not existing:
            (self._last_writer / marker).make_folder()
        elif existing != [marker]:
            (self._last_writer / existing[0]).move_to(self._last_writer / marker)

    def rows_of(
        self, events: DataFrame, clock_ms: int, stored: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate `events` into session rows, with their status as of `clock_ms`.

        If `stored` has a `status` for a session, it overrides that session's end markers.
        """
        states = self._states(events)
        if stored is not None:
            end_flags = stored.select(
                "session_id", (F.col("status") == ENDED).alias("has_ended")
            )
            states = states.join(end_flags, "session_id", "left")
            states = states.withColumn("marked", F.coalesce("has_ended", "marked"))
        return _to_initial_state(
            states.withColumn("status", self.rules.status(clock_ms))
        )

    def rebuild(
        self, events: DataFrame, clock_ms: int, stored: DataFrame | None = None
    ) -> None:
        """Overwrite the table with the result of `rows_of` for the same arguments."""
        self.note_writer()
        head = is_open(self.rules.recent_from(clock_ms))
        self.table.replace_all(self.rows_of(events, clock_ms, stored), head)

    def replace_all(self, sessions: DataFrame) -> None:
        """Overwrite the table with precomputed sessions whose events are not stored or counted."""
        self.note_writer()
        periods = F.array(self._periods.of("end_ms"))
        sessions = sessions.withColumns({"event_count": F.lit(0), "periods": periods})
        self.table.replace_all(
            _to_initial_state(sessions), head=F.col("status") != ENDED
        )

    def changes(
        self,
        events: DataFrame,
        clock_ms: int,
        refresh_id: str,
        sightings: DataFrame | None = None,
    ) -> SessionChanges:
        """Return the sessions that `events` create, extend or reopen, or that expire by `clock_ms`.

        `refresh_id` identifies this batch of events. If the batch was already applied, as when
        retrying after a failure, the same changes are returned and no event is counted twice.

        Settled sessions (those outside the head partition) are read only if some events match no
        open session. In that case, `sightings` from a `SessionRegistry` identify which sessions
        are new and which periods contain the rest.
        """
        incoming = Lookup(self._states(events), "session_id")
        new_states = incoming.rows.selectExpr(
            "*", "start_ms AS since_ms", "event_count AS new_events"
        )
        is_replay = F.col("refresh_id") == refresh_id
        settled = self.table.read(
            self._periods_to_search(incoming, refresh_id, sightings)
        )
        settled = settled.withColumn("settled_period", self._periods.of("end_ms"))
        candidates = settled.unionByName(
            self.table.read([HEAD_PARTITION]), allowMissingColumns=True
        )
        stored = (
            incoming.select(F.lit(True).alias("has_events"))
            .attach_to_few(candidates, "left", has_hot_keys=False)
            .where(F.col("has_events") | is_replay | self.rules.expires(clock_ms))
        )
        previous_end = F.when(is_replay, F.col("previous_end_ms")).otherwise(
            F.col("end_ms")
        )
        stored = stored.withColumn("previous_end_ms", previous_end)

        # Each session has at most two rows here: its stored state and the state of its new events.
        merged = combine_states(
            stored.unionByName(new_states, allowMissingColumns=True),
            periods=F.array_distinct(F.flatten(F.collect_list("periods"))),
            counted=F.max(F.when(is_replay, F.col("event_count"))),
            settled_period=F.max("settled_period"),
            **{
                name: F.max(name)
                for name in ("previous_end_ms", "since_ms", "new_events")
            },
        )
        final_cols = {
            "event_count": F.coalesce("counted", "event_count"),
            "status": self.rules.status(clock_ms),
            "refresh_id": F.lit(refresh_id),
        }
        recent_ms = self.rules.recent_from(clock_ms)
        updated = merged.withColumns(final_cols)
        return SessionChanges(updated, events, self._periods, recent_ms, refresh_id)

    def absorb(self, changes: SessionChanges) -> None:
        """Upsert the changed sessions."""
        if changes.is_empty:
            return
        self.note_writer(changes.refresh_id)
        partitions = {HEAD_PARTITION, *changes.settled_periods}
        retained = changes.attach_to_few(
            self.table.read(partitions), "left_anti", has_hot_keys=False
        )
        self.table.rewrite(
            partitions, retained, changes.rows, head=is_open(changes.recent_ms)
        )

    def _periods_to_search(
        self, incoming: Lookup, refresh_id: str, sightings: DataFrame | None
    ) -> list[int]:
        periods = self.table.periods()
        if not periods or refresh_id == self.last_refresh_id():
            return periods
        if incoming.is_empty:
            return []
        unmatched = incoming.rows.join(
            self.table.read([HEAD_PARTITION]), "session_id", "left_anti"
        )
        if sightings is None:
            return periods if unmatched.count() else []
        previously_seen = unmatched.join(sightings, "session_id").where(
            "times_seen > event_count"
        )
        seen_periods = previously_seen.select(F.explode("seen_in").alias("period"))
        return seen_periods.agg(F.collect_set("period")).first()[0]

    def _states(self, events: DataFrame) -> DataFrame:
        partials = aggregate_partial_states(
            events, self.rules, self._periods.of("ts_ms").alias("period")
        )
        return combine_states(partials, periods=F.collect_set("period"))


def _to_initial_state(sessions: DataFrame) -> DataFrame:
    """Initialize the state columns so that any event ingested later is treated as newer."""
    state_cols = {
        "event_count": F.col("event_count").cast("long"),
        "batch_id": F.lit(_MIN_BATCH_ID),
        "first_seq": F.lit(None).cast("long"),
        "marker_batch_id": F.lit(None).cast("long"),
        "refresh_id": F.lit(None).cast("string"),
        "previous_end_ms": F.lit(None).cast("long"),
    }
    return sessions.withColumns(state_cols)
