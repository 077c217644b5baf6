"""Track the current number of active sessions per activity and its history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.functions.epoch import FIRST_MS, floor_to, saturating_add
from dwelltrace.plans.ordered import (
    OrderedGroups,
    lead_non_null,
    running_max,
    running_sum,
)
from dwelltrace.plans.scratch import materialize, stored
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.streaming.clock import IdleHeartbeats, drop_heartbeats
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.warehouse import Warehouse

_STEP_COLUMNS = ("session_id", "refresh_ms", "latest", "marked")
_REFRESHES_PER_CHUNK = 65_536


class CurrentActivity:
    """Appends a row to `activity_counts` for each refresh at which an activity's count changes.

    The job runs on arrival time. A session counts toward the activity of its latest event, from the
    refresh that processes one of its events until it is marked as ended or times out. State is kept
    between micro-batches only for sessions that have not timed out, because any event that could
    reactivate a timed-out session is also its latest. An event that arrives after its refresh was
    published is processed in the next one, so published rows are immutable.

    Args:
        warehouse: The warehouse that holds the tables.
        rules: The rules for ending sessions, and the refresh interval.
        disorder_ms: How long a refresh waits for events with out-of-order arrival times.
        wall_clock: Whether to advance time with the wall clock while a live stream is idle.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: SessionRules = DEFAULT_RULES,
        disorder_ms: int = 0,
        wall_clock: bool = False,
    ) -> None:
        self.rules = rules
        self.disorder_ms = disorder_ms
        self.history = warehouse.table(
            "activity_counts",
            "refresh_ms BIGINT, activity_type STRING, active_sessions BIGINT, net_change BIGINT",
            key=["refresh_ms", "activity_type"],
            time="refresh_ms",
        )
        # State from the last two micro-batches, so that the latest one can be retried. A sentinel
        # row with a null session ID records a micro-batch even if its state is empty.
        self._carried = warehouse.table(
            "activity_carried",
            "session_id STRING, refresh_ms BIGINT, "
            "latest STRUCT<ts_ms: BIGINT, seq: BIGINT, activity_type: STRING>, marked BOOLEAN, "
            "refresh_id STRING, generation BIGINT, published_ms BIGINT",
            key=["generation", "session_id", "refresh_ms"],
            time="generation",
        )
        self._wall_clock = wall_clock

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on an arrival-ordered stream of events, with optional heartbeats."""
        heartbeats = IdleHeartbeats(events.sparkSession, schedule, self._wall_clock)
        return heartbeats.start(heartbeats.added_to(events), self.refresh)

    def refresh(self, batch_df: DataFrame, refresh_id: str) -> None:
        """Publish every refresh completed by the arrival times in `batch_df`. Idempotent."""
        prev_state = self._carried.read().where(F.col("refresh_id") != refresh_id)
        generation, since_ms = prev_state.agg(
            F.max("generation"), F.max("published_ms")
        ).first()
        if generation is None:
            generation, since_ms = 0, FIRST_MS
        prev_state = prev_state.where(F.col("generation") == generation)
        watermark_ms = floor_to(
            F.max("received_ms") - self.disorder_ms, self.rules.batch_ms
        )
        until_ms = batch_df.agg(F.greatest(watermark_ms, F.lit(since_ms))).first()[0]

        states = self._steps(
            drop_heartbeats(prev_state), drop_heartbeats(batch_df), since_ms
        )
        with stored(states) as states:
            is_new = F.col("refresh_ms").between(since_ms + 1, until_ms)
            self.history.append_once(
                materialize(self._changes(states).where(is_new)), refresh_id
            )

            is_superseded = (F.col("next_ms") <= until_ms).eqNullSafe(True)
            should_retain = ~is_superseded & (
                F.greatest("refresh_ms", "due_ms") > until_ms
            )
            next_state = (
                states.where(should_retain)
                .select(*_STEP_COLUMNS)
                .unionByName(
                    batch_df.sparkSession.range(1).select(), allowMissingColumns=True
                )
                .withColumn("refresh_id", F.lit(refresh_id))
                .withColumn("generation", F.lit(generation + 1))
                .withColumn("published_ms", F.lit(until_ms))
            )
            self._carried.replace_all(prev_state.unionByName(next_state))

    def counts(self) -> DataFrame:
        """Return the nonzero `active_sessions` per activity, as of the last published refresh."""
        state = self._carried.read()
        now_ms = F.col("published_ms")
        is_active = ~F.col("marked") & ~self.rules.is_idle(now_ms, "latest.ts_ms")
        return (
            state.where(F.col("generation") == state.agg(F.max("generation")).scalar())
            .where((F.col("refresh_ms") <= now_ms) & is_active)
            .groupBy("latest.activity_type")
            .agg(F.count("*").alias("active_sessions"))
        )

    def _steps(
        self, prev_state: DataFrame, events: DataFrame, published_ms: int
    ) -> DataFrame:
        """Return each session's state and expiry time after every refresh in which it has events."""
        rules = self.rules
        updates = events.select(
            "session_id",
            rules.refresh_after(F.greatest("received_ms", F.lit(published_ms))).alias(
                "refresh_ms"
            ),
            F.struct("ts_ms", "seq", "activity_type").alias("latest"),
            rules.is_marker().alias("marked"),
        ).union(prev_state.select(*_STEP_COLUMNS))
        states = updates.groupBy("session_id", "refresh_ms").agg(
            F.max("latest").alias("latest"), F.bool_or("marked").alias("marked")
        )
        overdue_ms = saturating_add("latest.ts_ms", rules.timeout_ms + rules.batch_ms)
        return (
            OrderedGroups.of(
                states, ["session_id"], ["refresh_ms"], sample_from=updates
            )
            .add(latest=running_max("latest"), next_ms=lead_non_null("refresh_ms"))
            .rows.withColumn("due_ms", floor_to(overdue_ms, rules.batch_ms))
        )

    def _changes(self, states: DataFrame) -> DataFrame:
        """Compute a running sum per activity of +1 where an active state starts, -1 where it ends."""
        state_end_ms = F.least("next_ms", "due_ms")
        deltas = (
            states.where(~F.col("marked") & (state_end_ms > F.col("refresh_ms")))
            .select(
                "latest.activity_type",
                F.posexplode(F.array("refresh_ms", state_end_ms)),
            )
            .groupBy("activity_type", F.col("col").alias("refresh_ms"))
            .agg(F.sum(1 - 2 * F.col("pos")).alias("net_change"))
            .where(F.col("net_change") != 0)
        )
        chunk_width_ms = _REFRESHES_PER_CHUNK * self.rules.batch_ms
        ordered_deltas = OrderedGroups.of_distinct(
            deltas, ["activity_type"], "refresh_ms", chunk_width_ms
        )
        return ordered_deltas.add(active_sessions=running_sum("net_change")).rows
