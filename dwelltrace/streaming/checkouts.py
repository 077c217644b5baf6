"""Match each checkout to the next purchase in its session and report abandoned checkouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace import schemas
from dwelltrace.functions.epoch import HOUR_MS, MINUTE_MS, saturating_add
from dwelltrace.operators.segments import group_events_by_session
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.ordered import lead_non_null
from dwelltrace.plans.skew import Lookup
from dwelltrace.streaming.clock import with_heartbeats, now_ms, drop_heartbeats
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.partitioning import HEAD_PARTITION
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.warehouse import Warehouse


class CheckoutOutcomes:
    """Maintains the `checkout_outcomes` table, correcting it when a purchase arrives late.

    A checkout is 'purchased' if the session's next purchase occurs within the `patience_ms`
    timeout. Otherwise it is 'pending' until the timeout elapses, and then 'abandoned'. `clock_ms`
    fixes the current time, which defaults to the wall clock. Pending checkouts are stored in the
    table's head partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        patience_ms: int = 30 * MINUTE_MS,
        clock_ms: int | None = None,
        checkout: str = "checkout",
        purchase: str = "purchase",
    ) -> None:
        self.patience_ms = patience_ms
        self.clock_ms = clock_ms
        self.checkout = checkout
        self.purchase = purchase
        self.steps = warehouse.table(
            "checkout_steps", schemas.EVENT, key=["seq"], time="ts_ms"
        )
        self.outcomes = warehouse.table(
            "checkout_outcomes",
            "seq BIGINT, session_id STRING, user_id STRING, checkout_ms BIGINT, "
            "purchase_ms BIGINT, outcome STRING",
            key=["seq"],
            time="checkout_ms",
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on a stream of events."""
        funnel_events = events.where(
            F.col("activity_type").isin(self.checkout, self.purchase)
        )
        return schedule.start(
            with_heartbeats(funnel_events, self.clock_ms), self._refresh
        )

    def _refresh(self, batch_df: DataFrame, _refresh_id: str) -> None:
        """Recompute outcomes for checkouts that are overdue or that the batch adds or may complete."""
        clock_ms, batch_df = now_ms(self.clock_ms), drop_heartbeats(batch_df)
        _, affected_sessions = run_concurrently(
            batch_df.sparkSession,
            lambda: self.steps.insert_missing(batch_df),
            lambda: self._touched_sessions(batch_df, clock_ms),
        )
        if affected_sessions.is_empty:
            return

        time_ranges = TimeRanges.covering(affected_sessions.rows, "from_ms", "to_ms")
        candidate_events = self.steps.read_within(
            time_ranges.widened(0, self.patience_ms)
        )
        updates = self._judge(
            affected_sessions.attach(candidate_events, "left_semi"), clock_ms
        )
        updates = Lookup(updates.where(time_ranges.hold("checkout_ms")), "seq")
        head_cutoff_ms = (clock_ms - self.patience_ms) // HOUR_MS * HOUR_MS
        self.outcomes.replace(
            updates, updates.rows, F.col("checkout_ms") >= head_cutoff_ms, time_ranges
        )

    def _touched_sessions(self, funnel_events: DataFrame, clock_ms: int) -> Lookup:
        """Return the sessions whose checkouts between `from_ms` and `to_ms` may change."""
        overdue = self.outcomes.read([HEAD_PARTITION]).where(
            (F.col("outcome") == "pending") & self._is_overdue(clock_ms)
        )
        session_ranges = (
            funnel_events.select(
                "session_id", saturating_add("ts_ms", -self.patience_ms), "ts_ms"
            )
            .union(overdue.select("session_id", "checkout_ms", "checkout_ms"))
            .toDF("session_id", "from_ms", "to_ms")
            .groupBy(
                "session_id", self.outcomes.partitioning.of("to_ms").alias("period")
            )
            .agg(F.min("from_ms").alias("from_ms"), F.max("to_ms").alias("to_ms"))
        )
        return Lookup(session_ranges, "session_id")

    def _judge(self, funnel_events: DataFrame, clock_ms: int) -> DataFrame:
        """Classify each checkout by its next purchase, in one ordered pass without a self-join."""
        purchase_ms = F.when(F.col("activity_type") == self.purchase, F.col("ts_ms"))
        is_within_timeout = F.try_subtract("next_ms", "checkout_ms") <= self.patience_ms
        outcome = F.when(is_within_timeout, "purchased").when(
            self._is_overdue(clock_ms), "abandoned"
        )
        return (
            group_events_by_session(funnel_events)
            .add(next_ms=lead_non_null(purchase_ms))
            .rows.where(F.col("activity_type") == self.checkout)
            .withColumnRenamed("ts_ms", "checkout_ms")
            .withColumn("purchase_ms", F.when(is_within_timeout, F.col("next_ms")))
            .withColumn("outcome", outcome.otherwise("pending"))
        )

    def _is_overdue(self, clock_ms: int) -> Column:
        return F.col("checkout_ms") < clock_ms - self.patience_ms
