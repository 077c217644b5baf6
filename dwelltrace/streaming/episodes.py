"""User visits and session floods: gap-based episodes that late events can start, extend or merge."""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.functions.epoch import (
    HOUR_MS,
    LAST_MS,
    MINUTE_MS,
    floor_to,
    saturating_add,
)
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.scratch import materialize, materialize_with_totals
from dwelltrace.plans.skew import Lookup, materialize_if_skewed
from dwelltrace.plans.spans import chain_spans
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.partitioning import HEAD_PARTITION
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.table import Table
from dwelltrace.tables.warehouse import Warehouse


class _EpisodeMerger(ABC):
    """Merges spans that share a key and are at most `gap_ms` apart into episodes.

    The spans table is append-only. Both tables have `start_ms`, `end_ms` and `event_count` columns.
    Spans are partitioned by start time, and episodes by end time unless they are recent enough for
    the head partition. No span is longer than the gap or one minute, whichever is greater.
    """

    def __init__(self, spans: Table, episodes: Table, key: str, gap_ms: int) -> None:
        self.gap_ms = gap_ms
        self._spans = spans
        self._episodes = episodes
        self._key = key
        self._reach_ms = gap_ms + max(gap_ms, MINUTE_MS)

    @abstractmethod
    def _chain(self, spans: DataFrame, max_group_size: int) -> DataFrame:
        """Merge `spans` into episodes. No key has more than `max_group_size` spans."""

    def _absorb(self, new_spans: DataFrame, refresh_id: str) -> None:
        """Append new spans and rebuild the episodes they affect. Idempotent."""
        new_spans, batch_stats = materialize_with_totals(
            new_spans, arrived_ms=F.max("received_ms")
        )
        if batch_stats["arrived_ms"] is None:
            return
        span_columns = (self._key, "start_ms", "end_ms", "event_count")
        affected_spans = (
            self._near(new_spans)
            .select(*span_columns)
            .union(new_spans.select(*span_columns))
        )
        affected_spans, _ = run_concurrently(
            new_spans.sparkSession,
            partial(materialize, affected_spans),
            partial(self._spans.append_once, new_spans, refresh_id),
        )
        key_ranges, time_ranges = self._ranges(affected_spans)
        in_range = _overlaps_any_range(F.col("start_ms"), F.col("start_ms"))
        stale_partitions = self._episodes.locate(
            lambda df: key_ranges.attach(df).where(in_range), time_ranges
        )
        partitions = {HEAD_PARTITION, *stale_partitions}

        spans = key_ranges.attach(self._spans.read_within(time_ranges)).where(in_range)
        unchanged_episodes = key_ranges.attach(
            self._episodes.read(partitions), "left"
        ).where(~in_range)
        is_recent = (
            F.col("end_ms")
            >= (batch_stats["arrived_ms"] - self._reach_ms) // HOUR_MS * HOUR_MS
        )
        max_events_per_key = key_ranges.totals["most_events"]
        with materialize_if_skewed(
            spans.select(*self._spans.columns), max_events_per_key
        ) as spans:
            rebuilt_episodes = self._chain(spans, max_events_per_key)
            self._episodes.rewrite(
                partitions, unchanged_episodes, rebuilt_episodes, head=is_recent
            )

    def _near(self, spans: DataFrame) -> DataFrame:
        """Return the stored episodes within `gap_ms` of any time range of their key's `spans`."""
        key_ranges, time_ranges = self._ranges(spans)
        time_ranges, periods = (
            time_ranges.widened(self.gap_ms, self.gap_ms),
            self._spans.periods(),
        )
        end_ranges = TimeRanges(
            (low, self._latest_end(high, periods)) for low, high in time_ranges.bounds
        )
        overlaps = time_ranges.any(
            lambda low, high: (F.col("end_ms") >= low) & (F.col("start_ms") <= high)
        )
        is_within_gap = _overlaps_any_range(
            saturating_add("start_ms", -self.gap_ms),
            saturating_add("end_ms", self.gap_ms),
        )
        return key_ranges.attach(
            self._episodes.read_within(end_ranges).where(overlaps)
        ).where(is_within_gap)

    def _latest_end(self, time_ms: int, periods: list[int]) -> int:
        """Return an upper bound on the end time of an episode that has started by `time_ms`.

        An episode can only continue until it reaches a period without spans.
        """
        partitioning = self._spans.partitioning
        for period in periods:
            if period <= partitioning.at(time_ms + self._reach_ms):
                time_ms = max(time_ms, partitioning.clip(period)[1])
        return time_ms + self._reach_ms

    def _ranges(self, spans: DataFrame) -> tuple[Lookup, TimeRanges]:
        """Return each key's per-period span bounds (`lows`, `highs`) and the ranges covering all."""
        period_bounds = F.struct(
            F.min("start_ms").alias("low"), F.max("end_ms").alias("high")
        )
        key_ranges = (
            spans.groupBy(self._key, self._spans.partitioning.of("start_ms"))
            .agg(period_bounds.alias("ends"), F.sum("event_count").alias("events"))
            .groupBy(self._key)
            .agg(F.collect_list("ends").alias("ends"), F.sum("events").alias("events"))
            .selectExpr(self._key, "ends.low AS lows", "ends.high AS highs", "events")
        )
        key_ranges = Lookup(key_ranges, self._key, most_events=F.max("events"))
        bounds = key_ranges.rows.select(F.inline(F.arrays_zip("lows", "highs")))
        return key_ranges, TimeRanges.covering(bounds, "lows", "highs")


def _overlaps_any_range(start_ms: Column, end_ms: Column) -> Column:
    """Return whether a span overlaps any range in `lows` and `highs`; false if there are none."""
    overlaps = F.zip_with(
        "lows", "highs", lambda low, high: (end_ms >= low) & (start_ms <= high)
    )
    return F.array_contains(overlaps, True).eqNullSafe(True)


def _end_of_minute(time_col: str) -> Column:
    """Return the start of the next minute, or `LAST_MS` on overflow."""
    remaining_ms = MINUTE_MS - F.pmod(time_col, F.lit(MINUTE_MS))
    return F.coalesce(F.try_add(time_col, remaining_ms), F.lit(LAST_MS))


class UserVisits(_EpisodeMerger):
    """Maintains the `visits` table: each user's events, split at gaps longer than `gap_ms`."""

    def __init__(self, warehouse: Warehouse, gap_ms: int = 30 * MINUTE_MS) -> None:
        base_schema = (
            "user_id STRING, start_ms BIGINT, end_ms BIGINT, event_count BIGINT"
        )
        spans = warehouse.table(
            "visit_spans",
            f"{base_schema}, session_id STRING, refresh_id STRING",
            key=["refresh_id", "user_id", "session_id", "start_ms"],
            time="start_ms",
        )
        self.visits = warehouse.table(
            "visits",
            f"{base_schema}, session_count BIGINT",
            key=["user_id", "start_ms"],
            time="end_ms",
        )
        super().__init__(spans, self.visits, "user_id", gap_ms)

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on a stream of events."""
        return schedule.start(events, self.refresh)

    def refresh(self, events: DataFrame, refresh_id: str) -> None:
        """Merge `events` into their users' visits. Idempotent.

        No gap within a time bucket of width `gap_ms` can split a visit, so a session's events in
        each bucket are pre-aggregated into a single span.
        """
        spans = (
            events.dropna(subset="user_id")
            .groupBy(
                "user_id", "session_id", floor_to("ts_ms", self.gap_ms).alias("slot_ms")
            )
            .agg(
                F.min("ts_ms").alias("start_ms"),
                F.max("ts_ms").alias("end_ms"),
                F.count("*").alias("event_count"),
                F.max("received_ms").alias("received_ms"),
                F.lit(refresh_id).alias("refresh_id"),
            )
        )
        self._absorb(spans, refresh_id)

    def _chain(self, spans: DataFrame, max_group_size: int) -> DataFrame:
        tiebreakers = ["session_id", "refresh_id"]
        chained = chain_spans(
            spans, "user_id", self.gap_ms, tiebreakers, max_group_size
        )
        return chained.groupBy("user_id", "chain_no").agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("event_count").alias("event_count"),
            F.count_distinct("session_id").alias("session_count"),
        )


class FloodAlerts(_EpisodeMerger):
    """Maintains the `flood_alerts` table: consecutive minutes with too many events from a session.

    A stateful aggregation counts each session's events per minute and emits only the minutes with
    at least `threshold` events. It uses no watermark, because a single producer with a clock years
    ahead would advance the watermark past all valid events.
    """

    def __init__(self, warehouse: Warehouse, threshold: int = 20) -> None:
        self.threshold = threshold
        base_schema = "session_id STRING, start_ms BIGINT, end_ms BIGINT"
        running_counts = warehouse.table(
            "flood_minutes",
            f"{base_schema}, event_count BIGINT",
            key=["start_ms", "session_id", "event_count"],
            time="start_ms",
        )
        self.alerts = warehouse.table(
            "flood_alerts",
            f"{base_schema}, minute_count BIGINT, event_count BIGINT, peak_events BIGINT",
            key=["session_id", "start_ms"],
            time="end_ms",
        )
        super().__init__(running_counts, self.alerts, "session_id", gap_ms=0)

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on a stream of events."""
        flood_minutes = (
            events.groupBy("session_id", floor_to("ts_ms", MINUTE_MS).alias("start_ms"))
            .agg(
                F.count("*").alias("event_count"),
                F.max("received_ms").alias("received_ms"),
            )
            .where(F.col("event_count") >= self.threshold)
            .withColumn("end_ms", _end_of_minute("start_ms"))
        )
        return schedule.start(flood_minutes, self._absorb, mode="update")

    def _chain(self, spans: DataFrame, max_group_size: int) -> DataFrame:
        minute_counts = spans.groupBy("session_id", "start_ms", "end_ms").agg(
            F.max("event_count").alias("event_count")
        )
        chained = chain_spans(
            minute_counts, "session_id", self.gap_ms, largest_group=max_group_size
        )
        return chained.groupBy("session_id", "chain_no").agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.count("*").alias("minute_count"),
            F.sum("event_count").alias("event_count"),
            F.max("event_count").alias("peak_events"),
        )
