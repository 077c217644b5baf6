"""Exact counts of events, sessions and users per activity over sliding event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.functions.epoch import MINUTE_MS, floor_to, saturating_add
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.skew import Lookup, get_bounded_task_count
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.warehouse import Warehouse

_WINDOW_KEY = ("window_start_ms", "activity_type")
_VISITOR_KEY = ("refresh_id", "step_ms", "activity_type", "session_id", "user_id")


class ActivityWindows:
    """Maintains the `activity_windows` table, however late events arrive.

    Distinct counts are not additive, and a watermark would drop late events. Each refresh therefore
    records the sessions and users seen per slide interval, and recomputes the affected windows from
    those records. Windows near the latest arrival are stored in the head partition. Windows whose
    start would underflow a 64-bit timestamp are merged into one that starts at the minimum value.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        length_ms: int = 10 * MINUTE_MS,
        slide_ms: int = 5 * MINUTE_MS,
    ) -> None:
        if slide_ms <= 0 or length_ms <= 0 or length_ms % slide_ms:
            raise ValueError("length_ms must be a positive multiple of slide_ms")
        self.length_ms = length_ms
        self.slide_ms = slide_ms
        self.visitors = warehouse.table(
            "activity_visitors",
            "refresh_id STRING, step_ms BIGINT, activity_type STRING, session_id STRING, "
            "user_id STRING, event_count BIGINT",
            key=_VISITOR_KEY,
            time="step_ms",
        )
        self.windows = warehouse.table(
            "activity_windows",
            "window_start_ms BIGINT, activity_type STRING, event_count BIGINT, "
            "session_count BIGINT, user_count BIGINT",
            key=_WINDOW_KEY,
            time="window_start_ms",
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the query on a stream of events."""
        return schedule.start(events, self.refresh)

    def refresh(self, events: DataFrame, refresh_id: str) -> None:
        """Recompute the windows affected by `events`. Idempotent for a given `refresh_id`."""
        step_ms = floor_to("ts_ms", self.slide_ms)
        events = events.withColumns(
            {"refresh_id": F.lit(refresh_id), "step_ms": step_ms}
        )
        batch_visitors = events.groupBy(*_VISITOR_KEY).agg(
            F.count("*").alias("event_count")
        )
        _, affected_windows = run_concurrently(
            events.sparkSession,
            lambda: self.visitors.append_once(batch_visitors, refresh_id),
            lambda: self._touched_windows(events),
        )
        if affected_windows.is_empty:
            return

        start_ranges = TimeRanges.covering(affected_windows.rows, "window_start_ms")
        visitors = self.visitors.read_within(
            start_ranges.widened(0, self.length_ms - 1)
        )
        counts = affected_windows.attach(
            self._counted(visitors, affected_windows), "left_semi", has_hot_keys=False
        )
        recent_ms = (
            affected_windows.totals["arrived_ms"] // self.length_ms - 2
        ) * self.length_ms
        self.windows.replace(
            affected_windows,
            counts,
            F.col("window_start_ms") >= recent_ms,
            start_ranges,
        )

    def _counted(self, visitors: DataFrame, affected_windows: Lookup) -> DataFrame:
        """Compute the counts for `affected_windows`; the result may include other windows.

        Each distinct session and user in a window adds a row to a task's aggregation state. Rows
        are repartitioned before aggregation, across enough tasks to bound the state per task.
        """
        window_rows = affected_windows.narrow(self._in_windows(visitors))
        ids = F.posexplode(F.array("session_id", "user_id")).alias("is_user", "id")
        id_rows = window_rows.select(*_WINDOW_KEY, "event_count", ids).where(
            "is_user = 0 OR id IS NOT NULL"
        )
        group_key = (*_WINDOW_KEY, "is_user", "id")
        is_session = F.col("is_user") == 0
        return (
            id_rows.repartition(
                get_bounded_task_count(
                    window_rows.sparkSession, 2 * window_rows.count()
                ),
                *group_key,
            )
            .groupBy(*group_key)
            .agg(F.sum("event_count").alias("event_count"))
            .groupBy(*_WINDOW_KEY)
            .agg(
                F.sum(F.when(is_session, F.col("event_count"))).alias("event_count"),
                F.count(F.when(is_session, F.col("id"))).alias("session_count"),
                F.count(F.when(~is_session, F.col("id"))).alias("user_count"),
            )
        )

    def _touched_windows(self, events: DataFrame) -> Lookup:
        windows = self._in_windows(events).groupBy(*_WINDOW_KEY)
        windows = windows.agg(F.max("received_ms").alias("received_ms"))
        return Lookup(windows, *_WINDOW_KEY, arrived_ms=F.max("received_ms"))

    def _in_windows(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per window that contains its `step_ms`."""
        offsets = range(0, self.length_ms, self.slide_ms)
        starts = F.array_distinct(
            F.array(*(saturating_add("step_ms", -offset) for offset in offsets))
        )
        return df.withColumn("window_start_ms", F.explode(starts))
