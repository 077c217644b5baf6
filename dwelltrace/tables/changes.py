"""The session changes in one refresh, computed once and shared by all downstream tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dwelltrace.plans.skew import Lookup
from dwelltrace.tables.partitioning import PeriodPartitioning
from dwelltrace.tables.ranges import TimeRanges


def is_late() -> Column:
    """Return whether a changed session has a new event at or before its previous end time."""
    return F.col("since_ms") <= F.col("previous_end_ms")


class SessionChanges(Lookup):
    """The updated row for each session that received events or timed out in a refresh.

    Each row has the columns of the sessions table plus `new_events` (the number of new events),
    `since_ms` (their earliest timestamp), `tail_rows` (an upper bound on the rows needed to rebuild
    the session from there) and `cut_ms` (segments that end before it are unchanged). All four are
    null for a session that only timed out.

    Attributes:
        events: The new events.
        recent_ms: Rows at or after this time belong in the tables' head partitions.
        refresh_id: The ID of the refresh.
        settled_periods: The non-head partitions that contain the sessions' stored rows.
        longest_tail: The maximum `tail_rows` among existing sessions.
        longest_new: The maximum `tail_rows` among new sessions.
    """

    def __init__(
        self,
        rows: DataFrame,
        events: DataFrame,
        periods: PeriodPartitioning,
        recent_ms: int,
        refresh_id: str,
    ) -> None:
        is_new = F.col("previous_end_ms").isNull()
        tail_rows = F.when(is_late(), 2 * F.col("event_count")).otherwise(
            F.col("new_events") + 1
        )
        cut_ms = F.when(
            F.col("since_ms").isNotNull(), F.least("since_ms", "previous_end_ms")
        )
        super().__init__(
            rows.withColumns({"cut_ms": cut_ms, "tail_rows": tail_rows}),
            "session_id",
            settled_periods=F.collect_set("settled_period"),
            longest_tail=F.max(F.when(~is_new, tail_rows)),
            longest_new=F.max(F.when(is_new, tail_rows)),
        )
        self._periods = periods
        self.events = events
        self.recent_ms = recent_ms
        self.refresh_id = refresh_id
        self.settled_periods: list[int] = self.totals["settled_periods"]
        self.longest_tail: int = self.totals["longest_tail"] or 0
        self.longest_new: int = self.totals["longest_new"] or 0

    def with_events(self, *columns: Column | str) -> Lookup:
        """Return a lookup of the given columns for sessions with new events."""
        return self.select(*columns, where="since_ms IS NOT NULL")

    @cached_property
    def continued(self) -> Lookup:
        """The range to rebuild for each existing session with new events, ending at `last_ms`."""
        rows = self.rows.dropna(subset=["since_ms", "previous_end_ms"])
        time_columns = ("since_ms", "cut_ms", "previous_end_ms", "end_ms AS last_ms")
        return Lookup(
            rows.selectExpr("session_id", "tail_rows", *time_columns), "session_id"
        )

    @cached_property
    def tail_times(self) -> TimeRanges:
        """Time ranges covering all events from `cut_ms` onward in sessions with new events."""
        return TimeRanges(
            self._periods.clip(row.period, *row.tail) for row in self._per_period
        )

    @cached_property
    def late_times(self) -> TimeRanges:
        """Time ranges covering existing events at or after a new event of the same session."""
        late_periods = (row for row in self._per_period if None not in row.late)
        return TimeRanges(
            self._periods.clip(row.period, *row.late) for row in late_periods
        )

    @cached_property
    def _per_period(self) -> list[Row]:
        """The bounds of `tail_times` and `late_times` for each period."""
        if not (self.longest_tail or self.longest_new):
            return []
        overlaps_history = is_late() & (
            F.col("period") <= self._periods.of("previous_end_ms")
        )
        low_ms, high_ms = (
            F.when(overlaps_history, F.col(name))
            for name in ("since_ms", "previous_end_ms")
        )
        return (
            self.rows.where("since_ms IS NOT NULL")
            .withColumn("period", F.explode("periods"))
            .where(F.col("period") >= self._periods.of("cut_ms"))
            .groupBy("period")
            .agg(
                F.array(F.min("cut_ms"), F.max("end_ms")).alias("tail"),
                F.array(F.min(low_ms), F.max(high_ms)).alias("late"),
            )
            .collect()
        )
