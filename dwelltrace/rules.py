"""Rules that determine when a session has ended."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import MINUTE_MS, floor_div, floor_to

ACTIVE = "active"
ENDED = "end"

_GRACE_PERIOD_MS = 5 * MINUTE_MS


@dataclass(frozen=True)
class SessionRules:
    """Configuration for when sessions end and how often their state is refreshed.

    Producers assign session ids, so these rules only affect a session's status. They never split
    a session, and a later batch of events can reactivate an ended one.

    Attributes:
        timeout_ms: A session ends once the clock is more than this past its last event time.
        end_activity: The activity type a producer sends to end a session explicitly.
        batch_ms: Events that arrive in one epoch-aligned window of this length form a batch.
    """

    timeout_ms: int = 60_000
    end_activity: str = "end"
    batch_ms: int = 5_000

    def __post_init__(self) -> None:
        if self.timeout_ms < 0:
            raise ValueError(f"timeout_ms must not be negative, got {self.timeout_ms}")
        if self.batch_ms <= 0:
            raise ValueError(f"batch_ms must be positive, got {self.batch_ms}")

    def is_marker(self, activity_col: str = "activity_type") -> Column:
        """Return whether `activity_col` holds the end marker."""
        return F.col(activity_col) == self.end_activity

    def is_idle(self, clock_ms: Column | int, end_col: str = "end_ms") -> Column:
        """Return whether the timeout has elapsed. Invalid event times cannot cause an overflow."""
        return F.col(end_col) < clock_ms - self.timeout_ms

    def end_reason(
        self,
        clock_ms: Column | int,
        marked_col: str = "marked",
        end_col: str = "end_ms",
    ) -> Column:
        """Return 'marker' or 'timeout' for an ended session, or null for an active one."""
        return F.when(F.col(marked_col), "marker").when(
            self.is_idle(clock_ms, end_col), "timeout"
        )

    def status(self, clock_ms: Column | int) -> Column:
        """Derive the session status from the `marked` and `end_ms` columns."""
        return F.when(F.col("marked") | self.is_idle(clock_ms), ENDED).otherwise(ACTIVE)

    def expires(self, clock_ms: Column | int) -> Column:
        """Return whether a stored session has timed out but its `status` is not yet ended."""
        return (F.col("status") != ENDED) & self.is_idle(clock_ms)

    def expired_status(self, clock_ms: Column | int) -> Column:
        """Return the stored `status` as of `clock_ms`: idle sessions end, others are unchanged."""
        return F.when(self.is_idle(clock_ms), ENDED).otherwise(F.col("status"))

    def recent_from(self, clock_ms: int) -> int:
        """Return the time from which rows are likely to change: shortly before the timeout cutoff.

        It advances in five-minute steps so that older rows are written to a few large files.
        """
        return (
            (clock_ms - self.timeout_ms - MINUTE_MS)
            // _GRACE_PERIOD_MS
            * _GRACE_PERIOD_MS
        )

    def batch_id(self, received_ms: Column | str = "received_ms") -> Column:
        """Return the id of the batch in which an event arrived."""
        return floor_div(received_ms, self.batch_ms)

    def refresh_after(self, time_ms: Column | str) -> Column:
        """Return the first refresh time strictly after `time_ms`, with one refresh per batch."""
        return floor_to(time_ms, self.batch_ms) + self.batch_ms


DEFAULT_RULES = SessionRules()
