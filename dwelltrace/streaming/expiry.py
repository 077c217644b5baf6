"""Emit expiry notices for idle sessions, based on arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import DAY_MS, clamp
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.streaming.arrivals import WatermarkedJob
from dwelltrace.tables.warehouse import Warehouse

# Event times are clamped to this bound to avoid timestamp overflow. The clock will never reach it.
_FAR_FUTURE_MS = 5_000 * 365 * DAY_MS


def detect_session_expiries(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES, disorder_ms: int = 0
) -> DataFrame:
    """Return a stream with one row for each time an active session expires through inactivity.

    An event keeps its session active from the refresh that processes it until the first refresh
    after its timeout. Spark merges these intervals into session windows, then closes each window
    and evicts its state once the watermark passes it. A closed window produces a notice unless its
    last refresh contained an end marker or happened after all its events had already timed out.

    `disorder_ms` is how far out of order arrival times may be in the stream.
    """
    timed_events = events.select(
        "session_id",
        "ts_ms",
        rules.is_marker().alias("is_marker"),
        rules.refresh_after("received_ms").alias("refresh_ms"),
        rules.refresh_after(
            clamp("ts_ms", -_FAR_FUTURE_MS, _FAR_FUTURE_MS) + rules.timeout_ms
        ).alias("due_ms"),
        F.timestamp_millis(rules.refresh_after("received_ms")).alias("refresh_time"),
    )
    gap_ms = F.greatest(F.col("due_ms") - F.col("refresh_ms"), F.lit(1))
    session_window = F.session_window(
        "refresh_time", F.make_interval(secs=gap_ms.cast("dec(15)") / 1000)
    )
    active_periods = (
        timed_events.withWatermark("refresh_time", f"{disorder_ms + 1} milliseconds")
        .groupBy("session_id", session_window)
        .agg(
            F.max("due_ms").alias("expired_ms"),
            F.max("ts_ms").alias("end_ms"),
            F.max("refresh_ms").alias("last_refresh_ms"),
            F.max(F.when(F.col("is_marker"), F.col("refresh_ms"))).alias(
                "marker_refresh_ms"
            ),
        )
    )
    last_refresh_ms = F.col("last_refresh_ms")
    return active_periods.where(
        (F.col("expired_ms") > last_refresh_ms)
        & ~F.col("marker_refresh_ms").eqNullSafe(last_refresh_ms)
    ).select("session_id", "expired_ms", "end_ms")


class IdleExpiry(WatermarkedJob):
    """Writes each notice from `detect_session_expiries` to `expiry_notices` exactly once."""

    def __init__(
        self,
        warehouse: Warehouse,
        rules: SessionRules = DEFAULT_RULES,
        disorder_ms: int = 0,
        wall_clock: bool = False,
    ) -> None:
        self.rules = rules
        self.disorder_ms = disorder_ms
        self.notices = warehouse.table(
            "expiry_notices",
            "session_id STRING, expired_ms BIGINT, end_ms BIGINT",
            key=["expired_ms", "session_id"],
            time="expired_ms",
        )
        super().__init__(warehouse, "expiry", self.notices, wall_clock)

    def _records(self, events: DataFrame) -> DataFrame:
        return detect_session_expiries(events, self.rules, self.disorder_ms)

    def _watermarked_ms(self) -> Column:
        return self.rules.refresh_after("received_ms")
