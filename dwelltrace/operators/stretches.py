"""Split sessions on inactivity gaps and compare candidate inactivity timeouts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.segments import with_previous_event
from dwelltrace.plans.ordered import running_count
from dwelltrace.rules import DEFAULT_RULES, SessionRules


def split_into_activity_periods(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per period of continuous activity, so idle time does not inflate durations.

    A period starts at a session's first event, after a gap longer than the timeout, or at the first
    non-marker event after an end marker. `marked` indicates whether it ends with a marker.
    """
    gap_ms = F.col("ts_ms") - F.col("previous_ms")
    resumes_after_marker = rules.is_marker("previous_activity") & ~rules.is_marker()
    is_period_start = (
        F.col("previous_ms").isNull()
        | (gap_ms > rules.timeout_ms)
        | resumes_after_marker
    )
    numbered = with_previous_event(events).add(
        stretch_no=running_count(is_period_start)
    )
    return numbered.rows.groupBy("session_id", "stretch_no").agg(
        F.max(F.when(is_period_start, F.col("user_id"))).alias("user_id"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("event_count"),
        F.bool_or(rules.is_marker()).alias("marked"),
        F.max(F.when(is_period_start, gap_ms)).alias("idle_before_ms"),
    )


def compare_timeouts(
    events: DataFrame,
    timeouts_ms: Sequence[int] = (15_000, 30_000, 60_000, 300_000, 1_800_000),
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Count how often each candidate timeout would have ended a session that later resumed.

    Gaps after an end marker are excluded. All candidates are evaluated in a single pass.
    """
    gap_ms = F.when(
        ~rules.is_marker("previous_activity"), F.col("ts_ms") - F.col("previous_ms")
    )
    candidates = {f"over_{timeout}": timeout for timeout in timeouts_ms}
    session_gap_counts = (
        with_previous_event(events)
        .rows.groupBy("session_id")
        .agg(
            *(
                F.count_if(gap_ms > timeout).alias(name)
                for name, timeout in candidates.items()
            )
        )
    )
    totals = [
        F.struct(
            F.lit(timeout).cast("long").alias("timeout_ms"),
            F.coalesce(F.sum(name), F.lit(0)).alias("gaps_over"),
            F.count_if(F.col(name) > 0).alias("sessions_affected"),
            F.count("*").alias("session_count"),
        )
        for name, timeout in candidates.items()
    ]
    return (
        session_gap_counts.agg(F.array(*totals).alias("totals"))
        .select(F.inline("totals"))
        .withColumn(
            "affected_share", F.try_divide("sessions_affected", "session_count")
        )
    )
