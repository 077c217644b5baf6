"""Session change history across refreshes, reconstructed from the event archive.

A refresh runs at the end of every arrival batch and processes that batch's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.sessions import aggregate_session_states, summarize_sessions
from dwelltrace.plans.ordered import (
    OrderedGroups,
    earlier_max,
    lead_non_null,
    lag_non_null,
    row_number,
    running_max,
    running_min,
    running_sum,
)
from dwelltrace.rules import ACTIVE, DEFAULT_RULES, SessionRules
from dwelltrace.schemas import SESSION_COLUMNS


def _build_states_per_refresh(events: DataFrame, rules: SessionRules) -> OrderedGroups:
    """Aggregate events into one state per session and refresh, ordered by refresh time."""
    batched_events = events.withColumns(
        {"refresh_ms": rules.refresh_after("received_ms"), "batch_id": rules.batch_id()}
    )
    states = aggregate_session_states(
        batched_events, rules, by=("session_id", "refresh_ms")
    )
    return OrderedGroups.of(
        states, ["session_id"], ["refresh_ms"], sample_from=batched_events
    )


def build_session_versions(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return a session version for each refresh with new events, valid until `next_refresh_ms`."""
    versions = _build_states_per_refresh(events, rules).add(
        version_no=row_number(),
        start_ms=running_min("start_ms"),
        end_ms=running_max("end_ms"),
        event_count=running_sum("event_count"),
        next_refresh_ms=lead_non_null("refresh_ms"),
    )
    return versions.rows.select(
        "session_id",
        "refresh_ms",
        "version_no",
        "user_id",
        "start_ms",
        "end_ms",
        rules.status(F.col("refresh_ms")).alias("status"),
        "event_count",
        "next_refresh_ms",
    )


def sessions_as_of(
    events: DataFrame, clock_ms: int, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return a snapshot of the sessions table as of `clock_ms`, without reading later arrivals."""
    refresh_ms = clock_ms - clock_ms % rules.batch_ms
    processed_events = events.where(F.col("received_ms") < refresh_ms)
    processed_events = processed_events.withColumn("batch_id", rules.batch_id())
    return summarize_sessions(processed_events, refresh_ms, rules).select(
        *SESSION_COLUMNS, "event_count"
    )


def find_session_reopenings(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row for each refresh in which a session changed from ended to active."""
    states = _build_states_per_refresh(events, rules).add(
        was_marked=lag_non_null("marked"), previous_end_ms=earlier_max("end_ms")
    )
    refresh_ms = F.col("refresh_ms")
    ended_by = rules.end_reason(
        refresh_ms - rules.batch_ms, "was_marked", "previous_end_ms"
    )
    return (
        states.rows.withColumn("end_ms", F.greatest("end_ms", "previous_end_ms"))
        .where(ended_by.isNotNull() & (rules.status(refresh_ms) == ACTIVE))
        .select(
            "session_id",
            refresh_ms.alias("reopened_ms"),
            ended_by.alias("ended_by"),
            "previous_end_ms",
            "end_ms",
        )
    )
