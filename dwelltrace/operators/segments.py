"""Activity segments: the ordered activities of a session, with their start and end times.

A segment is a maximal run of one activity among a session's events, ordered by time and then by
arrival. It lasts until the next one starts, or until the session's last event, so segments cover
their session without gaps or overlaps. The end marker is treated as a regular activity here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.ordered import (
    ChunkedWindowFunction,
    OrderedGroups,
    lead_non_null,
    group_max,
    group_sum,
    next_row_number,
    row_number,
    running_count,
)
from dwelltrace.schemas import SEGMENT_COLUMNS

EVENT_ORDER = ("ts_ms", "seq")


def group_events_by_session(events: DataFrame) -> OrderedGroups:
    """Group events by session, ordered by time then arrival, splitting hot keys across tasks."""
    return OrderedGroups.of(events, ["session_id"], EVENT_ORDER)


def with_previous_event(
    events: DataFrame, largest_session: int | None = None
) -> OrderedGroups:
    """Group events like `group_events_by_session`, adding `previous_ms` and `previous_activity`.

    `largest_session` is an upper bound on the number of events per session, if known.
    """
    lags = {"previous_ms": "ts_ms", "previous_activity": "activity_type"}
    return OrderedGroups.of(
        events, ["session_id"], EVENT_ORDER, lags=lags, largest_group=largest_session
    )


def is_segment_start() -> Column:
    """Return whether an event from `with_previous_event` starts a new segment."""
    return ~F.col("activity_type").eqNullSafe(F.col("previous_activity"))


def linked_segments(
    events: DataFrame,
    largest_session: int | None = None,
    **window_functions: ChunkedWindowFunction,
) -> DataFrame:
    """Build segments with their `length_ms`, `previous_activity` and `next_activity`.

    The previous and next activities are null at session boundaries. `window_functions` are
    evaluated over each session's events without an extra shuffle, and each segment takes their
    values at its first event. Columns that a query does not use are pruned.
    """
    is_start = is_segment_start()

    def get_next_segment_value(column: str) -> ChunkedWindowFunction:
        return lead_non_null(F.when(is_start, F.col(column)))

    windowed = with_previous_event(events, largest_session).add(
        segment_no=running_count(is_start),
        next_activity=get_next_segment_value("activity_type"),
        next_ms=get_next_segment_value("ts_ms"),
        before_next_ms=get_next_segment_value("previous_ms"),
        session_end_ms=group_max("ts_ms"),
        place=row_number(),
        next_place=next_row_number(is_start),
        session_events=group_sum(F.lit(1)),
        **window_functions,
    )
    return windowed.rows.where(is_start).selectExpr(
        "session_id",
        "segment_no",
        "user_id",
        "activity_type",
        "ts_ms AS start_ms",
        "coalesce(next_ms, session_end_ms) AS end_ms",
        "coalesce(next_ms, session_end_ms) - ts_ms AS length_ms",
        "coalesce(next_place, session_events + 1) - place AS event_count",
        "coalesce(before_next_ms, session_end_ms) AS last_event_ms",
        "seq AS first_seq",
        "previous_activity",
        "next_activity",
        *window_functions,
    )


def build_segments(events: DataFrame) -> DataFrame:
    """Return one row per segment, numbered from 1 per session, with its first event's user."""
    return linked_segments(events).select(
        *SEGMENT_COLUMNS, "event_count", "last_event_ms"
    )


def combine_segments(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Union two sets of segments, order by start time and merge adjacent ones of equal activity.

    No raw events are needed: each segment represents its first event. The result matches a full
    rebuild from events as long as the newer segments start after the older ones end; a segment
    that starts inside an older one truncates the older one.
    """
    first_events = [
        segments.select(
            "session_id",
            "user_id",
            "activity_type",
            F.col("start_ms").alias("ts_ms"),
            F.struct(F.lit(generation).alias("generation"), "segment_no").alias("seq"),
            "end_ms",
        )
        for generation, segments in enumerate((older, newer))
    ]
    merged = linked_segments(
        DataFrame.union(*first_events), last_ms=group_max("end_ms")
    )
    return set_last_segment_end(merged, "last_ms").select(*SEGMENT_COLUMNS)


def set_last_segment_end(segments: DataFrame, end_column: str) -> DataFrame:
    """Set `end_ms` to the value of `end_column` for each session's last `linked_segments` row."""
    is_last = F.col("next_activity").isNull()
    return segments.withColumn(
        "end_ms", F.when(is_last, F.col(end_column)).otherwise(F.col("end_ms"))
    )
