"""Build timelines: nested records that each hold a session and its ordered segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import floor_div
from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import summarize_sessions
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.schemas import SESSION_COLUMNS

_ELEMENT_FIELDS = ("user_id", "segment_no", "activity_type", "start_ms", "end_ms")


def collect_segment_lists(segments: DataFrame, *group_cols: str) -> DataFrame:
    """Collect segments into sorted arrays, adding the session id to elements after the shuffle."""
    segment_struct = F.struct(
        "segment_no", "user_id", "activity_type", "start_ms", "end_ms"
    )
    segment_lists = segments.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(segment_struct)).alias("segments")
    )
    return segment_lists.withColumn(
        "segments",
        F.transform(
            "segments",
            lambda segment: F.struct(
                "session_id", *(segment[f].alias(f) for f in _ELEMENT_FIELDS)
            ),
        ),
    )


def nest_timelines(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Join each session to its `segments` array, producing the `schemas.TIMELINE` schema.

    A timeline is a single row, so one task collects all of its segments (but never its events). For
    sessions with more segments than fit in a row, use `paginate_timelines`.
    """
    segment_lists = collect_segment_lists(segments, "session_id")
    return sessions.select(*SESSION_COLUMNS).join(segment_lists, "session_id")


def build_timelines(
    events: DataFrame, clock_ms: int, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Build one timeline per session in `events`, with its status as of `clock_ms`."""
    return nest_timelines(
        summarize_sessions(events, clock_ms, rules), build_segments(events)
    )


def paginate_timelines(segments: DataFrame, page_size: int = 1_000) -> DataFrame:
    """Collect segments into pages numbered from 1, bounding row and task size for large sessions."""
    paged_segments = segments.withColumn(
        "page_no", floor_div(F.col("segment_no") - 1, page_size) + 1
    )
    return collect_segment_lists(paged_segments, "session_id", "page_no")


def explode_timelines(timelines: DataFrame) -> DataFrame:
    """Return one row per stored segment, with its 1-based position `list_no` and session status."""
    return timelines.select(
        "session_id", "status", F.posexplode("segments").alias("index", "segment")
    ).select(
        "session_id",
        (F.col("index") + 1).cast("long").alias("list_no"),
        "status",
        "segment.segment_no",
        "segment.user_id",
        "segment.activity_type",
        "segment.start_ms",
        "segment.end_ms",
    )


def repair_timelines(
    timelines: DataFrame, clock_ms: int, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Extend each timeline's bounds to cover its segments and expire it if idle at `clock_ms`.

    `bounds_fixed` and `status_fixed` flag what changed. The segment arrays are not modified.
    """
    start_ms = F.least("start_ms", F.array_min("segments.start_ms"))
    end_ms = F.greatest("end_ms", F.array_max("segments.end_ms"))
    bounds_fixed = (start_ms != F.col("start_ms")) | (end_ms != F.col("end_ms"))
    status = rules.expired_status(clock_ms)
    return timelines.withColumns(
        {"start_ms": start_ms, "end_ms": end_ms, "bounds_fixed": bounds_fixed}
    ).withColumns({"status": status, "status_fixed": status != F.col("status")})
