"""Migration of tables from a legacy job whose source events are no longer retained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.schemas import MIN_SEQ_SENTINEL


def reconstruct_events(
    sessions: DataFrame, segments: DataFrame, unknown_activity: str = "unknown"
) -> DataFrame:
    """Reconstruct the events implied by stored sessions and segments, as `schemas.EVENT`.

    These are the first event of every segment and the last event of every session. Tables built
    from them are consistent regardless of what `quality.audit` finds in the stored ones, and a
    tracker can resume from them. A session spans its combined time range in both tables and keeps
    its stored user. Time before its first stored segment is attributed to `unknown_activity`. The
    events carry no session status, so pass `sessions` along with them when building the tables.
    """
    last_segment = F.max(F.struct("start_ms", "segment_no", "activity_type", "user_id"))
    segment_bounds = segments.groupBy("session_id").agg(
        F.min("start_ms").alias("first_ms"),
        F.max(F.greatest("start_ms", "end_ms")).alias("last_ms"),
        last_segment.alias("last"),
    )
    joined = sessions.join(segment_bounds, "session_id", "full")

    start_ms = F.least("start_ms", "end_ms")
    has_session = F.col("start_ms").isNotNull()
    start_event = _build_event(
        F.lit(MIN_SEQ_SENTINEL), F.col("user_id"), F.lit(unknown_activity), start_ms
    )
    end_event = _build_event(
        F.lit(MIN_SEQ_SENTINEL // 2),
        F.when(has_session, F.col("user_id")).otherwise(F.col("last.user_id")),
        F.coalesce("last.activity_type", F.lit(unknown_activity)),
        F.greatest("start_ms", "end_ms", "last_ms"),
    )
    has_leading_gap = F.col("first_ms").isNull() | (start_ms < F.col("first_ms"))
    boundary_events = F.array_compact(
        F.array(F.when(has_leading_gap, start_event), end_event)
    )

    seq = F.col("segment_no") + MIN_SEQ_SENTINEL
    segment_event = _build_event(
        seq, F.col("user_id"), F.col("activity_type"), F.col("start_ms")
    )
    return segments.select(F.inline(F.array(segment_event))).union(
        joined.select(F.inline(boundary_events))
    )


def _build_event(
    seq: Column, user_id: Column, activity_type: Column, ts_ms: Column
) -> Column:
    """Build an event struct with no arrival delay, using `seq` as its batch id."""
    return F.struct(
        seq.alias("seq"),
        "session_id",
        user_id.alias("user_id"),
        activity_type.alias("activity_type"),
        ts_ms.alias("ts_ms"),
        ts_ms.alias("received_ms"),
        seq.alias("batch_id"),
    )
