"""Integrity checks within and between the sessions and segments tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.ordered import OrderedGroups, lead_non_null, row_number


def audit_tables(sessions: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per `session_id` and `issue` found. Valid sessions produce no rows.

    Issues:
        swapped_bounds: The session starts after it ends.
        no_segments, no_session: The session is missing from one of the tables.
        bounds_differ: The segments do not cover the same time range as the session.
        bad_numbering: The session's n segments are not numbered 1 to n.
        not_contiguous: A segment does not end where the next one starts.
        unmerged_run: Two adjacent segments have the same activity.
    """
    segment_stats = (
        OrderedGroups.of(segments, ["session_id"], ["segment_no"])
        .add(
            place=row_number(),
            next_ms=lead_non_null("start_ms"),
            next_activity=lead_non_null("activity_type"),
        )
        .rows.groupBy("session_id")
        .agg(
            F.min("start_ms").alias("first_ms"),
            F.max("end_ms").alias("last_ms"),
            F.bool_or(F.col("segment_no") != F.col("place")).alias("misnumbered"),
            F.bool_or(F.col("end_ms") != F.col("next_ms")).alias("torn"),
            F.bool_or(F.col("activity_type") == F.col("next_activity")).alias(
                "unmerged"
            ),
        )
    )
    start_mismatch = F.least("start_ms", "end_ms") != F.col("first_ms")
    end_mismatch = F.greatest("start_ms", "end_ms") != F.col("last_ms")
    checks = {
        "swapped_bounds": F.col("start_ms") > F.col("end_ms"),
        "no_segments": F.col("first_ms").isNull(),
        "no_session": F.col("start_ms").isNull(),
        "bounds_differ": start_mismatch | end_mismatch,
        "bad_numbering": F.col("misnumbered"),
        "not_contiguous": F.col("torn"),
        "unmerged_run": F.col("unmerged"),
    }
    issues = F.array_compact(
        F.array(*(F.when(failed, name) for name, failed in checks.items()))
    )
    return sessions.join(segment_stats, "session_id", "full").select(
        "session_id", F.explode(issues).alias("issue")
    )
