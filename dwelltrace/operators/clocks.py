"""Correction of invalid event timestamps using arrival time.

A future timestamp keeps a session active until that time, and one near 1970 makes it decades long.
Other early timestamps are left unchanged, since they are indistinguishable from late delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import DAY_MS, SECOND_MS, floor_div
from dwelltrace.plans.ranking import exact_percentiles
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup

_MAX_DELIVERY_DELAY_MS = 365 * DAY_MS


def correct_times(events: DataFrame, tolerance_ms: int = 5_000) -> DataFrame:
    """Correct invalid `ts_ms` values, preserving the original timestamp in `sent_ms`.

    `correction` holds the first matching rule, or null if none matches:
        unset: The timestamp is not positive. It is replaced with the arrival time.
        seconds: The timestamp is plausible as epoch seconds. It is converted to milliseconds.
        fast_clock: All of the session's remaining timestamps are more than `tolerance_ms` ahead
            of arrival. They are shifted back by one offset, preserving order and spacing, so that
            none is ahead of arrival. Outliers whose clock skew exceeds the median by more than
            `tolerance_ms` are excluded.
        future: The timestamp is more than `tolerance_ms` ahead of arrival. It is replaced with
            the arrival time.
    """
    sent_ms = F.col("ts_ms")
    received_ms = F.col("received_ms")
    is_unset = sent_ms <= 0
    is_in_seconds = sent_ms.between(
        floor_div(received_ms - _MAX_DELIVERY_DELAY_MS, SECOND_MS),
        floor_div(received_ms + tolerance_ms, SECOND_MS),
    )
    skew_ms = sent_ms - received_ms
    clock_skews = events.where(~is_unset & ~is_in_seconds).select(
        "session_id", skew_ms.alias("lead_ms")
    )
    correction = (
        F.when(is_unset, "unset")
        .when(is_in_seconds, "seconds")
        .when(skew_ms <= F.col("offset_ms"), "fast_clock")
        .when(skew_ms > tolerance_ms, "future")
    )
    corrected_ms = (
        F.when(F.col("correction").isNull(), sent_ms)
        .when(F.col("correction") == "seconds", sent_ms * SECOND_MS)
        .when(F.col("correction") == "fast_clock", sent_ms - F.col("offset_ms"))
        .otherwise(received_ms)
    )
    return (
        _estimate_clock_offsets(clock_skews, tolerance_ms)
        .attach(events, "left")
        .withColumns({"sent_ms": sent_ms, "correction": correction})
        .withColumn("ts_ms", corrected_ms)
        .select(*events.columns, "sent_ms", "correction")
    )


def _estimate_clock_offsets(clock_skews: DataFrame, tolerance_ms: int) -> Lookup:
    """Estimate the clock offset of each session whose minimum skew exceeds `tolerance_ms`.

    The offset is the largest skew that is at most `tolerance_ms` above the session's median.
    """
    min_skews = clock_skews.groupBy("session_id").agg(
        F.min("lead_ms").alias("least_ms")
    )
    fast_clock_sessions = Lookup(
        min_skews.where(F.col("least_ms") > tolerance_ms), "session_id"
    )
    clock_skews = materialize(fast_clock_sessions.attach(clock_skews, "left_semi"))
    offsets = (
        Lookup(
            exact_percentiles(clock_skews, ["session_id"], "lead_ms", median_ms=50),
            "session_id",
        )
        .attach(clock_skews)
        .where(F.col("lead_ms") - tolerance_ms <= F.col("median_ms"))
        .groupBy("session_id")
        .agg(F.max("lead_ms").alias("offset_ms"))
    )
    return Lookup(offsets, "session_id")
