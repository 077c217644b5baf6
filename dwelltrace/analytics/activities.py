"""Activity reports: time spent per activity and transitions between activities.

Functions that take `segments` expect the output schema of `operators.segments.linked_segments`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import HOUR_MS, floor_div, to_utc_date
from dwelltrace.operators.segments import group_events_by_session, linked_segments
from dwelltrace.plans.ordered import (
    OrderedGroups,
    lead_non_null,
    row_number,
    running_sum,
)
from dwelltrace.plans.ranges import explode_range
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, with_group_totals
from dwelltrace.rules import DEFAULT_RULES, SessionRules

# Grain labels for a cube over (day, activity), indexed by grouping id.
_ROLLUP_LEVELS = ["day_activity", "day", "activity", "all"]


def rollup_activity_time(segments: DataFrame) -> DataFrame:
    """Aggregate time spent by start day and activity, with both subtotals and a grand total."""
    per_session = segments.groupBy(
        "session_id", to_utc_date("start_ms").alias("start_day"), "activity_type"
    ).agg(
        F.count("*").alias("segments"),
        F.sum("length_ms").alias("sum_ms"),
        F.max("length_ms").alias("longest_ms"),
    )
    totals = per_session.cube("start_day", "activity_type").agg(
        F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("grain"),
        F.sum("segments").alias("segment_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.sum("sum_ms").alias("total_ms"),
        (F.sum("sum_ms") / F.sum("segments")).alias("mean_ms"),
        F.max("longest_ms").alias("max_ms"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def compute_hourly_time(events: DataFrame) -> DataFrame:
    """Compute segment time per activity for each clock hour that contains at least one event.

    A segment can span years, so it is not exploded into hours. Instead, it contributes partial
    durations to its first and last hour, and a running count tracks how many segments fully cover
    the hours in between.
    """
    hours = materialize(
        events.select(floor_div("ts_ms", HOUR_MS).alias("hour")).distinct()
    )
    indexed_hours = OrderedGroups.of_distinct(hours, [], "hour").add(place=row_number())
    hour_lookup = Lookup(indexed_hours.rows, "hour")
    deltas = hour_lookup.attach(
        materialize(_compute_hourly_deltas(linked_segments(events)))
    )
    deltas = (
        OrderedGroups.of_distinct(deltas.drop("hour"), ["activity_type"], "place")
        .add(
            open_after=running_sum(F.col("opened") - F.col("closed")),
            next=lead_non_null("place"),
        )
        .rows.withColumnRenamed("place", "changed_at")
    )

    range_end = F.when(F.col("open_after") > 0, F.col("next") - 1).otherwise(
        F.col("changed_at")
    )
    covered_hours = explode_range(deltas, "place", F.col("changed_at"), range_end)

    def delta_or_zero(column: str) -> Column:
        return F.when(F.col("place") == F.col("changed_at"), F.col(column)).otherwise(0)

    full_hour_count = F.col("open_after") - delta_or_zero("opened")
    total_ms = full_hour_count * HOUR_MS + delta_or_zero("partial_ms")
    active_hours = covered_hours.where(total_ms > 0).join(hour_lookup.rows, "place")
    return active_hours.select(
        (F.col("hour") * HOUR_MS).alias("hour_ms"),
        "activity_type",
        total_ms.alias("total_ms"),
        (full_hour_count + delta_or_zero("partial_count")).alias("segment_count"),
        (total_ms / HOUR_MS).alias("mean_concurrent"),
    )


def _compute_hourly_deltas(segments: DataFrame) -> DataFrame:
    """Aggregate segment starts, ends and partial-hour durations by activity and hour."""
    start_hour = floor_div("start_ms", HOUR_MS)
    end_hour = floor_div("end_ms", HOUR_MS)
    hour = F.col("hour")
    partial_ms = F.least("end_ms", (hour + 1) * HOUR_MS) - F.greatest(
        "start_ms", hour * HOUR_MS
    )
    return (
        segments.withColumn(
            "hour", F.explode(F.array_distinct(F.array(start_hour, end_hour)))
        )
        .groupBy("activity_type", "hour")
        .agg(
            F.sum(partial_ms).alias("partial_ms"),
            F.count_if(partial_ms > 0).alias("partial_count"),
            F.count_if(hour < end_hour).alias("opened"),
            F.count_if(hour > start_hour).alias("closed"),
        )
    )


def build_session_profiles(
    events: DataFrame,
    activities: Sequence[str] = ("view", "search", "play", "checkout"),
) -> DataFrame:
    """Pivot time per activity into one wide row per session, including its dominant activity.

    Each of `activities` gets its own column; all other activities are summed into `other_ms`.
    """
    activity_durations = (
        group_events_by_session(events)
        .add(next_ms=lead_non_null("ts_ms"))
        .rows.groupBy("session_id", "activity_type")
        .agg(F.sum(F.coalesce("next_ms", "ts_ms") - F.col("ts_ms")).alias("spent_ms"))
    )

    def sum_duration_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("spent_ms")).otherwise(0))

    activity = F.col("activity_type")
    return activity_durations.groupBy("session_id").agg(
        *(sum_duration_if(activity == name).alias(f"{name}_ms") for name in activities),
        sum_duration_if(~activity.isin(list(activities))).alias("other_ms"),
        F.count("*").alias("activity_count"),
        F.min_by(activity, F.struct(-F.col("spent_ms"), activity)).alias(
            "main_activity"
        ),
        F.try_divide(F.max("spent_ms"), F.sum("spent_ms")).alias("main_share"),
    )


def compute_transitions(segments: DataFrame) -> DataFrame:
    """Compute the count, session count, probability and mean dwell time of each transition."""
    transitions = (
        segments.dropna(subset="next_activity")
        .groupBy(
            F.col("activity_type").alias("from_activity"),
            F.col("next_activity").alias("to_activity"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct("session_id").alias("session_count"),
            F.avg("length_ms").alias("mean_dwell_ms"),
        )
    )
    return with_group_totals(
        transitions, ["from_activity"], leaving=F.sum("transition_count")
    ).select(
        "from_activity",
        "to_activity",
        "transition_count",
        "session_count",
        (F.col("transition_count") / F.col("leaving")).alias("probability"),
        "mean_dwell_ms",
    )


def count_entries_and_exits(
    segments: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Count entries, exits, bounces and segments followed by an end marker, per activity."""
    is_entry = F.col("previous_activity").isNull()
    is_exit = F.col("next_activity").isNull()
    return segments.groupBy("activity_type").agg(
        F.count("*").alias("segment_count"),
        F.count_if(is_entry).alias("entries"),
        F.count_if(is_exit).alias("exits"),
        F.count_if(is_entry & is_exit).alias("bounces"),
        F.count_if(rules.is_marker("next_activity")).alias("before_marker"),
        (F.count_if(is_exit) / F.count("*")).alias("exit_rate"),
    )
