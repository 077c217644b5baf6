"""User reports: engagement, session history and retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import (
    DAY_MS,
    WEEK_MS,
    floor_div,
    week_start,
    to_utc_date,
)
from dwelltrace.plans.ordered import OrderedGroups, earlier_max, running_count
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.spans import count_overlaps, find_overlapping_spans

_ACTIVE_PERIODS_DAYS = (1, 7, 28)


def compute_user_engagement(events: DataFrame) -> DataFrame:
    """Compute engagement metrics per user, ignoring events with a null `user_id`.

    `session_ms` sums the user's time in each session; `online_ms` counts time in overlapping
    sessions only once.
    """
    daily_spans = materialize(
        events.dropna(subset="user_id")
        .groupBy("user_id", "session_id", floor_div("ts_ms", DAY_MS).alias("day"))
        .agg(
            F.count("*").alias("event_count"),
            F.min("ts_ms").alias("start_ms"),
            F.max("ts_ms").alias("end_ms"),
        )
    )
    active_days = daily_spans.groupBy("user_id").agg(
        F.count_distinct("day").alias("active_days")
    )
    spans = daily_spans.groupBy("user_id", "session_id").agg(
        F.sum("event_count").alias("event_count"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
    )
    newly_covered_ms = F.greatest(
        F.col("end_ms") - F.greatest("start_ms", "covered_ms"), F.lit(0)
    )
    totals = (
        OrderedGroups.of(
            spans, ["user_id"], ["start_ms", "session_id"], sample_from=daily_spans
        )
        .add(covered_ms=earlier_max("end_ms"))
        .rows.groupBy("user_id")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.count("*").alias("session_count"),
            F.min("start_ms").alias("first_ms"),
            F.max("end_ms").alias("last_ms"),
            F.sum(F.col("end_ms") - F.col("start_ms")).alias("session_ms"),
            F.sum(newly_covered_ms).alias("online_ms"),
        )
    )
    return totals.join(active_days, "user_id").select(
        "user_id",
        "event_count",
        "session_count",
        "active_days",
        "first_ms",
        "last_ms",
        "session_ms",
        "online_ms",
    )


def _get_user_sessions(sessions: DataFrame) -> DataFrame:
    user_sessions = sessions.dropna(subset="user_id")
    return materialize(
        user_sessions.select("session_id", "user_id", "start_ms", "end_ms")
    )


def session_history(sessions: DataFrame) -> DataFrame:
    """Compute each session's visit number, time since the last visit and prior 7-day visit count.

    `away_ms` is negative when a session starts before an earlier one has ended. The 7-day count is
    the difference between a running count at the two ends of the window, so its cost does not
    depend on how many sessions the window contains.
    """

    def make_point(at_ms: Column, step: int) -> Column:
        return F.struct(at_ms.alias("at_ms"), F.lit(step).alias("step"))

    def value_at(step: int, column: str) -> Column:
        return F.max(F.when(F.col("step") == step, F.col(column)))

    start_ms = F.col("start_ms")
    window_start_step, window_end_step, session_step = range(3)
    point_structs = F.array(
        make_point(start_ms - WEEK_MS, window_start_step),
        make_point(start_ms, window_end_step),
        make_point(start_ms, session_step),
    )
    points = _get_user_sessions(sessions).select("*", F.inline(point_structs))
    is_session = F.col("step") == session_step
    return (
        OrderedGroups.of(points, ["user_id"], ["at_ms", "step", "session_id"])
        .add(
            visits=running_count(is_session),
            left_ms=earlier_max(F.when(is_session, F.col("end_ms"))),
        )
        .rows.groupBy("session_id", "user_id", "start_ms", "end_ms")
        .agg(
            value_at(session_step, "visits").alias("visit_no"),
            (start_ms - value_at(session_step, "left_ms")).alias("away_ms"),
            (
                value_at(window_end_step, "visits")
                - value_at(window_start_step, "visits")
            ).alias("sessions_prior_7d"),
        )
    )


def parallel_sessions(sessions: DataFrame) -> DataFrame:
    """Return pairs of overlapping sessions of the same user, e.g. from multiple devices."""
    overlap_end_ms = F.least("earlier.end_ms", "later.end_ms")
    return find_overlapping_spans(
        _get_user_sessions(sessions), "user_id", "session_id"
    ).select(
        F.least("earlier.session_id", "later.session_id").alias("session_a"),
        F.greatest("earlier.session_id", "later.session_id").alias("session_b"),
        "user_id",
        F.col("later.start_ms").alias("overlap_start_ms"),
        (overlap_end_ms - F.col("later.start_ms")).alias("overlap_ms"),
    )


def count_overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Count each session's overlaps with the same user's other sessions, without generating pairs.

    Sessions with no overlaps are omitted.
    """
    overlap_counts = count_overlaps(
        _get_user_sessions(sessions), "user_id", "session_id"
    )
    return overlap_counts.select(
        "session_id", "user_id", F.col("partners").alias("parallel_sessions")
    )


def _get_active_dates(events: DataFrame, date: Column) -> DataFrame:
    """Return distinct (user, date) pairs. One row per date limits skew from very active users."""
    return (
        events.dropna(subset="user_id").select("user_id", date.alias("date")).distinct()
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, assigning users to cohorts by the week of their first event.

    Events outside the supported date range are counted under a null week.
    """
    cohort_week = F.min("date").over(Window.partitionBy("user_id"))
    weeks_later = (F.date_diff("date", "cohort_week") / 7).cast("long")
    return (
        _get_active_dates(events, week_start(to_utc_date("ts_ms")))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def active_users(events: DataFrame) -> DataFrame:
    """Compute exact distinct user counts per day and over trailing 7- and 28-day windows.

    On each day, a user is counted only through their most recent active date, so plain sums give
    distinct counts. Users with the same active date and the same gap to their next one are
    pre-aggregated before being exploded over the following days. Events outside the supported date
    range are grouped under a single null day.
    """
    max_period_days = max(_ACTIVE_PERIODS_DAYS)
    user_window = Window.partitionBy("user_id").orderBy(F.asc_nulls_last("date"))
    days_to_next = F.date_diff(F.lead("date").over(user_window), "date")
    user_counts = (
        _get_active_dates(events, to_utc_date("ts_ms"))
        .select(
            "date",
            F.nvl2(
                "date", F.least(days_to_next, F.lit(max_period_days)), F.lit(1)
            ).alias("latest_for"),
            F.lag("date").over(user_window).isNull().alias("is_new"),
        )
        .groupBy("date", "latest_for", "is_new")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    days_ago = F.col("days_ago")
    return (
        user_counts.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.col("latest_for") - 1))
        )
        .groupBy(F.date_add("date", days_ago).alias("event_day"))
        .agg(
            *(
                count_users_if(days_ago < days).alias(f"users_{days}d")
                for days in _ACTIVE_PERIODS_DAYS
            ),
            count_users_if(F.col("is_new") & (days_ago == 0)).alias("new_users"),
        )
        .where(F.col("users_1d") > 0)
        .withColumn(
            "stickiness", F.col("users_1d") / F.col(f"users_{max_period_days}d")
        )
    )
