"""Named analytics queries, each run against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltrace.analytics import activities, journeys, sessions, users
from dwelltrace.operators.queries import session_summary
from dwelltrace.operators.segments import linked_segments
from dwelltrace.sources import dataset


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sessions, users, bounces, explicit ends and session length per day."""
    return sessions.build_daily_report(session_summary(spark, data_dir))


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten sessions per day by engaged time."""
    return sessions.get_most_engaged_sessions(dataset.events(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per minute, for capacity planning."""
    return sessions.compute_peak_concurrency(session_summary(spark, data_dir))


def session_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival curve of session duration, treating active sessions as censored."""
    return sessions.estimate_survival_curve(session_summary(spark, data_dir))


def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each user: sessions, active days and time online."""
    return users.compute_user_engagement(dataset.events(spark, data_dir))


def user_session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's visit number, time since the last visit and recent visit count."""
    return users.session_history(session_summary(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find a user's overlapping sessions, which suggest multiple devices or a shared account."""
    return users.parallel_sessions(session_summary(spark, data_dir))


def session_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the same user's other sessions overlap each session."""
    return users.count_overlapping_sessions(session_summary(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention by first-week cohort."""
    return users.compute_weekly_retention(dataset.events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts over rolling 1-, 7- and 28-day windows."""
    return users.active_users(dataset.events(spark, data_dir))


def activity_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate time spent by activity and day, with subtotals and a grand total."""
    return activities.rollup_activity_time(
        linked_segments(dataset.events(spark, data_dir))
    )


def hourly_activity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each segment's duration to the clock hours it covers."""
    return activities.compute_hourly_time(dataset.events(spark, data_dir))


def session_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot time per activity into one wide row per session, including its dominant activity."""
    return activities.build_session_profiles(dataset.events(spark, data_dir))


def activity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, probabilities and mean dwell times for activity transitions."""
    return activities.compute_transitions(
        linked_segments(dataset.events(spark, data_dir))
    )


def entry_exit_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session entries, exits and explicit ends per activity."""
    return activities.count_entries_and_exits(
        linked_segments(dataset.events(spark, data_dir))
    )


def top_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most common end-to-end session paths."""
    return journeys.get_top_journeys(dataset.events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view, cart, checkout and purchase funnel, with the median time per step."""
    return journeys.compute_funnel(dataset.events(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to preceding activities by first touch, last touch and time spent."""
    return journeys.attribute_conversions(dataset.events(spark, data_dir))
