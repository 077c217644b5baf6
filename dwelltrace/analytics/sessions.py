"""Session reports: volume, duration and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import (
    MINUTE_MS,
    SECOND_MS,
    floor_div,
    floor_to,
    to_utc_date,
)
from dwelltrace.operators.segments import with_previous_event
from dwelltrace.plans.ordered import OrderedGroups, group_sum, running_sum
from dwelltrace.plans.ranking import exact_percentiles
from dwelltrace.plans.scratch import materialize
from dwelltrace.rules import DEFAULT_RULES, ENDED, SessionRules


def build_daily_report(summaries: DataFrame) -> DataFrame:
    """Aggregate summaries by start day: sessions, users, bounces, explicit ends and durations.

    Sessions whose start time is outside the supported date range are reported under a null day.
    """
    sessions = materialize(
        summaries.select(
            to_utc_date("start_ms").alias("start_day"),
            (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
            "user_id",
            "event_count",
            "ever_marked",
        ).withColumn(
            "day_key", F.array("start_day")
        )  # An array makes the join key null-safe.
    )
    totals = sessions.groupBy("day_key", "start_day").agg(
        F.count("*").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(F.col("user_id").isNull()).alias("anonymous_sessions"),
        F.count_if(F.col("event_count") == 1).alias("bounced_sessions"),
        F.count_if("ever_marked").alias("marked_sessions"),
        F.sum("event_count").alias("event_count"),
        F.avg("duration_ms").alias("mean_duration_ms"),
    )
    percentiles = exact_percentiles(
        sessions, ["day_key"], "duration_ms", p50_duration_ms=50, p95_duration_ms=95
    )
    return totals.join(percentiles, "day_key").drop("day_key")


def get_most_engaged_sessions(
    events: DataFrame, top_n: int = 10, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the `top_n` sessions per start day, ranked by engaged time.

    Engaged time is the sum of the gaps between events that do not exceed the timeout. Each task
    shuffles only its local top rows per day, so a high-volume day does not become a bottleneck.
    """
    gap_ms = F.col("ts_ms") - F.col("previous_ms")
    sessions = (
        with_previous_event(events)
        .rows.groupBy("session_id")
        .agg(
            to_utc_date(F.min("ts_ms")).alias("start_day"),
            F.sum(F.when(gap_ms <= rules.timeout_ms, gap_ms).otherwise(0)).alias(
                "engaged_ms"
            ),
            (F.max("ts_ms") - F.min("ts_ms")).alias("duration_ms"),
            F.count("*").alias("event_count"),
        )
    )
    rank_window = Window.partitionBy("start_day").orderBy(
        F.desc("engaged_ms"), "session_id"
    )
    return (
        sessions.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select(
            "start_day",
            F.col("rank_no").cast("long"),
            "session_id",
            "engaged_ms",
            "duration_ms",
            "event_count",
        )
    )


def compute_peak_concurrency(
    sessions: DataFrame, bucket_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute peak concurrent sessions for each time bucket in which a session starts or ends.

    Concurrency is measured per millisecond. A session is open from its first event to its last,
    inclusive.
    """
    boundary_counts = materialize(
        sessions.select(
            F.posexplode(F.array("start_ms", "end_ms")).alias("is_end", "at_ms")
        )
        .groupBy("at_ms")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started"),
            F.sum("is_end").alias("finished"),
        )
    )
    return (
        OrderedGroups.of_distinct(boundary_counts, [], "at_ms", width=15 * MINUTE_MS)
        .add(open_after=running_sum(F.col("started") - F.col("finished")))
        .rows.groupBy(floor_to("at_ms", bucket_ms).alias("minute_ms"))
        .agg(
            F.sum("started").alias("started"),
            F.sum("finished").alias("finished"),
            F.max(F.col("open_after") + F.col("finished")).alias("peak_open"),
        )
    )


def estimate_survival_curve(sessions: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier curve of session duration in seconds, censoring active sessions."""
    duration_s = floor_div(F.col("end_ms") - F.col("start_ms"), SECOND_MS).alias(
        "duration_s"
    )
    duration_counts = materialize(
        sessions.groupBy(duration_s).agg(
            F.count_if(F.col("status") == ENDED).alias("ended"),
            F.count_if(F.col("status") != ENDED).alias("censored"),
        )
    )
    removed_count = F.col("ended") + F.col("censored")
    at_risk = F.col("total") - F.col("left") + removed_count
    has_survivors = F.col("ended") < at_risk
    # Decimal sums are order-independent, so floating-point error cannot make the curve increase.
    log_survival_rate = F.when(
        has_survivors, F.log1p(-F.col("ended") / at_risk)
    ).otherwise(0)
    return (
        OrderedGroups.of_distinct(duration_counts, [], "duration_s")
        .add(total=group_sum(removed_count), left=running_sum(removed_count))
        .add(log_survival=running_sum(log_survival_rate.cast("decimal(26, 22)")))
        .rows.select(
            "duration_s",
            at_risk.alias("at_risk"),
            "ended",
            "censored",
            F.when(has_survivors, F.exp("log_survival"))
            .otherwise(0.0)
            .alias("survival"),
        )
    )
