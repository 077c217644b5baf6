"""Approximate distinct users and sessions per activity, and user overlap between activities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import week_start, to_utc_date

# Sketches with 2**14 buckets have a standard error below 1% and are nearly exact for small sets.
_HLL_LG_CONFIG_K = 14


def _hash_id(column: str) -> Column:
    """Hash a non-null id to a long, because the sketches ignore empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Build event counts and HyperLogLog sketches of users and sessions per day and activity.

    Rows built from different sets of events can be appended to one table, even for the same day.
    """
    return events.groupBy(to_utc_date("ts_ms").alias("day"), "activity_type").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(_hash_id("user_id"), _HLL_LG_CONFIG_K).alias("users"),
        F.hll_sketch_agg(_hash_id("session_id"), _HLL_LG_CONFIG_K).alias("sessions"),
    )


def estimate_audiences(sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` into audiences per activity by 'day', 'week' and 'all'."""
    period_starts = {
        "day": F.col("day"),
        "week": week_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "activity_type")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
            F.hll_sketch_estimate(F.hll_union_agg("sessions")).alias("approx_sessions"),
        )
    )


def estimate_audience_overlaps(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Estimate user union and intersection sizes for each pair of the `top_n` activities.

    Each activity is aggregated into one theta sketch, so only those few sketches are paired.
    """
    top_activities = (
        events.dropna(subset="user_id")
        .groupBy("activity_type")
        .agg(
            F.count("*").alias("event_count"),
            F.theta_sketch_agg(_hash_id("user_id"), _HLL_LG_CONFIG_K).alias("users"),
        )
        .orderBy(F.desc("event_count"), "activity_type")
        .limit(top_n)
        .agg(
            F.sort_array(F.collect_list(F.struct("activity_type", "users"))).alias(
                "leaders"
            )
        )
    )
    pairs = top_activities.select(
        "leaders", F.posexplode("leaders").alias("index", "a")
    ).select("a", F.explode(F.slice("leaders", F.col("index") + 2, top_n)).alias("b"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", _HLL_LG_CONFIG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    return pairs.select(
        F.col("a.activity_type").alias("activity_a"),
        F.col("b.activity_type").alias("activity_b"),
        union_size.alias("approx_either"),
        F.least(intersection_size, union_size).alias("approx_both"),
    )
