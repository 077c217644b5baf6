"""Daily health metrics for the event stream: event lateness and activity distribution drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import to_utc_date
from dwelltrace.plans.ordered import OrderedGroups, earlier_max
from dwelltrace.plans.ranking import exact_percentiles
from dwelltrace.plans.skew import with_group_totals
from dwelltrace.rules import DEFAULT_RULES, SessionRules


def compute_daily_lateness(
    events: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the delay from event time to arrival per arrival day, to help tune timeouts.

    An event is stale if its delay exceeds the timeout, future-dated if its delay is negative,
    and out of order if a later event in the same session arrived before it.
    """
    delay_ms = F.col("received_ms") - F.col("ts_ms")
    arrival_day = to_utc_date("received_ms").alias("arrival_day")
    counts = (
        OrderedGroups.of(events, ["session_id"], ["seq"])
        .add(latest_ms=earlier_max("ts_ms"))
        .rows.groupBy(arrival_day)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay_ms > rules.timeout_ms).alias("stale_count"),
            F.count_if(delay_ms < 0).alias("future_count"),
            F.count_if(F.col("ts_ms") < F.col("latest_ms")).alias("out_of_order_count"),
        )
    )
    percentiles = exact_percentiles(
        events.select(arrival_day, delay_ms.alias("delay_ms")),
        ["arrival_day"],
        "delay_ms",
        p50_delay_ms=50,
        p99_delay_ms=99,
        max_delay_ms=100,
    )
    return counts.join(percentiles, "arrival_day")


def compute_activity_drift(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each arrival day's activity distribution with the preceding `baseline_days`.

    `drift` is the total variation distance between the two distributions, `top_riser` is the
    activity whose share grew most, and `new_activities` counts those absent from the baseline.
    All three are null when there is no baseline.
    """
    is_current_day = F.col("days_later") == 0
    counts = (
        events.groupBy(to_utc_date("received_ms").alias("day"), "activity_type")
        .count()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(baseline_days))))
        .groupBy(F.date_add("day", "days_later").alias("arrival_day"), "activity_type")
        .agg(
            F.sum(F.when(is_current_day, F.col("count")).otherwise(0)).alias("today"),
            F.sum(F.when(is_current_day, 0).otherwise(F.col("count"))).alias("before"),
        )
    )
    counts_with_totals = with_group_totals(
        counts,
        ["arrival_day"],
        event_count=F.sum("today"),
        baseline_count=F.sum("before"),
    )

    # Subtract the shares over a common denominator so that ties compare exactly.
    event_count = F.col("event_count").cast("decimal(18)")
    baseline_count = F.col("baseline_count").cast("decimal(18)")
    scaled_delta = F.col("today") * baseline_count - F.col("before") * event_count
    drift_metrics = {
        "drift": F.sum(F.abs(scaled_delta)).cast("double")
        / (event_count * baseline_count * 2),
        "top_riser": F.min_by(
            "activity_type", F.struct(-scaled_delta, "activity_type")
        ),
        "new_activities": F.count_if(F.col("before") == 0),
    }
    return (
        counts_with_totals.where(F.col("event_count") > 0)
        .groupBy("arrival_day", "event_count", "baseline_count")
        .agg(
            *(
                F.when(baseline_count > 0, c).alias(name)
                for name, c in drift_metrics.items()
            )
        )
    )
