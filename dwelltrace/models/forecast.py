"""Forecasting of hourly session arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import HOUR_MS, floor_div
from dwelltrace.models.training import SCORE_DIGITS
from dwelltrace.plans.scratch import materialize

_HOURS_PER_DAY = 24
_DAYS_PER_WEEK = 7


def forecast_arrivals(events: DataFrame, from_ms: int, days: int = 7) -> DataFrame:
    """Return forecast and actual session arrivals per hour for `days` days starting at `from_ms`.

    The forecast is the weekday's daily total times the hour's share of a day, estimated from all
    earlier days. Both are medians, so past outages and spikes do not distort the forecast.
    Historical days with no arrivals are treated as missing data rather than as zero traffic.
    """
    hourly_arrivals = materialize(
        events.groupBy("session_id")
        .agg(floor_div(F.min("received_ms") - from_ms, HOUR_MS).alias("hour"))
        .where(F.col("hour") < days * _HOURS_PER_DAY)
        .groupBy("hour")
        .count()
    )
    calendar = (
        hourly_arrivals.select(floor_div("hour", _HOURS_PER_DAY).alias("day"))
        .union(events.sparkSession.range(days, numPartitions=1))
        .distinct()
        .withColumn("weekday", F.pmod("day", F.lit(_DAYS_PER_WEEK)))
        .withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        )
        .withColumn("hour", F.col("day") * _HOURS_PER_DAY + F.col("hour_of_day"))
        .join(hourly_arrivals, "hour", "left")
        .withColumn("actual_sessions", F.coalesce("count", F.lit(0)))
    )
    history = materialize(
        calendar.where(F.col("hour") < 0).withColumn(
            "day_total", F.sum("actual_sessions").over(Window.partitionBy("day"))
        )
    )
    weekday_totals = history.groupBy("weekday").agg(
        F.median("day_total").alias("total")
    )
    fallback_total = history.agg(F.median("day_total")).scalar()
    hourly_shares = history.groupBy("hour_of_day").agg(
        F.median(F.col("actual_sessions") / F.col("day_total")).alias("share")
    )
    forecast = F.coalesce(
        F.coalesce("total", fallback_total) * F.col("share"), F.lit(0.0)
    )
    return (
        calendar.where(F.col("hour") >= 0)
        .join(weekday_totals, "weekday", "left")
        .join(hourly_shares, "hour_of_day", "left")
        .select(
            (F.col("hour") * HOUR_MS + from_ms).alias("hour_ms"),
            "actual_sessions",
            F.round(forecast, SCORE_DIGITS).alias("forecast_sessions"),
        )
    )
