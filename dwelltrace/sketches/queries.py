"""Entry points that run the approximate aggregations on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltrace.operators.segments import build_segments
from dwelltrace.plans.scratch import scratch_folder, write_and_read
from dwelltrace.sketches.audience import (
    estimate_audience_overlaps,
    build_daily_sketches,
    estimate_audiences,
)
from dwelltrace.sketches.distributions import (
    estimate_dwell_quantiles,
    find_heavy_hitters,
)
from dwelltrace.sources import dataset


def approx_audience(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write daily sketches, then estimate distinct users and sessions per activity from them."""
    folder = folder or scratch_folder(spark, "audience_sketches")
    sketches = build_daily_sketches(dataset.events(spark, data_dir))
    return estimate_audiences(write_and_read(sketches, folder))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of the 20 most common activities."""
    return estimate_audience_overlaps(dataset.events(spark, data_dir))


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles for each activity."""
    return estimate_dwell_quantiles(build_segments(dataset.events(spark, data_dir)))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions and users that send a large share of all events."""
    return find_heavy_hitters(dataset.events(spark, data_dir))
