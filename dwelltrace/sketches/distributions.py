"""Approximate dwell time quantiles and heavy-hitter detection."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DWELL_PERCENTILES = (50, 90, 99)
_NUM_MERGE_TASKS = 256


def estimate_dwell_quantiles(
    segments: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Return the exact min and max and approximate percentiles of segment duration per activity."""
    duration_ms = F.col("end_ms") - F.col("start_ms")
    quantiles = F.percentile_approx(
        duration_ms,
        [percent / 100 for percent in _DWELL_PERCENTILES],
        math.ceil(1 / rank_error),
    )
    return segments.groupBy("activity_type").agg(
        F.count("*").alias("segment_count"),
        F.min(duration_ms).alias("min_ms"),
        F.max(duration_ms).alias("max_ms"),
        *(
            quantiles[i].alias(f"p{percent}_ms")
            for i, percent in enumerate(_DWELL_PERCENTILES)
        ),
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the sessions and users that send more than `min_share` of all events, in one pass.

    All such ids are returned, and none with less than half that share. The count error is below a
    quarter of that share. Only fixed-size frequent-items sketches are shuffled, never the raw ids,
    and they are merged in two stages so that no task receives one from every input split.
    """
    max_hitters = math.ceil(2 / min_share)
    # A sketch that tracks m items has an error of at most 3.5 / m of the total row count.
    max_tracked = F.lit(math.ceil(3.5 * 4 / min_share))
    ids = events.select(
        F.col("session_id").alias("session"), F.col("user_id").alias("user")
    )
    sketches = (
        ids.unpivot([], ids.columns, "id_kind", "id_value")
        .groupBy("id_kind", F.spark_partition_id() % _NUM_MERGE_TASKS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("id_value"), max_tracked
            ).alias("sketch"),
            F.count("*").alias("events"),
        )
        .groupBy("id_kind")
        .agg(
            F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
                "sketch"
            ),
            F.sum("events").alias("total_events"),
        )
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_hitters + 1)
    )
    return (
        sketches.select("id_kind", F.inline(top_k), "total_events")
        .toDF("id_kind", "id_value", "approx_events", "total_events")
        .dropna(subset="id_value")
        .where(F.col("approx_events") >= 0.75 * min_share * F.col("total_events"))
    )
