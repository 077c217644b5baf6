"""Unsupervised models: session clustering and anomaly detection."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.models.training import most_common_activities, with_cluster
from dwelltrace.operators.segments import with_previous_event
from dwelltrace.plans.ordered import OrderedGroups, running_sum
from dwelltrace.plans.ranking import exact_percentiles
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, with_group_totals

# Features and scores are fixed-point (thousandths), so percentiles and ranks are exact and cheap.
_FIXED_POINT_SCALE = 1_000
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.1 * _FIXED_POINT_SCALE


def cluster_sessions(
    events: DataFrame, num_clusters: int = 6, num_activities: int = 10
) -> DataFrame:
    """Cluster sessions by the fraction of their events in each of the most common activities.

    `distance` is the Euclidean distance from a session's feature vector to its cluster centroid.
    """
    activity_shares = [
        F.count_if(F.col("activity_type") == activity) / F.count("*")
        for activity in most_common_activities(events, num_activities)
    ]
    sessions = materialize(
        events.groupBy("session_id").agg(
            F.count("*").alias("event_count"),
            F.array(*activity_shares).cast("array<double>").alias("mix"),
        )
    ).withColumn("features", array_to_vector(F.col("mix")))
    clustered = with_cluster(
        sessions, "session_id", num_clusters, tries=2, maxIter=40, tol=1e-3
    )

    dims = range(len(activity_shares))
    # Decimal sums are order-independent, which keeps the distances deterministic across runs.
    centroid = F.array(
        *(F.avg(F.col("mix")[dim].cast("decimal(18, 17)")) for dim in dims)
    )
    centroids = clustered.groupBy("cluster_no").agg(
        centroid.cast("array<double>").alias("mean")
    )
    squared_diffs = ((F.col("mix")[dim] - F.col("mean")[dim]) ** 2 for dim in dims)
    distance = F.sqrt(sum(squared_diffs, F.lit(0)))
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        "session_id", "event_count", "cluster_no", distance.alias("distance")
    )


def compute_anomaly_scores(events: DataFrame) -> DataFrame:
    """Rank sessions by anomaly score and report the feature that contributes most to each.

    Features:
        path: Mean surprisal of the session's activity transitions, estimated from all sessions.
        pace: Mean of the log gaps between events.
        rhythm: Variability of the log gaps, which is low for scripted traffic.
        size: Log of the event count.
        duration: Log of the session duration.

    Each non-null feature is converted to a robust z-score (median and IQR), so outliers do not
    shift the baseline. `anomaly_score` is the L2 norm of the z-scores, `main_trait` and
    `main_deviation` give the largest by magnitude, and `rank_no` is 1 for the most anomalous.
    """
    features = _extract_session_features(events)
    feature_cols = features.drop("session_id").columns
    feature_values = materialize(
        features.unpivot("session_id", feature_cols, "trait", "value")
        .dropna(subset="value")
        .withColumn("value", F.round(F.col("value") * _FIXED_POINT_SCALE).cast("long"))
    )
    quartiles = exact_percentiles(
        feature_values, ["trait"], "value", low=25, median=50, high=75
    )
    iqr = F.col("high") - F.col("low")
    robust_stddev = F.greatest(iqr / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    z_score = F.round(
        (F.col("value") - F.col("median")) / robust_stddev * _FIXED_POINT_SCALE
    ).cast("long")
    top_feature = F.max(F.struct(F.abs(z_score), "trait", z_score.alias("deviation")))
    scores = materialize(
        feature_values.join(F.broadcast(quartiles), "trait")
        .groupBy("session_id")
        .agg(
            (-F.round(F.sqrt(F.sum(z_score * z_score))).cast("long")).alias(
                "usualness"
            ),
            top_feature["trait"].alias("main_trait"),
            (top_feature["deviation"] / _FIXED_POINT_SCALE).alias("main_deviation"),
        )
    )
    ranks = (
        OrderedGroups.of_distinct(scores.groupBy("usualness").count(), [], "usualness")
        .add(up_to=running_sum("count"))
        .rows.select(
            "usualness", (F.col("up_to") - F.col("count") + 1).alias("rank_no")
        )
    )
    ranked = Lookup(ranks, "usualness").attach(scores)
    return ranked.select(
        "session_id",
        "rank_no",
        (-F.col("usualness") / _FIXED_POINT_SCALE).alias("anomaly_score"),
        "main_trait",
        "main_deviation",
    )


def _extract_session_features(events: DataFrame) -> DataFrame:
    gap_ms = F.col("ts_ms") - F.col("previous_ms")
    log_gap = F.when(gap_ms > 0, F.log(gap_ms))
    session_transitions = materialize(
        with_previous_event(events)
        .rows.groupBy(
            "session_id",
            F.xxhash64("previous_activity").alias("origin"),
            F.xxhash64("activity_type").alias("target"),
        )
        .agg(
            F.count("*").alias("events"),
            F.sum(gap_ms).alias("spent_ms"),
            F.count(log_gap).alias("pauses"),
            F.sum(log_gap).alias("pace_sum"),
            F.sum(log_gap * log_gap).alias("pace_squares"),
        )
    )
    transition_counts = session_transitions.groupBy("origin", "target").agg(
        F.sum("events").alias("moves")
    )
    surprisals = with_group_totals(
        transition_counts, ["origin"], leaving=F.sum("moves")
    ).select(
        "origin",
        "target",
        F.log((F.col("leaving") + 1) / F.col("moves")).alias("surprise"),
    )

    mean_log_gap = F.try_divide(F.sum("pace_sum"), F.sum("pauses"))
    variance = F.try_divide(F.sum("pace_squares"), F.sum("pauses")) - mean_log_gap**2
    return (
        Lookup(surprisals, "origin", "target")
        .attach(session_transitions)
        .groupBy("session_id")
        .agg(
            (F.sum(F.col("surprise") * F.col("events")) / F.sum("events")).alias(
                "path"
            ),
            mean_log_gap.alias("pace"),
            F.when(F.sum("pauses") >= 5, F.log(F.sqrt(F.abs(variance)) + 0.05)).alias(
                "rhythm"
            ),
            F.log(F.sum("events")).alias("size"),
            F.log(F.sum("spent_ms")).alias("duration"),
        )
    )
