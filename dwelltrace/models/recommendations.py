"""Activity recommendations using cluster-based collaborative filtering."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.models.training import with_cluster
from dwelltrace.plans.ordered import OrderedGroups, row_number
from dwelltrace.plans.ranges import explode_range
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import Lookup, salted_join

_NUM_HASH_FEATURES = 2_048
_GLOBAL_RANKING_ID = -1


def recommend_activities(
    events: DataFrame, top_n: int = 5, num_clusters: int = 32
) -> DataFrame:
    """Recommend to each user in `events` up to `top_n` activities they have not used.

    Users are grouped into `num_clusters` clusters by the activities they have used. An activity's
    `score` is the fraction of the user's cluster that has used it, smoothed by counting the global
    usage rate as one extra member. This breaks ties and ranks activities unseen in the cluster.

    No user-user or user-activity cross join is needed: for a user with n activities, the best
    candidates are within the first n + `top_n` of the cluster ranking or the global ranking.
    """
    interactions = materialize(
        events.select("user_id", "activity_type").dropna().distinct()
    )
    users = materialize(_assign_user_clusters(interactions, num_clusters))
    rankings = Lookup(
        _rank_activities_by_popularity(interactions, users), "chart", "place"
    )

    user_rankings = users.withColumn(
        "chart", F.explode(F.array("cluster_no", F.lit(_GLOBAL_RANKING_ID)))
    )
    candidate_ranks = explode_range(
        user_rankings, "place", F.lit(1), F.col("tried_count") + top_n
    )
    cluster_sizes = users.groupBy("cluster_no").agg(F.count("*").alias("members"))
    score_window = Window.partitionBy("user_id").orderBy(
        F.desc("score"), "activity_type"
    )
    return (
        rankings.attach(candidate_ranks)
        .join(F.broadcast(cluster_sizes), "cluster_no")
        .groupBy("user_id", "activity_type")
        .agg(F.max(F.col("votes") / (F.col("members") + 1)).alias("score"))
        .join(interactions, ["user_id", "activity_type"], "left_anti")
        .withColumn("rank_no", F.row_number().over(score_window))
        .where(F.col("rank_no") <= top_n)
        .select("user_id", F.col("rank_no").cast("long"), "activity_type", "score")
    )


def _assign_user_clusters(interactions: DataFrame, num_clusters: int) -> DataFrame:
    """Cluster users by their activities, hashed into buckets to bound the collected set size."""
    buckets = F.collect_set(
        F.pmod(F.xxhash64("activity_type"), F.lit(_NUM_HASH_FEATURES * 8))
    )
    profiles = materialize(
        interactions.groupBy("user_id").agg(
            buckets.alias("slots"), F.count("*").alias("tried_count")
        )
    )
    hashing_tf = HashingTF(
        inputCol="slots",
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    clustered = with_cluster(
        hashing_tf.transform(profiles),
        "user_id",
        num_clusters,
        distanceMeasure="cosine",
        maxIter=15,
    )
    return clustered.select("user_id", "cluster_no", "tried_count")


def _rank_activities_by_popularity(
    interactions: DataFrame, users: DataFrame
) -> DataFrame:
    """Rank activities by popularity, within each cluster and globally.

    `chart` identifies the ranking, `votes` is the popularity and `place` is the rank.
    """
    user_counts = materialize(
        salted_join(interactions, users, ["user_id"])
        .groupBy(F.col("cluster_no").alias("chart"), "activity_type")
        .count()
    )
    global_rates = user_counts.groupBy("activity_type").agg(
        (F.sum("count") / users.count()).alias("votes")
    )
    popularity = materialize(
        user_counts.join(global_rates, "activity_type")
        .select(
            "activity_type", (F.col("count") + F.col("votes")).alias("votes"), "chart"
        )
        .unionByName(global_rates.withColumn("chart", F.lit(_GLOBAL_RANKING_ID)))
        .withColumn("fewest_last", -F.col("votes"))
    )
    ranking = OrderedGroups.of(popularity, ["chart"], ["fewest_last", "activity_type"])
    return ranking.add(place=row_number()).rows.drop("fewest_last")
