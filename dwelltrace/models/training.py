"""Shared training helpers: deterministic partitioning, logistic regression and k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.scratch import cached, materialize
from dwelltrace.session import get_parallel_task_count

# Task completion order affects the low bits of floating-point sums, so scores are rounded to
# keep them reproducible.
SCORE_DIGITS = 6
_ROWS_PER_TASK = 10_000


def most_common_activities(events: DataFrame, top_n: int) -> list[str]:
    """Return the `top_n` most frequent activities, breaking ties by name in ascending order."""
    counts = events.groupBy("activity_type").count()
    top_activities = counts.orderBy(F.desc("count"), "activity_type").limit(top_n)
    return [row.activity_type for row in top_activities.collect()]


def _repartition_deterministically(
    df: DataFrame, key: str, row_count: int
) -> DataFrame:
    """Partition and sort by a unique key so that seeded algorithms are reproducible across runs."""
    num_partitions = min(
        get_parallel_task_count(df.sparkSession), 1 + row_count // _ROWS_PER_TASK
    )
    return df.repartition(num_partitions, key).sortWithinPartitions(key)


def with_probability(
    sessions: DataFrame, output_column: str, features: Sequence[Column], label: Column
) -> DataFrame:
    """Add `output_column`: the probability of `label` from a logistic regression on `features`.

    The model trains on rows with a non-null label and scores all rows. If the training rows do
    not contain both classes, every row gets the Laplace-smoothed positive rate. Null features
    are treated as 0.
    """
    values = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    df = materialize(
        sessions.withColumns({"features": values, "label": label.cast("double")})
    )
    num_labelled, num_positive = df.agg(
        F.count("label"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positive in (0, num_labelled):
        return sessions.withColumn(
            output_column, F.lit((num_positive + 1) / (num_labelled + 2))
        )

    df = df.withColumn("features", array_to_vector(F.col("features")))
    train_df = df.dropna(subset="label").select("session_id", "features", "label")
    with cached(
        _repartition_deterministically(train_df, "session_id", num_labelled)
    ) as train_df:
        model = LogisticRegression(
            regParam=10 / num_labelled, maxIter=50, tol=1e-4
        ).fit(train_df)
    probability = F.round(vector_to_array(F.col("probability"))[1], SCORE_DIGITS)
    return model.transform(df).select(
        *sessions.columns, probability.alias(output_column)
    )


def with_cluster(
    df: DataFrame, key: str, num_clusters: int, tries: int = 1, **options
) -> DataFrame:
    """Add `cluster_no` by k-means on `features`, using the lowest-cost model of `tries` seeds."""
    row_count = df.count()
    if row_count == 0:
        return df.withColumn("cluster_no", F.lit(0))
    with cached(
        _repartition_deterministically(df.select(key, "features"), key, row_count)
    ) as train_df:
        models = [
            KMeans(
                k=num_clusters, seed=seed, predictionCol="cluster_no", **options
            ).fit(train_df)
            for seed in range(tries)
        ]
    best_model = min(
        models,
        key=lambda model: round(model.summary.trainingCost / row_count, SCORE_DIGITS),
    )
    return best_model.transform(df)
