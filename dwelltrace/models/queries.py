"""Queries that run each model on a dataset directory. The archive's last week is the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import WEEK_MS
from dwelltrace.models.behaviour import compute_anomaly_scores, cluster_sessions
from dwelltrace.models.classifiers import predict_bot_scores, predict_purchase_scores
from dwelltrace.models.embeddings import (
    embed_activities,
    correct_activity_typos,
    with_related_activity,
)
from dwelltrace.models.forecast import forecast_arrivals
from dwelltrace.models.next_activity import predict_next_activities
from dwelltrace.models.recommendations import recommend_activities
from dwelltrace.sources import dataset

HOLDOUT_START_MS = dataset.EVENTS_CLOCK_MS - WEEK_MS


def next_activity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next activity at each step of the held-out sessions."""
    return predict_next_activities(dataset.events(spark, data_dir), HOLDOUT_START_MS)


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out session's purchase probability from its first five events."""
    return predict_purchase_scores(dataset.events(spark, data_dir), HOLDOUT_START_MS)


def bot_session_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bot classifier on labelled sessions and score every session."""
    labels = dataset.session_labels(spark, data_dir)
    return predict_bot_scores(dataset.events(spark, data_dir), labels, HOLDOUT_START_MS)


def session_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sessions into six behavioural clusters by their activity distribution."""
    return cluster_sessions(dataset.events(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sessions by an anomaly score based on activity sequence, timing and length."""
    return compute_anomaly_scores(dataset.events(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the held-out week's hourly session arrivals and return them with the actuals."""
    return forecast_arrivals(dataset.events(spark, data_dir), HOLDOUT_START_MS)


def activity_recommendations(
    spark: SparkSession, data_dir: str, feature_prefix: str = "widget_"
) -> DataFrame:
    """Recommend five product features that each user had not used before the held-out week."""
    is_feature = F.col("activity_type").startswith(feature_prefix)
    is_training = F.col("ts_ms") < HOLDOUT_START_MS
    return recommend_activities(
        dataset.events(spark, data_dir).where(is_feature & is_training)
    )


def activity_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each activity name, and find related names and misspellings."""
    return with_related_activity(embed_activities(dataset.events(spark, data_dir)))


def respell_office_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled activity names in the back-office events."""
    return correct_activity_typos(dataset.office_events(spark, data_dir))
