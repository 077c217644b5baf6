"""Entry points that run the data quality checks on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltrace.quality.arrivals import compute_daily_lateness, compute_activity_drift
from dwelltrace.quality.audit import audit_tables
from dwelltrace.quality.messages import profile_payload_fields, find_offset_gaps
from dwelltrace.sources import dataset


def audit_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored sessions and segments, individually and against each other."""
    return audit_tables(
        dataset.stored_sessions(spark, data_dir),
        dataset.stored_segments(spark, data_dir),
    )


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types that producers send over time, to detect schema drift."""
    return profile_payload_fields(dataset.read_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges that never reached the consumer."""
    return find_offset_gaps(dataset.read_messages(spark, data_dir))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for late and out-of-order events."""
    return compute_daily_lateness(dataset.events(spark, data_dir))


def activity_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's activity distribution with the prior week to detect outages and bugs."""
    return compute_activity_drift(dataset.events(spark, data_dir))
