"""Readers for a dataset directory, which stores each table as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwelltrace import schemas

# End times of the dataset's consecutive periods. Queries evaluate session timeouts against these
# by default, so their results do not depend on when they run.
TIMELINES_CLOCK_MS = 1_740_355_200_000  # 2025-02-24 00:00 UTC
SNAPSHOT_CLOCK_MS = 1_740_960_000_000  # 2025-03-03 00:00 UTC
EVENTS_CLOCK_MS = 1_743_379_200_000  # 2025-03-31 00:00 UTC
MESSAGES_CLOCK_MS = 1_743_638_400_000  # 2025-04-03 00:00 UTC


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of decoded events."""
    return _read_table(spark, data_dir, "activity_events", schemas.EVENT)


def office_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from back-office tools, whose activity names are entered manually."""
    return _read_table(spark, data_dir, "office_events", schemas.EVENT)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records as delivered by the message broker."""
    return _read_table(spark, data_dir, "activity_messages", schemas.MESSAGE)


def stored_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sessions table written by a previous job."""
    return _read_table(spark, data_dir, "stored_sessions", schemas.SESSION)


def stored_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the segments table written by a previous job."""
    return _read_table(spark, data_dir, "stored_segments", schemas.SEGMENT)


def stored_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical sessions with their nested segments."""
    return _read_table(spark, data_dir, "stored_timelines", schemas.TIMELINE)


def session_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels that classify sessions as bot or human."""
    return _read_table(spark, data_dir, "session_labels", schemas.SESSION_LABEL)
