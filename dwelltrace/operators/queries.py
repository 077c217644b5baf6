"""Queries that run each core transformation on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.operators import decode, history, stretches, timelines, users
from dwelltrace.operators.clocks import correct_times
from dwelltrace.operators.mapping import as_events
from dwelltrace.operators.salvage import salvage_events
from dwelltrace.operators.sampling import sample_whole_sessions
from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import summarize_sessions
from dwelltrace.plans.scratch import materialize, scratch_folder, write_and_read
from dwelltrace.rules import DEFAULT_RULES
from dwelltrace.schemas import SEGMENT_COLUMNS, SESSION_COLUMNS
from dwelltrace.sources import dataset
from dwelltrace.sources.json_lines import (
    EVENT_JSON,
    SEGMENT_JSON,
    SESSION_JSON,
    TIMELINE_JSON,
    JsonFormat,
)


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw JSON messages into typed events, dropping invalid messages."""
    return decode.decode_messages(dataset.read_messages(spark, data_dir)).drop(
        "batch_id"
    )


def rejected_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write invalid messages and their reject reasons to a quarantine folder."""
    folder = folder or scratch_folder(spark, "quarantine")
    validated = decode.validate_messages(dataset.read_messages(spark, data_dir))
    rejected = decode.select_rejected_messages(validated)
    return write_and_read(
        rejected.select("seq", "topic", "msg_value", "reject_reason"), folder
    )


def recover_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from rejected messages that have only minor format violations."""
    validated = decode.validate_messages(dataset.read_messages(spark, data_dir))
    return salvage_events(decode.select_rejected_messages(validated))


def correct_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct event timestamps that are unset, in seconds or ahead of their arrival time."""
    return correct_times(dataset.events(spark, data_dir))


def session_summary(
    spark: SparkSession, data_dir: str, clock_ms: int = dataset.EVENTS_CLOCK_MS
) -> DataFrame:
    """Summarize each session's user, start and end times, status and end reason."""
    return summarize_sessions(dataset.events(spark, data_dir), clock_ms)


def activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each session's consecutive events with the same activity into segments."""
    return build_segments(dataset.events(spark, data_dir))


def session_timelines(
    spark: SparkSession, data_dir: str, clock_ms: int = dataset.EVENTS_CLOCK_MS
) -> DataFrame:
    """Build one nested record per session, with its summary and its ordered segments."""
    return timelines.build_timelines(dataset.events(spark, data_dir), clock_ms)


def session_timeline_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate each session's nested segments to bound row size regardless of session length."""
    return timelines.paginate_timelines(
        build_segments(dataset.events(spark, data_dir)), page_size
    )


def flatten_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored nested timelines into flat segment rows."""
    return timelines.explode_timelines(dataset.stored_timelines(spark, data_dir))


def mapped_table_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build segments from the `events` table, which has a different schema and no session ids.

    Each user gets one session per three-day window, and a purchase serves as the end marker. Rows
    are deduplicated first, since exact duplicates share a sort key and cannot be split across
    partitions.
    """
    event_type = F.col("event_type")
    activity = F.when(event_type == "purchase", DEFAULT_RULES.end_activity).otherwise(
        event_type
    )
    events = as_events(
        spark.read.parquet(dataset.table_path(data_dir, "events")),
        user_id="user_id",
        activity_type=activity,
        time="ts",
        seq=F.struct("event_id", activity.alias("activity_type")),
        session_period_ms=3 * DAY_MS,
    )
    return build_segments(materialize(events.distinct(), columnar=True)).select(
        *SEGMENT_COLUMNS
    )


def session_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each time an ended session became active again, with its previous end reason."""
    return history.find_session_reopenings(dataset.events(spark, data_dir))


def split_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each session into periods of continuous activity."""
    return stretches.split_into_activity_periods(dataset.events(spark, data_dir))


def timeout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare timeouts by how often each would end a session that later resumed."""
    return stretches.compare_timeouts(dataset.events(spark, data_dir))


def fill_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing user ids from other events in the same session."""
    filled = users.fill_missing_user_ids(dataset.events(spark, data_dir))
    return filled.select("seq", "session_id", "ts_ms", "user_id", "user_source")


def session_user_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sessions with multiple users, and the user each session is attributed to."""
    return users.find_shared_sessions(dataset.events(spark, data_dir))


def identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve guest ids and accounts that appear in the same sessions into identities."""
    return users.link_identities(dataset.events(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for a deterministic 10% sample of sessions."""
    return sample_whole_sessions(dataset.events(spark, data_dir))


def _export_and_load(df: DataFrame, json_format: JsonFormat, folder: str) -> DataFrame:
    json_format.write(df, folder)
    return json_format.read(df.sparkSession, folder)


def export_events_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the events as JSON lines in the producers' format, and load the files back."""
    folder = folder or scratch_folder(spark, "events_json")
    loaded = _export_and_load(dataset.events(spark, data_dir), EVENT_JSON, folder)
    return loaded.select("session_id", "user_id", "activity_type", "ts_ms", "json_text")


def export_snapshot_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the stored sessions and segments as flat JSON lines, and load the files back."""
    folder = folder or scratch_folder(spark, "snapshot_json")
    sessions, segments = (
        _export_and_load(df, json_format, f"{folder}/{name}").withColumn(
            "source", F.lit(name)
        )
        for name, df, json_format in (
            ("sessions", dataset.stored_sessions(spark, data_dir), SESSION_JSON),
            ("segments", dataset.stored_segments(spark, data_dir), SEGMENT_JSON),
        )
    )
    return sessions.unionByName(segments, allowMissingColumns=True).select(
        "source",
        "session_id",
        "user_id",
        "activity_type",
        "start_ms",
        "end_ms",
        "status",
        "json_text",
    )


def export_timelines_json(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export each stored timeline as one nested JSON document, and load the files back."""
    folder = folder or scratch_folder(spark, "timelines_json")
    loaded = _export_and_load(
        dataset.stored_timelines(spark, data_dir), TIMELINE_JSON, folder
    )
    segment_count = F.array_size("segments").cast("long").alias("segment_count")
    return loaded.select(*SESSION_COLUMNS, segment_count, "json_text")
