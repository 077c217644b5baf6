"""Streaming queries, each run to completion on a replay of a dataset directory.

Every function writes to a new warehouse in the shared directory and returns the result read back
from the published tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.plans.scratch import scratch_folder
from dwelltrace.plans.skew import salted_join
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.sources import dataset
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS, MESSAGES_CLOCK_MS
from dwelltrace.sources.replay import replay
from dwelltrace.streaming.arrivals import ARRIVAL_COLUMNS
from dwelltrace.streaming.checkouts import CheckoutOutcomes
from dwelltrace.streaming.clock import with_final_heartbeat
from dwelltrace.streaming.current_activity import CurrentActivity
from dwelltrace.streaming.deduplication import Deduplication
from dwelltrace.streaming.episodes import FloodAlerts, UserVisits
from dwelltrace.streaming.expiry import IdleExpiry
from dwelltrace.streaming.feed import SessionFeed
from dwelltrace.streaming.ingest import MessageIngest
from dwelltrace.streaming.retirement import SessionRetirement
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.streaming.windows import ActivityWindows
from dwelltrace.tables.published import TABLES
from dwelltrace.tables.warehouse import Warehouse


def _available_now_schedule(spark: SparkSession) -> Schedule:
    return Schedule(scratch_folder(spark, "checkpoint"), interval_ms=None)


def _replay_in_arrival_order(events: DataFrame, clock_ms: int) -> DataFrame:
    return replay(
        with_final_heartbeat(events.select(*ARRIVAL_COLUMNS), clock_ms),
        ["received_ms", "seq"],
    )


def stream_session_tracker(
    spark: SparkSession,
    data_dir: str,
    topics: Sequence[str] | None = None,
    rules: SessionRules = DEFAULT_RULES,
    clock_ms: int = MESSAGES_CLOCK_MS,
    warehouse: Warehouse | None = None,
    checkpoint: str | None = None,
    interval_ms: int | None = None,
) -> DataFrame:
    """Maintain the sessions and segments tables from a single stream of raw messages.

    Returns the segments joined to their sessions. The checkpoint, in the warehouse by default, also
    stores the replayed messages, so a second run resumes and changes nothing. `interval_ms` sets
    the trigger interval; `python -m dwelltrace track` uses five seconds on a live stream.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    checkpoint = checkpoint or warehouse.path("checkpoints/replay")
    tracker = SessionTracker(warehouse, rules=rules, clock_ms=clock_ms, preview_rows=20)
    messages = replay(
        dataset.read_messages(spark, data_dir), folder=f"{checkpoint}/messages"
    )
    schedule = Schedule(checkpoint, interval_ms)
    query = tracker.start_on_messages(messages, schedule, topics)
    if interval_ms is not None:
        query.processAllAvailable()
        query.stop()
    query.awaitTermination()
    sessions = tracker.sessions.read().withColumnsRenamed(
        {name: f"session_{name}" for name in ("user_id", "start_ms", "end_ms")}
    )
    return salted_join(tracker.segments.read(), sessions, ["session_id"])


def stream_sessions_table(
    spark: SparkSession, data_dir: str, clock_ms: int = MESSAGES_CLOCK_MS
) -> DataFrame:
    """Maintain a table of all sessions seen so far from a stream of raw messages."""
    tracker = SessionTracker(Warehouse.scratch(spark), ["sessions"], clock_ms=clock_ms)
    messages = replay(dataset.read_messages(spark, data_dir))
    tracker.start_on_messages(
        messages, _available_now_schedule(spark)
    ).awaitTermination()
    return tracker.sessions.read()


def stream_segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the segments table from raw messages, merging late events in event-time order."""
    tracker = SessionTracker(Warehouse.scratch(spark), clock_ms=MESSAGES_CLOCK_MS)
    messages = replay(dataset.read_messages(spark, data_dir))
    tracker.start_on_messages(
        messages, _available_now_schedule(spark)
    ).awaitTermination()
    return tracker.segments.read()


def stream_timelines(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Maintain each session's nested timeline from events that may arrive out of order."""
    tracker = SessionTracker(Warehouse.scratch(spark), TABLES, clock_ms=clock_ms)
    events = replay(dataset.events(spark, data_dir))
    tracker.start(events, _available_now_schedule(spark)).awaitTermination()
    return tracker.timelines.read()


def stream_restart(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Stop the tracking job after its first micro-batch, then resume it from the checkpoint.

    Returns each session with its event and segment counts, which reveal data loss or duplicates.
    """
    warehouse = Warehouse.scratch(spark)
    events = replay(dataset.events(spark, data_dir))
    schedule = _available_now_schedule(spark)
    for run_schedule in (replace(schedule, stop_after=lambda _: True), schedule):
        tracker = SessionTracker(warehouse, clock_ms=clock_ms)
        tracker.start(events, run_schedule).awaitTermination()
    counts = (
        tracker.segments.read()
        .groupBy("session_id")
        .agg(F.count("*").alias("segment_count"))
    )
    return tracker.sessions.read("event_count").join(counts, "session_id")


def archive_to_stream_handover(
    spark: SparkSession, data_dir: str, clock_ms: int = MESSAGES_CLOCK_MS
) -> DataFrame:
    """Backfill the sessions table from the archive, then continue from the message stream."""
    warehouse = Warehouse.scratch(spark)
    tracker = SessionTracker(
        warehouse, ["sessions"], clock_ms=clock_ms, drop_redeliveries=True
    )
    tracker.seed(dataset.events(spark, data_dir))
    messages = replay(dataset.read_messages(spark, data_dir))
    tracker.start_on_messages(
        messages, _available_now_schedule(spark)
    ).awaitTermination()
    return tracker.sessions.read("event_count")


def live_clock_tracking(
    spark: SparkSession, data_dir: str, interval_ms: int = 500
) -> DataFrame:
    """Track sessions by wall-clock time, refreshing the tables even when no messages arrive.

    `python -m dwelltrace track --kafka ...` runs this job continuously. Here it stops once the
    replayed topics are fully consumed and one more micro-batch has run, and the sessions table is
    returned as of that point.
    """
    tracker = SessionTracker(Warehouse.scratch(spark))
    messages = replay(dataset.read_messages(spark, data_dir))
    schedule = Schedule(
        scratch_folder(spark, "checkpoint"), interval_ms, until_silent=True
    )
    tracker.start_on_messages(messages, schedule).awaitTermination()
    return tracker.sessions.read()


def stream_session_feed(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Append session updates to a change feed and derive the current sessions from it."""
    job = SessionFeed(Warehouse.scratch(spark))
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.sessions(clock_ms)


def stream_ingest(
    spark: SparkSession, data_dir: str, topics: Sequence[str] = ("web", "app")
) -> DataFrame:
    """Ingest the subscribed topics into the archive and quarantine, and return hourly counts."""
    job = MessageIngest(Warehouse.scratch(spark), topics)
    messages = replay(dataset.read_messages(spark, data_dir))
    job.start(messages, _available_now_schedule(spark)).awaitTermination()
    return job.hourly_counts()


def stream_idle_expiry(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Emit an expiry notice each time a session goes idle, for refreshes up to `clock_ms`."""
    job = IdleExpiry(Warehouse.scratch(spark))
    received_events = dataset.events(spark, data_dir).where(
        F.col("received_ms") < clock_ms
    )
    job.start(
        _replay_in_arrival_order(received_events, clock_ms),
        _available_now_schedule(spark),
    ).awaitTermination()
    return job.notices.read()


def stream_current_activity(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Count active sessions per activity and record each change up to `clock_ms`."""
    job = CurrentActivity(Warehouse.scratch(spark))
    received_events = dataset.events(spark, data_dir).where(
        F.col("received_ms") < clock_ms
    )
    job.start(
        _replay_in_arrival_order(received_events, clock_ms),
        _available_now_schedule(spark),
    ).awaitTermination()
    return job.history.read()


def stream_retire_sessions(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Emit and evict sessions after 30 minutes of inactivity; include those open at `clock_ms`."""
    job = SessionRetirement(Warehouse.scratch(spark))
    schedule = _available_now_schedule(spark)
    events = _replay_in_arrival_order(dataset.events(spark, data_dir), clock_ms)
    job.start(events, schedule).awaitTermination()
    job.publish_open(schedule)
    return job.all_records(clock_ms)


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream, keeping the first arrival of each event."""
    job = Deduplication(Warehouse.scratch(spark))
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.unique_events.read()


def stream_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, sessions and users per activity in 10-minute windows with a 5-minute slide."""
    job = ActivityWindows(Warehouse.scratch(spark))
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.windows.read()


def stream_user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events into visits by inactivity gap, ignoring session IDs."""
    job = UserVisits(Warehouse.scratch(spark))
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.visits.read()


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per burst in which a session sends 20 or more events per minute."""
    job = FloodAlerts(Warehouse.scratch(spark))
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.alerts.read().drop("end_ms")


def stream_checkout_outcomes(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Match each checkout to the purchase that follows it, and report abandoned checkouts."""
    job = CheckoutOutcomes(Warehouse.scratch(spark), clock_ms=clock_ms)
    job.start(
        replay(dataset.events(spark, data_dir)), _available_now_schedule(spark)
    ).awaitTermination()
    return job.outcomes.read()
