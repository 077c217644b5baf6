"""Tests that a restart does not reprocess a completed refresh."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.operators.segments import build_segments
from dwelltrace.schemas import SEGMENT_COLUMNS
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.tracker import SessionTracker
from tests.support import Event, Inbox, create_event_df, rows_of, script, unreadable


def test_restart_writes_no_duplicate_events_and_finds_ended_sessions(
    spark, warehouse, tmp_path
):
    first_batch = [*script("view@0 view@20"), Event(2, "anonymous", None, "view", 5)]
    second_batch = script("click@10", first_seq=4)
    null_session_event = Event(3, None, "u", "view", 7)
    inbox = Inbox(spark, tmp_path / "inbox").deliver(
        [*first_batch, first_batch[0], null_session_event], second_batch
    )
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)
    for run_schedule in (replace(schedule, stop_after=lambda _: True), schedule):
        tracker = SessionTracker(warehouse, clock_ms=DAY_MS)
        tracker.start(inbox.stream, run_schedule).awaitTermination()

    assert rows_of(tracker.sessions.read("event_count")) == [
        ("anonymous", None, 5, 5, "end", 1),
        ("s", "u", 0, 20, "end", 4),
    ]
    segments_df = build_segments(create_event_df(spark, first_batch + second_batch))
    assert rows_of(tracker.segments.read()) == rows_of(segments_df, *SEGMENT_COLUMNS)
    assert rows_of(tracker.journal.read(), "seq") == [(0,), (1,), (2,), (4,)]


def test_retrying_completed_refresh_only_expires_idle_sessions(spark, warehouse):
    events_df = create_event_df(spark, script("view@0 click@5"))
    SessionTracker(warehouse, clock_ms=0).refresh(events_df, "first")
    restarted_tracker = SessionTracker(warehouse, clock_ms=DAY_MS)
    with unreadable(Path(warehouse.path("segments")).glob("*/*.parquet")):
        for _ in range(2):
            restarted_tracker.refresh(events_df, "first")
    assert rows_of(restarted_tracker.sessions.read("event_count")) == [
        ("s", "u", 0, 5, "end", 2)
    ]


def test_completed_refresh_is_reprocessed_after_backfill(spark, warehouse):
    archived_df, streamed_df = (
        create_event_df(spark, [event]) for event in script("view@0 click@5")
    )
    tracker = SessionTracker(warehouse, ["sessions"], clock_ms=0)
    tracker.refresh(streamed_df, "first")
    tracker.seed(archived_df)
    tracker.refresh(streamed_df, "first")
    assert rows_of(tracker.sessions.read("event_count")) == [
        ("s", "u", 0, 5, "active", 2)
    ]
