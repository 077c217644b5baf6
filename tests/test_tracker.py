"""Tests for SessionTracker: out-of-order events, redeliveries, failures and wall-clock timeouts."""

from __future__ import annotations

import random
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dwelltrace.functions.epoch import DAY_MS, WEEK_MS
from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import summarize_sessions
from dwelltrace.operators.timelines import build_timelines
from dwelltrace.schemas import SEGMENT_COLUMNS, SESSION_COLUMNS
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from dwelltrace.streaming import tracker as tracker_module
from dwelltrace.streaming.clock import now_ms
from dwelltrace.streaming.queries import live_clock_tracking, stream_session_tracker
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.published import TABLES
from dwelltrace.tables.segments import SegmentsTable
from dwelltrace.tables.sessions import SessionsTable
from dwelltrace.tables.timelines import TimelinesTable
from tests.support import (
    Event,
    Inbox,
    Message,
    arrow_table,
    as_message,
    create_event_df,
    rows_of,
    script,
    read_stored_events,
    unreadable,
)


def _assert_matches_batch(spark, tracker: SessionTracker, events: list[Event]) -> None:
    df = create_event_df(spark, events)
    sessions = rows_of(
        summarize_sessions(df, tracker.clock_ms), *SESSION_COLUMNS, "event_count"
    )
    assert rows_of(tracker.sessions.read("event_count")) == sessions
    assert rows_of(tracker.segments.read()) == rows_of(
        build_segments(df), *SEGMENT_COLUMNS
    )
    if tracker.timelines:
        timelines_df = build_timelines(df, tracker.clock_ms)
        assert rows_of(tracker.timelines.read()) == rows_of(timelines_df)


def test_out_of_order_and_duplicate_events_match_batch_result(
    spark, warehouse, awkward_dir, as_if_huge, tmp_path
):
    events = read_stored_events(awkward_dir)
    random.Random(0).shuffle(events)
    inbox = Inbox(spark, tmp_path / "inbox").deliver(
        events[:1_500], events[1_000:] + events[-9:]
    )
    warehouse = replace(warehouse, period_ms=WEEK_MS)
    tracker = SessionTracker(
        warehouse, TABLES, clock_ms=EVENTS_CLOCK_MS, drop_redeliveries=True
    )
    tracker.start(
        inbox.stream, Schedule(str(tmp_path / "checkpoint"), None)
    ).awaitTermination()
    _assert_matches_batch(spark, tracker, events)


def test_random_sessions_across_partitions_match_batch_result_after_each_refresh(
    spark, warehouse
):
    rng, events = random.Random(11), []
    tracker = SessionTracker(replace(warehouse, period_ms=3), TABLES)
    for batch_id in range(3):
        batch = [
            Event(
                seq=len(events) + n,
                session_id=f"s{rng.randrange(400)}",
                user_id=rng.choice(["u", "v", None]),
                activity_type=rng.choice(["a", "a", "b", "end"]),
                ts_ms=EVENTS_CLOCK_MS + rng.randrange(6 + 4 * batch_id),
                batch_id=batch_id,
            )
            for n in range(900)
        ]
        events += batch
        tracker.clock_ms = EVENTS_CLOCK_MS + 60_000 + 3 * batch_id
        for _ in range(2 if batch_id == 1 else 1):
            tracker.refresh(create_event_df(spark, batch), f"batch {batch_id}")
        _assert_matches_batch(spark, tracker, events)


def test_redelivered_messages_change_only_event_count(spark, warehouse):
    events = script("view@0 click@5 / end@9")
    tracker = SessionTracker(warehouse, clock_ms=0)
    tracker.refresh(create_event_df(spark, events), "first")
    rows_before = rows_of(tracker.sessions.read()), rows_of(tracker.segments.read())
    tracker.refresh(create_event_df(spark, events[:2] * 2), "second")
    assert (
        rows_of(tracker.sessions.read()),
        rows_of(tracker.segments.read()),
    ) == rows_before


@pytest.mark.parametrize(
    "failing_table", [SessionsTable, SegmentsTable, TimelinesTable]
)
def test_restart_recovers_from_partially_failed_refresh(
    spark, warehouse, tmp_path, monkeypatch, failing_table
):
    events = script("view@0 view@20 / click@10 end@30") + script(
        " / view@5", "new", first_seq=10
    )
    events += script("view@1 click@2 / view@40", "in order", 20) + script(
        "view@-1", "idle", 30
    )
    batch_0, batch_1 = (
        [event for event in events if event.batch_id == n] for n in (0, 1)
    )
    inbox = Inbox(spark, tmp_path / "inbox").deliver(batch_0)
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)

    def run_tracker(clock_ms: int = 60_000) -> SessionTracker:
        tracker = SessionTracker(warehouse, TABLES, clock_ms=clock_ms)
        tracker.start(inbox.stream, schedule).awaitTermination()
        return tracker

    run_tracker(clock_ms=0)
    inbox.deliver(batch_1)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(failing_table, "absorb", lambda *_: 1 / 0)
        run_tracker()
    _assert_matches_batch(spark, run_tracker(), events)


def test_stopped_job_resumes_with_unprocessed_input(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox").deliver(
        *([event] for event in script("a@0 b@1 c@2"))
    )
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)
    processed = []

    def record_batch(batch_df, refresh_id):
        processed.append((refresh_id, batch_df.first().activity_type))

    early_stop_schedule = replace(schedule, stop_after=lambda _: len(processed) == 2)
    early_stop_schedule.start(inbox.stream, record_batch).awaitTermination()
    assert [activity for _, activity in processed] == ["a", "b"]
    schedule.start(inbox.stream, record_batch).awaitTermination()
    assert processed[0] not in processed[1:]
    assert [activity for _, activity in dict.fromkeys(processed)] == ["a", "b", "c"]


def test_processes_only_valid_messages_from_selected_topics(
    spark, warehouse, tmp_path, capsys
):
    valid, other_topic, invalid = script("view@0 click@1 click@2", "shown-in-preview")
    truncated = as_message(invalid)._replace(
        msg_value='{"sessionId"'
    )  # Synthetic payload.
    inbox = Inbox(spark, tmp_path / "inbox", Message)
    inbox.deliver([truncated], [as_message(valid), as_message(other_topic, "staging")])
    tracker = SessionTracker(warehouse, clock_ms=0, preview_rows=5)
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)
    tracker.start_on_messages(inbox.stream, schedule, ["web"]).awaitTermination()
    _assert_matches_batch(spark, tracker, [valid])
    assert capsys.readouterr().out.count("shown-in-preview") == 2


def test_in_order_events_do_not_read_or_write_old_partitions_of_long_session(
    spark, warehouse
):
    days_ms = [EVENTS_CLOCK_MS + n * DAY_MS for n in range(5)]
    events = script(" / ".join(f"step{n}@{ms}" for n, ms in enumerate(days_ms)))
    events += script("view@0", "broken clock", first_seq=9)
    tracker = SessionTracker(warehouse, clock_ms=days_ms[-1])
    tracker.refresh(create_event_df(spark, events[:4]), "first")

    def list_old_partition_files() -> set[Path]:
        root = Path(warehouse.root)
        return {
            file
            for ms in days_ms[:3]
            for file in root.glob(f"*/period_ms={ms}/*.parquet")
        }

    contents = {file: file.read_bytes() for file in list_old_partition_files()}
    assert len(contents) == 5
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    tracker.refresh(create_event_df(spark, events[4:]), "second")
    assert list_old_partition_files() == set(contents)
    for file, content in contents.items():
        file.write_bytes(content)
    _assert_matches_batch(spark, tracker, events)


def test_late_event_is_merged_in_order_with_archived_events(spark, warehouse):
    # The archive has higher batch IDs than the stream, and one seq value appears in both.
    archive = [event._replace(batch_id=99) for event in script("view@0 view@20 end@30")]
    tracker = SessionTracker(warehouse, TABLES, clock_ms=0)
    tracker.seed(create_event_df(spark, archive))
    _assert_matches_batch(spark, tracker, archive)

    late_event = Event(1, "s", "v", "click", 10, received_ms=5_000, batch_id=1)
    tracker.refresh(create_event_df(spark, [late_event]), "first")
    _assert_matches_batch(spark, tracker, [*archive, late_event._replace(batch_id=100)])


def test_sessions_time_out_on_wall_clock_without_new_events(
    spark, warehouse, tmp_path, monkeypatch
):
    assert abs(now_ms() - time.time() * 1_000) < 1_000
    clock_values = iter([60_000, 60_001])
    monkeypatch.setattr(tracker_module, "now_ms", lambda _: next(clock_values))
    tracker = SessionTracker(warehouse, TABLES)
    statuses = []

    def stop_after_two_refreshes(_) -> bool:
        statuses.append(
            [t.read().first().status for t in (tracker.sessions, tracker.timelines)]
        )
        return len(statuses) == 2

    inbox = Inbox(spark, tmp_path / "inbox").deliver(script("view@0"))
    schedule = Schedule(str(tmp_path / "checkpoint"), 100, stop_after_two_refreshes)
    assert tracker.start(inbox.stream, schedule).awaitTermination(timeout=180)
    assert statuses == [["active", "active"], ["end", "end"]]


def test_live_job_resumes_from_checkpoint_after_backfill(spark, warehouse, tmp_path):
    events = script("view@0 / click@10")
    inbox = Inbox(spark, tmp_path / "inbox").deliver(events[:1])
    tracker = SessionTracker(warehouse, ["sessions"])
    checkpoint = str(tmp_path / "checkpoint")
    tracker.start(
        inbox.stream, Schedule(checkpoint, interval_ms=None)
    ).awaitTermination()
    schedule = Schedule(checkpoint, interval_ms=100, stop_after=lambda _: True)
    assert tracker.start(inbox.deliver(events[1:]).stream, schedule).awaitTermination(
        timeout=180
    )
    assert rows_of(tracker.sessions.read("event_count")) == [
        ("s", "u", 0, 10, "end", 2)
    ]


@pytest.mark.parametrize(
    "tables", [[], ["visits"], ["segments"], ["sessions", "timelines"]]
)
def test_rejects_invalid_table_selection(warehouse, tables):
    with pytest.raises(ValueError):
        SessionTracker(warehouse, tables)


@pytest.mark.parametrize("ended", [40, 4_000])
def test_refresh_io_is_independent_of_history_size(spark, warehouse, tmp_path, ended):
    now = EVENTS_CLOCK_MS + DAY_MS // 2
    events = [
        Event(
            seq, f"old{seq // 2}", None, f"step{seq % 2}", now - DAY_MS + seq * 10_000
        )
        for seq in range(2 * ended)
    ]
    events += script(
        f"view@{now - DAY_MS // 4} click@{now - 9}", "open", first_seq=10**5
    )
    tracker = SessionTracker(warehouse, TABLES, clock_ms=now)
    tracker.seed(create_event_df(spark, events))
    inbox = Inbox(spark, tmp_path / "inbox").deliver(
        script(f"view@{now}", "first", 10**6)
    )
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)
    tracker.start(inbox.stream, schedule).awaitTermination()

    root = Path(warehouse.root)
    files_before = set(root.glob("*/*/*.parquet"))
    incoming = script(f"play@{now}", "open", 2 * 10**6) + script(
        f"view@{now}", "new", 3 * 10**6
    )
    with unreadable(root.glob("sessions/period_ms=1*/*.parquet")):
        tracker.start(inbox.deliver(incoming).stream, schedule).awaitTermination()
    rows_written = {
        file.parent.parent.name: pq.read_metadata(file).num_rows
        for file in set(root.glob("*/*/*.parquet")) - files_before
    }
    assert rows_written == {"sessions": 3, "timelines": 3, "segments": 5, "journal": 2}
    assert len(set(root.glob("*/*/*.parquet")) - files_before) == 4
    _assert_matches_batch(
        spark, tracker, events + script(f"view@{now}", "first", 10**6) + incoming
    )


def test_stream_merges_new_events_into_expired_sessions(spark, warehouse, tmp_path):
    timestamps = [EVENTS_CLOCK_MS + days * DAY_MS for days in (0, 2, 1, 4)]
    steps = " / ".join(f"step{ms}@{ms}" for ms in timestamps)
    seeded = script(steps, "seeded")
    streamed = script(steps, "streamed", first_seq=10)
    tracker = SessionTracker(warehouse, clock_ms=timestamps[-1])
    tracker.seed(create_event_df(spark, seeded[:1]))
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.deliver(streamed[:1], [*seeded[1:3], streamed[1]], [seeded[3], *streamed[2:]])
    tracker.start(
        inbox.stream, Schedule(str(tmp_path / "checkpoint"), None)
    ).awaitTermination()
    _assert_matches_batch(spark, tracker, seeded + streamed)


def _write_messages(data_dir: Path, messages: list[Message]) -> str:
    pq.write_table(
        arrow_table(messages, Message._fields), data_dir / "activity_messages.parquet"
    )
    return str(data_dir)


def test_live_tracking_continues_after_batches_with_only_invalid_messages(
    spark, tmp_path
):
    messages = [
        as_message(Event(seq, f"s{seq}", None, "view", seq)) for seq in range(120)
    ]
    # Synthetic malformed payloads.
    messages[:60] = [message._replace(msg_value="{") for message in messages[:60]]
    assert (
        live_clock_tracking(spark, _write_messages(tmp_path, messages), 10).count()
        == 60
    )


def test_rerun_on_same_warehouse_is_idempotent(spark, warehouse, tmp_path):
    data_dir = _write_messages(
        tmp_path, list(map(as_message, script("view@0 click@5 end@9")))
    )
    for interval_ms in (10, None):
        df = stream_session_tracker(
            spark, data_dir, warehouse=warehouse, interval_ms=interval_ms
        )
        assert df.count() == spark.table(warehouse.prefix + "journal").count() == 3
        assert rows_of(spark.table(warehouse.prefix + "sessions"), "event_count") == [
            (3,)
        ]
