"""Tests that the auxiliary streaming jobs write the same tables regardless of batching or retries."""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from dwelltrace.functions.epoch import MINUTE_MS, WEEK_MS
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from dwelltrace.streaming.checkouts import CheckoutOutcomes
from dwelltrace.streaming.current_activity import CurrentActivity
from dwelltrace.streaming.deduplication import Deduplication
from dwelltrace.streaming.episodes import FloodAlerts, UserVisits
from dwelltrace.streaming.expiry import IdleExpiry
from dwelltrace.streaming.feed import SessionFeed
from dwelltrace.streaming.ingest import MessageIngest
from dwelltrace.streaming.retirement import SessionRetirement
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.windows import ActivityWindows
from tests.support import (
    Event,
    Inbox,
    Message,
    as_message,
    assert_matches_definition,
    connect_duckdb,
    rows_of,
    script,
    read_stored_events,
    unreadable,
)


class StreamingJobRunner:
    """Restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, spark, folder: Path, row_type: type = Event) -> None:
        self.inbox = Inbox(spark, folder / "inbox", row_type)
        self.schedule = Schedule(str(folder / "checkpoint"), interval_ms=None)

    def feed(self, job, *batches) -> None:
        for rows in batches:
            job.start(self.inbox.deliver(rows).stream, self.schedule).awaitTermination()

    def repeat_last_refresh(self, job) -> None:
        """Rerun the last micro-batch, simulating a failure before its checkpoint commit."""
        commits_dir = Path(self.schedule.checkpoint, "commits")
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        job.start(self.inbox.stream, self.schedule).awaitTermination()


@pytest.fixture
def runs(spark, tmp_path) -> StreamingJobRunner:
    return StreamingJobRunner(spark, tmp_path)


@pytest.fixture
def warehouse(warehouse):
    return replace(warehouse, period_ms=WEEK_MS)


@pytest.fixture
def in_any_order(awkward_dir) -> list[list[Event]]:
    events = read_stored_events(awkward_dir)
    random.Random(0).shuffle(events)
    return [events[:1_500], events[1_500:]]


@pytest.fixture
def in_arrival_order(awkward_dir) -> list[list[Event]]:
    """Return two batches, split between two events with the same session and arrival time."""
    events = sorted(read_stored_events(awkward_dir))
    arrivals = [(event.session_id, event.received_ms) for event in events]
    split_index = next(
        i for i in range(1_000, len(events)) if arrivals[i] == arrivals[i - 1]
    )
    return [events[:split_index], events[split_index:]]


def _tick(clock_ms: int) -> Event:
    return Event(None, None, None, None, None, received_ms=clock_ms)


_ORDER_INDEPENDENT_JOBS = {
    "stream_session_feed": (SessionFeed, lambda job: job.sessions(EVENTS_CLOCK_MS)),
    "stream_activity_windows": (ActivityWindows, lambda job: job.windows.read()),
    "stream_user_visits": (UserVisits, lambda job: job.visits.read()),
    "stream_flood_alerts": (FloodAlerts, lambda job: job.alerts.read().drop("end_ms")),
    "stream_checkout_outcomes": (
        lambda warehouse: CheckoutOutcomes(warehouse, clock_ms=EVENTS_CLOCK_MS),
        lambda job: job.outcomes.read(),
    ),
}


@pytest.mark.parametrize("name", _ORDER_INDEPENDENT_JOBS)
def test_handles_out_of_order_events_restart_and_retry(
    runs, warehouse, awkward_dir, in_any_order, as_if_huge, name
):
    create_job, read_output = _ORDER_INDEPENDENT_JOBS[name]
    job = create_job(warehouse)
    runs.feed(job, *in_any_order)
    assert_matches_definition(read_output(job), name, awkward_dir)
    runs.repeat_last_refresh(job)
    assert_matches_definition(read_output(job), name, awkward_dir)


_EXTREME_TIMESTAMPS = (-(2**63), 2**62, 2**63 - 1)
_EXPECTED_AT_EXTREME_TIMESTAMPS = {
    "stream_session_feed": [("s", "u", -(2**63), 2**63 - 1, "active")],
    "stream_user_visits": [("u", ms, ms, 20, 1) for ms in _EXTREME_TIMESTAMPS],
    "stream_flood_alerts": [
        ("s", max(ms // MINUTE_MS * MINUTE_MS, -(2**63)), 1, 20, 20)
        for ms in _EXTREME_TIMESTAMPS
    ],
    "stream_activity_windows": sorted(
        {
            (max((ms // 300_000 - offset) * 300_000, -(2**63)), "checkout", 20, 1, 1)
            for ms in _EXTREME_TIMESTAMPS
            for offset in (0, 1)
        }
    ),
    "stream_checkout_outcomes": [
        (seq, "s", "u", ms, None, "abandoned" if ms < 0 else "pending")
        for seq, ms in enumerate(_EXTREME_TIMESTAMPS * 20)
    ],
}


@pytest.mark.parametrize("name", _ORDER_INDEPENDENT_JOBS)
def test_extreme_timestamps_are_published_unchanged(runs, warehouse, name):
    create_job, read_output = _ORDER_INDEPENDENT_JOBS[name]
    job = create_job(warehouse)
    runs.feed(
        job, script(" ".join(f"checkout@{ms}" for ms in _EXTREME_TIMESTAMPS * 20))
    )
    assert rows_of(read_output(job)) == _EXPECTED_AT_EXTREME_TIMESTAMPS[name]


@pytest.mark.parametrize("name", list(_ORDER_INDEPENDENT_JOBS)[1:])
def test_prunes_partitions_between_zero_and_current_timestamps(runs, warehouse, name):
    create_job, read_output = _ORDER_INDEPENDENT_JOBS[name]
    job = create_job(warehouse)
    old_ms = EVENTS_CLOCK_MS - 4 * WEEK_MS
    runs.feed(job, script(f"checkout@{old_ms} " * 20))
    rows_before = rows_of(read_output(job))
    with unreadable(Path(warehouse.root).glob("*/period_ms=1*/*.parquet")):
        runs.feed(
            job, script(f"checkout@0 checkout@{EVENTS_CLOCK_MS} " * 20, first_seq=20)
        )
    rows_after = rows_of(read_output(job))
    assert set(rows_before) < set(rows_after) and len(rows_after) == 3 * len(
        rows_before
    )


def test_deduplication_state_survives_restart(
    runs, warehouse, awkward_dir, in_arrival_order
):
    job = Deduplication(warehouse)
    first_batch, second_batch = in_arrival_order
    duplicate = first_batch[0]._replace(seq=10**9, received_ms=EVENTS_CLOCK_MS)
    runs.feed(job, first_batch, [*second_batch, duplicate])
    runs.repeat_last_refresh(job)
    assert_matches_definition(
        job.unique_events.read(), "stream_deduplicate", awkward_dir
    )


def test_expiry_notices_are_written_exactly_once(
    runs, warehouse, awkward_dir, in_arrival_order
):
    job = IdleExpiry(warehouse)
    first_batch, second_batch = in_arrival_order
    runs.feed(job, first_batch)
    assert not job.notices.read().isEmpty()
    runs.feed(job, [*second_batch, _tick(EVENTS_CLOCK_MS)])
    runs.repeat_last_refresh(job)
    assert_matches_definition(job.notices.read(), "stream_idle_expiry", awkward_dir)


def _generate_events_with_varied_delays() -> list[Event]:
    rng = random.Random(6)
    arrivals = sorted(rng.randrange(1, 400) * 2_500 for _ in range(600))
    delays = [0, 0, 2_500, 55_000, 57_500, 60_000, 200_000, -70_000]
    events = [
        Event(
            seq,
            f"s{rng.randrange(30)}",
            None,
            rng.choice(["a", "b", "end"]),
            received_ms - delay,
            received_ms,
        )
        for seq, (received_ms, delay) in enumerate(
            zip(arrivals, rng.choices(delays, k=600))
        )
    ]
    events += [
        Event(900 + n, f"x{n}", None, "a", (2**63 - 1) * n, 999_000) for n in (1, -1)
    ]
    return events


def test_expiry_matches_per_refresh_simulation(runs, warehouse):
    events = _generate_events_with_varied_delays()
    clock_ms = 1_000_000
    end_ms, active_ids, expected = {}, set(), []
    for now_ms in range(5_000, clock_ms + 1, 5_000):
        batch = [
            event for event in events if now_ms - 5_000 <= event.received_ms < now_ms
        ]
        for event in batch:
            end_ms[event.session_id] = max(
                event.ts_ms, end_ms.get(event.session_id, event.ts_ms)
            )
        updated_ids = {event.session_id for event in batch}
        ended_ids = {
            event.session_id for event in batch if event.activity_type == "end"
        }
        idle_ids = {
            session_id for session_id, ms in end_ms.items() if now_ms - ms > 60_000
        }
        expected += [
            (session_id, now_ms, end_ms[session_id])
            for session_id in (active_ids - updated_ids) & idle_ids
        ]
        active_ids = (active_ids | updated_ids) - ended_ids - idle_ids

    job = IdleExpiry(warehouse)
    runs.feed(job, events[:300], [*events[300:], _tick(clock_ms)])
    assert rows_of(job.notices.read()) == sorted(expected)


def test_retired_records_are_evicted_from_state(
    runs, warehouse, awkward_dir, in_arrival_order
):
    job = SessionRetirement(warehouse)
    first_batch, second_batch = in_arrival_order
    runs.feed(job, first_batch, [*second_batch, _tick(EVENTS_CLOCK_MS)])
    runs.repeat_last_refresh(job)
    job.publish_open(runs.schedule)
    records_df = job.all_records(EVENTS_CLOCK_MS)
    assert_matches_definition(records_df, "stream_retire_sessions", awkward_dir)


def test_ingest_writes_each_message_once_partitioned_by_day(
    spark, warehouse, awkward_dir, tmp_path
):
    messages = connect_duckdb(awkward_dir).sql("FROM activity_messages").fetchall()
    job = MessageIngest(warehouse, topics=["web", "app"])
    runner = StreamingJobRunner(spark, tmp_path, Message)
    runner.feed(job, messages[500:], messages[:700])
    runner.repeat_last_refresh(job)
    assert_matches_definition(job.hourly_counts(), "stream_ingest", awkward_dir)
    assert Path(warehouse.path("archive"), "arrival_day=2025-04-02").is_dir()
    assert set(rows_of(job.quarantine.read(), *Message._fields)) < set(messages)


def test_late_event_merges_two_visits(runs, warehouse):
    job = UserVisits(warehouse, gap_ms=10)
    runs.feed(job, script("a@-100 a@0 a@20"))
    assert rows_of(job.visits.read(), "start_ms", "end_ms") == [
        (-100, -100),
        (0, 0),
        (20, 20),
    ]
    runs.feed(job, script("a@10", "other", first_seq=3))
    assert rows_of(job.visits.read()) == [("u", -100, -100, 1, 1), ("u", 0, 20, 3, 2)]


def test_late_event_merges_two_flood_alerts(runs, warehouse):
    job = FloodAlerts(warehouse, threshold=2)
    runs.feed(job, script("a@-1 a@-1 a@0 a@60000 a@60001 a@60002"))
    assert rows_of(job.alerts.read(), "start_ms") == [(-MINUTE_MS,), (MINUTE_MS,)]
    runs.feed(job, script("a@59999", first_seq=6))
    assert rows_of(job.alerts.read()) == [("s", -MINUTE_MS, 2 * MINUTE_MS, 3, 7, 3)]


def test_checkout_is_abandoned_after_timeout_and_updated_by_late_purchase(
    runs, warehouse
):
    outcomes = []
    for clock_ms, event in zip((10, 11, 50), script("checkout@0 view@1 purchase@10")):
        job = CheckoutOutcomes(warehouse, patience_ms=10, clock_ms=clock_ms)
        runs.feed(job, [event])
        outcomes += rows_of(job.outcomes.read(), "outcome", "purchase_ms")
    assert outcomes == [("pending", None), ("abandoned", None), ("purchased", 10)]


def test_current_activity_matches_per_refresh_simulation(runs, warehouse):
    events = _generate_events_with_varied_delays()
    clock_ms = 1_000_000
    latest, has_end_marker, counts, expected = {}, {}, Counter(), []
    for now_ms in range(5_000, clock_ms + 1, 5_000):
        batch = [
            event for event in events if now_ms - 5_000 <= event.received_ms < now_ms
        ]
        has_end_marker |= dict.fromkeys((event.session_id for event in batch), False)
        for event in batch:
            entry = (event.ts_ms, event.seq, event.activity_type)
            latest[event.session_id] = max(entry, latest.get(event.session_id, entry))
            has_end_marker[event.session_id] |= event.activity_type == "end"
        open_entries = (
            entry
            for session_id, entry in latest.items()
            if not has_end_marker[session_id]
        )
        prev_counts, counts = counts, Counter(
            name for ms, _, name in open_entries if now_ms - ms <= 60_000
        )
        changed = (
            name for name in prev_counts | counts if counts[name] != prev_counts[name]
        )
        expected += [
            (now_ms, name, counts[name], counts[name] - prev_counts[name])
            for name in changed
        ]

    job = CurrentActivity(warehouse)
    runs.feed(job, events[:301], [*events[301:], _tick(clock_ms)])
    runs.repeat_last_refresh(job)
    assert rows_of(job.history.read()) == sorted(expected)
    assert dict(rows_of(job.counts())) == counts


def test_event_arriving_after_final_clock_retires_only_its_own_session(runs, warehouse):
    arrivals = [("back", 990), ("open", 995), ("back", 5_000), ("later", 9_000)]
    job = SessionRetirement(warehouse, absence_ms=100)
    runs.feed(
        job,
        [Event(ms, session_id, None, "view", ms, ms) for session_id, ms in arrivals],
    )
    job.publish_open(runs.schedule)
    records = rows_of(job.all_records(clock_ms=1_000), "first_received_ms", "retired")
    assert records == [(990, True), (995, False), (5_000, False), (9_000, False)]


@pytest.mark.parametrize("create", [IdleExpiry, SessionRetirement])
def test_events_from_lagging_shard_are_written_to_late_table(runs, warehouse, create):
    job = create(warehouse, disorder_ms=MINUTE_MS)
    first_event, on_time_event, late_event = (
        Event(seq, f"s{seq}", None, "view", ms, ms)
        for seq, ms in enumerate([WEEK_MS, WEEK_MS - MINUTE_MS // 2, WEEK_MS // 2])
    )
    runs.feed(job, [first_event], [on_time_event, late_event])
    assert rows_of(job.late.read(), "session_id") == [("s2",)]


def test_wall_clock_expiry_writes_notice_while_stream_is_idle(runs, warehouse):
    job = IdleExpiry(warehouse, wall_clock=True)
    backlog = [
        Event(n, f"s{n}", None, "view", n * WEEK_MS, n * WEEK_MS) for n in (1, 2)
    ]
    live_schedule = Schedule(
        runs.schedule.checkpoint, 10, lambda _: job.notices.read().count() > 1
    )
    stream = runs.inbox.deliver(backlog[:1], [], backlog[1:]).stream
    assert job.start(stream, live_schedule).awaitTermination(timeout=180)
    assert rows_of(job.notices.read(), "session_id") == [("s1",), ("s2",)]
    assert job.late.read().isEmpty()


def test_compaction_bounds_archive_file_count_across_refreshes(
    spark, warehouse, tmp_path
):
    job = MessageIngest(replace(warehouse, compact_after=3))
    runner = StreamingJobRunner(spark, tmp_path, Message)
    runner.inbox.deliver(*([as_message(event)] for event in script("a@0 " * 7)))
    job.start(runner.inbox.stream, runner.schedule).awaitTermination()
    assert job.archive.read().count() == 7
    assert len(list(Path(warehouse.path("archive")).glob("*/*.parquet"))) <= 3
