"""Worked examples of the session and segment rules, computed at once and batch by batch."""

from __future__ import annotations

import pytest

from dwelltrace.operators.clocks import correct_times
from dwelltrace.operators.mapping import as_events
from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import summarize_sessions
from dwelltrace.operators.timelines import (
    build_timelines,
    paginate_timelines,
    repair_timelines,
    explode_timelines,
)
from dwelltrace.operators.users import fill_missing_user_ids
from dwelltrace.rules import SessionRules
from dwelltrace.schemas import SEGMENT_COLUMNS
from dwelltrace.sources import dataset
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.warehouse import Warehouse
from tests.support import Event, create_event_df, rows_of, script

_CLOCK_MS = 60_000

# Each case is (events in arrival order with `/` between batches, expected session, expected segments).
_EXAMPLES = {
    "single event, exactly at the timeout": ("view@0", "0 0 active", "view 0 0"),
    "just past the timeout": ("view@-1", "-1 -1 end", "view -1 -1"),
    "an activity that returns": (
        "view@0 view@10 click@20 click@30 view@40",
        "0 40 active",
        "view 0 20, click 20 40, view 40 40",
    ),
    "run across batches": (
        "view@0 click@10 / click@30",
        "0 30 active",
        "view 0 10, click 10 30",
    ),
    "goes on after a segment without length": (
        "view@0 click@10 / play@20",
        "0 20 active",
        "view 0 10, click 10 20, play 20 20",
    ),
    "explicit end": ("view@0 end@10", "0 10 end", "view 0 10, end 10 10"),
    "event after the end in its batch": (
        "view@0 end@10 click@20",
        "0 20 end",
        "view 0 10, end 10 20, click 20 20",
    ),
    "event after the end in a later batch": (
        "view@0 end@10 / click@20",
        "0 20 active",
        "view 0 10, end 10 20, click 20 20",
    ),
    "a pause does not split": (
        "view@-600000 / click@0",
        "-600000 0 active",
        "view -600000 0, click 0 0",
    ),
    "late, before the start": (
        "click@10 / view@0",
        "0 10 active",
        "view 0 10, click 10 10",
    ),
    "late, splits a run": (
        "view@0 view@20 / click@10",
        "0 20 active",
        "view 0 10, click 10 20, view 20 20",
    ),
    "late, same activity": ("view@0 view@20 / view@10", "0 20 active", "view 0 20"),
    "late, moves a start": (
        "view@0 click@20 / click@10",
        "0 20 active",
        "view 0 10, click 10 20",
    ),
    "tie across batches": ("view@0 / click@0", "0 0 active", "view 0 0, click 0 0"),
    "ties on both sides": (
        "a@5 b@5 a@5 / b@5",
        "5 5 active",
        "a 5 5, b 5 5, a 5 5, b 5 5",
    ),
    "resent event": ("view@0 view@0 click@10", "0 10 active", "view 0 10, click 10 10"),
    "the marker is case-sensitive": (
        "view@0 END@10",
        "0 10 active",
        "view 0 10, END 10 10",
    ),
    "a late event reopens": (
        "view@0 end@20 / click@10",
        "0 20 active",
        "view 0 10, click 10 20, end 20 20",
    ),
    "times at the ends of the range": (
        f"a@{-(2**63)} / b@{2**63 - 1}",
        f"{-(2**63)} {2**63 - 1} active",
        f"a {-(2**63)} {2**63 - 1}, b {2**63 - 1} {2**63 - 1}",
    ),
}


@pytest.fixture(scope="module", params=["at once", "batch by batch"])
def outcome(request, spark) -> tuple[list, list]:
    events = [
        event
        for index, (name, (event_spec, _, _)) in enumerate(_EXAMPLES.items())
        for event in script(event_spec, name, first_seq=100 * index)
    ]
    if request.param == "at once":
        events_df = create_event_df(spark, reversed(events))
        sessions_df = summarize_sessions(events_df, _CLOCK_MS)
        segments_df = build_segments(events_df)
    else:
        tracker = SessionTracker(Warehouse.scratch(spark), clock_ms=_CLOCK_MS)
        for batch_id in (0, 1):
            batch = [event for event in events if event.batch_id == batch_id]
            tracker.refresh(create_event_df(spark, batch), f"batch {batch_id}")
        sessions_df = tracker.sessions.read()
        segments_df = tracker.segments.read()
    return sessions_df.collect(), segments_df.orderBy("segment_no").collect()


@pytest.mark.parametrize("name", _EXAMPLES)
def test_example_produces_expected_session_and_segments(outcome, name):
    sessions, segments = (
        [row for row in rows if row.session_id == name] for rows in outcome
    )
    _, expected_session, expected_segments = _EXAMPLES[name]
    assert [f"{s.start_ms} {s.end_ms} {s.status}" for s in sessions] == [
        expected_session
    ]
    assert [s.segment_no for s in segments] == list(range(1, len(segments) + 1))
    timeline = ", ".join(f"{s.activity_type} {s.start_ms} {s.end_ms}" for s in segments)
    assert timeline == expected_segments


def test_user_id_comes_from_first_arrival_in_latest_batch_even_if_null(spark):
    events_df = create_event_df(
        spark,
        [
            Event(1, "changes", "a", "view", 0, batch_id=0),
            Event(2, "changes", "b", "view", 10, batch_id=0),
            Event(3, "changes", "c", "click", 30, batch_id=1),
            Event(4, "changes", "d", "click", 20, batch_id=1),
            Event(5, "logs out", "a", "view", 0, batch_id=0),
            Event(6, "logs out", None, "view", 10, batch_id=1),
        ],
    )
    users = rows_of(summarize_sessions(events_df, 0), "session_id", "user_id")
    assert users == [("changes", "c"), ("logs out", None)]
    assert rows_of(
        build_segments(events_df), "session_id", "segment_no", "user_id"
    ) == [
        ("changes", 1, "a"),
        ("changes", 2, "d"),
        ("logs out", 1, "a"),
    ]


def test_timeout_and_end_marker_are_configurable(spark):
    events = (
        script("bye@90", "a") + script("end@90", "b", 1) + script("view@89", "c", 2)
    )
    rules = SessionRules(timeout_ms=10, end_activity="bye")
    summaries_df = summarize_sessions(create_event_df(spark, events), 100, rules)
    end_reasons = rows_of(summaries_df, "session_id", "end_reason")
    assert end_reasons == [("a", "marker"), ("b", None), ("c", "timeout")]


@pytest.mark.parametrize("setting", [{"timeout_ms": -1}, {"batch_ms": 0}])
def test_rejects_invalid_session_rules(setting):
    with pytest.raises(ValueError):
        SessionRules(**setting)


def test_exploded_timelines_and_pages_match_segments(spark, awkward_dir):
    events_df = dataset.events(spark, awkward_dir)
    segments_df = build_segments(events_df)
    expected = rows_of(segments_df, *SEGMENT_COLUMNS)
    assert (
        rows_of(explode_timelines(build_timelines(events_df, 0)), *SEGMENT_COLUMNS)
        == expected
    )

    pages_df = paginate_timelines(segments_df, page_size=7)
    assert (
        rows_of(pages_df.selectExpr("inline(segments)"), *SEGMENT_COLUMNS) == expected
    )
    assert pages_df.selectExpr("max(size(segments))").first()[0] == 7


def test_repair_timelines_is_idempotent(spark, awkward_dir):
    clock_ms = dataset.TIMELINES_CLOCK_MS
    repaired_df = repair_timelines(
        dataset.stored_timelines(spark, awkward_dir), clock_ms
    )
    assert not repaired_df.where("bounds_fixed OR status_fixed").isEmpty()
    assert (
        repair_timelines(repaired_df, clock_ms)
        .where("bounds_fixed OR status_fixed")
        .isEmpty()
    )


def test_corrects_invalid_timestamps_idempotently_and_ignores_late_arrivals(spark):
    now_ms = dataset.EVENTS_CLOCK_MS
    hour_ms = 3_600_000
    cases = [
        ("sound", now_ms - hour_ms, now_ms - hour_ms, None),
        ("sound", now_ms + 5_000, now_ms + 5_000, None),
        ("sound", now_ms + 5_001, now_ms, "future"),
        ("sound", 2**63 - 1, now_ms, "future"),
        ("sound", -(2**63), now_ms, "unset"),
        ("sound", now_ms // 1_000 - 2, now_ms - 2_000, "seconds"),
        ("fast", now_ms + hour_ms - 700, now_ms - 700, "fast_clock"),
        ("fast", now_ms + hour_ms, now_ms, "fast_clock"),
        ("fast", 0, now_ms, "unset"),
        ("fast", now_ms + 87_600 * hour_ms, now_ms, "future"),
    ]
    events = [
        Event(seq, case[0], None, "view", case[1], now_ms)
        for seq, case in enumerate(cases)
    ]
    corrected_df = correct_times(create_event_df(spark, events))
    assert rows_of(
        corrected_df, "seq", "session_id", "sent_ms", "ts_ms", "correction"
    ) == [(seq, *case) for seq, case in enumerate(cases)]
    assert (
        correct_times(corrected_df.select(*Event._fields))
        .dropna(subset="correction")
        .isEmpty()
    )


def test_fill_missing_user_ids_is_idempotent(spark, awkward_dir):
    filled_df = fill_missing_user_ids(dataset.events(spark, awkward_dir))
    assert rows_of(fill_missing_user_ids(filled_df), "seq", "user_id") == rows_of(
        filled_df, "seq", "user_id"
    )


@pytest.mark.parametrize(
    "time", ["TIMESTAMP_NTZ '1969-12-31 23:59:59.9995'", "timestamp_micros(-500)", "-1"]
)
def test_mapped_timestamps_are_floored_to_utc_milliseconds(spark, time):
    source_df = spark.sql(f"SELECT 7 AS who, 'view' AS what, {time} AS at, 1 AS id")
    column_mapping = {
        "user_id": "who",
        "activity_type": "what",
        "time": "at",
        "seq": "id",
    }
    mapped_df = as_events(source_df, **column_mapping, session_period_ms=1_000)
    assert rows_of(mapped_df) == [(1, "7--1", "7", "view", -1, 0)]
    with pytest.raises(ValueError):
        as_events(source_df, **column_mapping)
