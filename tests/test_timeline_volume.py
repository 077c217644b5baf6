"""Tests that a large refresh updates timelines without joining all of its segments."""

from __future__ import annotations

from dwelltrace.operators.timelines import build_timelines
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.published import TABLES
from tests.support import create_event_df, rows_of, events_from_paths


def test_segments_are_shuffled_only_for_nesting(spark, warehouse, shuffled_for_lookups):
    events_df = create_event_df(
        spark, events_from_paths({f"s{n}": "abcdeabcde" for n in range(600)})
    )
    tracker = SessionTracker(warehouse, TABLES)
    for clock_ms, batch_filter in ((0, "seq < 3005"), (10**6, "seq >= 3005")):
        tracker.clock_ms = clock_ms
        tracker.refresh(events_df.where(batch_filter), batch_filter)
    assert max(shuffled_for_lookups) <= 301
    assert rows_of(tracker.timelines.read()) == rows_of(
        build_timelines(events_df, 10**6)
    )
