"""Test that a large refresh avoids unnecessary shuffles of incoming events and stored rows."""

from __future__ import annotations

import itertools
from pathlib import Path

from dwelltrace.operators.segments import build_segments
from dwelltrace.operators.sessions import (
    combine_states,
    aggregate_partial_states,
    aggregate_session_states,
)
from dwelltrace.rules import DEFAULT_RULES
from dwelltrace.schemas import SEGMENT_COLUMNS
from dwelltrace.streaming.tracker import SessionTracker
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Event,
    create_event_df,
    rows_of,
    settings,
    events_from_paths,
)


def test_new_session_events_are_not_joined_to_changes(
    spark, warehouse, shuffled_for_lookups
):
    events_df = create_event_df(
        spark, events_from_paths({f"s{n}": "abcdeabcde" for n in range(600)})
    )
    tracker = SessionTracker(warehouse, clock_ms=0)
    for batch_filter in ("seq < 3005", "seq >= 3005"):
        tracker.refresh(events_df.where(batch_filter), batch_filter)
    assert max(shuffled_for_lookups) < 300
    assert rows_of(tracker.segments.read()) == rows_of(
        build_segments(events_df), *SEGMENT_COLUMNS
    )


def test_combined_partial_states_match_session_states_across_int64_range(spark):
    boundary_values = [-(2**63), -(2**62) - 1, -1, 0, 2**62 - 1, 2**62, 2**63 - 1]
    arrival_keys = list(itertools.product(boundary_values, boundary_values))
    events = [
        Event(seq, f"s{n}", "uv"[n % 2 * position], "end", position, batch_id=batch_id)
        for n, pair in enumerate(itertools.combinations(arrival_keys, 2))
        for position, (batch_id, seq) in enumerate(pair)
    ]
    events_df = create_event_df(spark, events)
    combined_df = combine_states(aggregate_partial_states(events_df, DEFAULT_RULES))
    assert rows_of(combined_df) == rows_of(aggregate_session_states(events_df))


def test_append_distinct_removes_duplicates(spark, warehouse):
    table = warehouse.table("notes", "id BIGINT, note STRING", key=["id"], time="id")
    rows = [(1, None), (1, "a"), (2, "a")]
    table.append_distinct(spark.createDataFrame(rows * 3, "id BIGINT, note STRING"))
    assert rows_of(table.read()) == rows


def test_staged_rows_are_shuffled_only_to_compact_small_files(spark, warehouse):
    table = warehouse.table("times", "id BIGINT", key=["id"], time="id")
    df = spark.range(0, 900, numPartitions=3)
    table.append(df)
    for conf, file_count in ((LARGE_SCALE_SETTINGS, 3), ({}, 1)):
        with settings(spark, conf):
            table.replace_all(df)
        assert (
            len(list(Path(warehouse.path("times")).glob("*/*.parquet"))) == file_count
        )
        assert rows_of(table.read()) == rows_of(df)
