"""Test that a refresh scans stored segments once and reads event history only for late events."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from dwelltrace.operators.timelines import build_timelines
from dwelltrace.plans import skew
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.published import TABLES, PublishedTables
from tests.support import (
    Event,
    create_event_df,
    physical_plan,
    rows_of,
    script,
    settings,
    unreadable,
)


def test_in_order_refresh_skips_journal_read_and_scans_segments_once(
    spark, warehouse, monkeypatch
):
    events_df = create_event_df(spark, script("view@0 click@5 / click@7 end@9"))
    tracker = SessionTracker(warehouse, TABLES, clock_ms=0)
    tracker.seed(events_df.where("batch_id = 0"))
    table, scan_counts = tracker.segments.table, []
    original_rewrite = table.rewrite

    def rewrite_spy(partitions, *dfs, head):
        scan_counts.extend(physical_plan(df).count("FileScan") for df in dfs)
        original_rewrite(partitions, *dfs, head=head)

    monkeypatch.setattr(table, "rewrite", rewrite_spy)
    with unreadable(Path(warehouse.path("journal")).glob("*/*.parquet")):
        tracker.refresh(events_df.where("batch_id = 1"), "first")
    assert sum(scan_counts) == 1
    assert rows_of(tracker.timelines.read()) == rows_of(build_timelines(events_df, 0))


def test_hot_session_with_late_events_is_chunked_without_sampling_new_sessions(
    spark, warehouse, monkeypatch
):
    def make_event(seq: int, session_id: str, offset_ms: int) -> Event:
        user_id = ["u", None][seq % 2]
        activity = "abc"[seq // 2 % 3]
        return Event(
            seq,
            session_id,
            user_id,
            activity,
            EVENTS_CLOCK_MS + offset_ms,
            batch_id=seq,
        )

    existing_events = [make_event(seq, "hot", 2 * seq) for seq in range(100)]
    late_events = [make_event(seq, "hot", seq + 10) for seq in range(100, 200)]
    new_events = [
        make_event(seq, f"s{seq // 4}", seq % 250) for seq in range(200, 1_200)
    ]
    incoming_events = late_events + new_events + late_events[:3] + new_events[:3]
    tables = PublishedTables(replace(warehouse, period_ms=70), TABLES)
    history_df = create_event_df(spark, existing_events)
    tables.rebuild(history_df, EVENTS_CLOCK_MS + 10**6)
    sample_input_counts = []
    original_chunk_sample = skew.chunk_sample

    def chunk_sample_spy(df):
        sample_input_counts.append(df.count())
        return original_chunk_sample(df)

    monkeypatch.setattr(skew, "chunk_sample", chunk_sample_spy)
    with settings(spark, {skew.MIN_CHUNK_ROWS_SETTING: "4"}):
        for _ in range(2):
            changes = tables.sessions.changes(
                create_event_df(spark, incoming_events),
                EVENTS_CLOCK_MS + 10**6,
                "same load",
            )
            tables.absorb(
                changes,
                history=lambda time_ranges: history_df.where(time_ranges.hold("ts_ms")),
            )
    assert max(sample_input_counts) < len(new_events)
    expected_df = build_timelines(
        create_event_df(spark, existing_events + incoming_events),
        EVENTS_CLOCK_MS + 10**6,
    )
    assert rows_of(tables.timelines.read()) == rows_of(expected_df)
