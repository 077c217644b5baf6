"""Tests that late-event repair avoids unnecessary shuffles and table scans."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from dwelltrace.maintenance.queries import late_event_repair
from dwelltrace.plans import skew
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from dwelltrace.tables.table import Table
from tests.support import (
    Event,
    arrow_table,
    assert_matches_definition,
    rows_of,
    settings,
    events_from_paths,
)


def test_unaffected_segments_are_not_shuffled(spark, tmp_path, shuffled_for_lookups):
    events = events_from_paths(
        {f"s{n}": "abcdeabcde" if n < 300 else "a" for n in range(600)}
    )
    events[2_995:] = [
        event._replace(received_ms=EVENTS_CLOCK_MS) for event in events[2_995:]
    ]
    pq.write_table(
        arrow_table(events, Event._fields), tmp_path / "activity_events.parquet"
    )
    repaired_df = late_event_repair(spark, str(tmp_path))
    assert_matches_definition(repaired_df, "late_event_repair", tmp_path)
    assert max(shuffled_for_lookups) < 600


@pytest.mark.parametrize("longest", [10, 200])
def test_samples_only_long_sessions_and_scans_table_once(
    spark, tmp_path, monkeypatch, longest
):
    events = events_from_paths(
        {"long": "aabcc" * (longest // 5), **{f"s{n}": "abba" for n in range(300)}}
    )
    for index in (3, 4, longest - 1, longest + 1, *range(-100, 0)):
        events[index] = events[index]._replace(received_ms=EVENTS_CLOCK_MS, user_id="u")
    events += events[:5]
    pq.write_table(
        arrow_table(events, Event._fields), tmp_path / "activity_events.parquet"
    )
    sampled_counts = []
    scanned_tables = []
    original_sample = skew.chunk_sample
    original_within = Table._within

    def sample_spy(df):
        sampled_counts.append(df.count())
        return original_sample(df)

    def within_spy(table, times):
        scanned_tables.append(table.name)
        return original_within(table, times)

    monkeypatch.setattr(skew, "chunk_sample", sample_spy)
    monkeypatch.setattr(Table, "_within", within_spy)
    with settings(spark, {skew.MIN_CHUNK_ROWS_SETTING: "10"}):
        repaired_df = late_event_repair(spark, str(tmp_path))
    assert_matches_definition(repaired_df, "late_event_repair", tmp_path)
    assert max(sampled_counts, default=0) <= 2 * longest
    assert len(scanned_tables) == 1


def test_keeps_events_with_missing_session_id_or_activity(spark, tmp_path):
    events = events_from_paths(
        {"long": "ab" * 50, **{f"s{n}": "a" for n in range(200)}}
    )
    events += [
        Event(1_000, None, "u", "a", 0),
        Event(1_001, None, "u", "b", 5, EVENTS_CLOCK_MS),
        Event(1_002, "", None, "a", 0),
        Event(1_003, "", None, None, 5, EVENTS_CLOCK_MS),
    ]
    pq.write_table(
        arrow_table(events, Event._fields), tmp_path / "activity_events.parquet"
    )
    with settings(spark, {skew.MIN_CHUNK_ROWS_SETTING: "10"}):
        repaired_df = late_event_repair(spark, str(tmp_path))
    assert rows_of(repaired_df.where("session_id IS NULL OR session_id = ''")) == [
        (None, 1, "u", "a", 0, 0, "same"),
        (None, 1, "u", "b", 5, 5, "same"),
        ("", 1, None, "a", 0, 5, "changed"),
        ("", 2, None, None, 5, 5, "added"),
    ]
