"""Tests that erasing many users does not shuffle the remaining users' rows."""

from __future__ import annotations

import pyarrow.parquet as pq

from dwelltrace.maintenance.queries import erase_user_data
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from tests.support import (
    Event,
    arrow_table,
    assert_matches_definition,
    events_from_paths,
)


def test_events_of_remaining_users_are_not_shuffled(
    spark, tmp_path, shuffled_for_lookups
):
    events = events_from_paths({f"s{n}": "abcdeabcde" for n in range(300)})
    events = [
        event._replace(user_id="present", received_ms=EVENTS_CLOCK_MS)
        for event in events
    ]
    events += [
        Event(10_000 + n, f"s{299 + n}", f"absent{n}", "view", 0) for n in range(300)
    ]
    pq.write_table(
        arrow_table(events, Event._fields), tmp_path / "activity_events.parquet"
    )
    assert_matches_definition(
        erase_user_data(spark, str(tmp_path)), "erase_user_data", tmp_path
    )
    assert max(shuffled_for_lookups) <= 600
