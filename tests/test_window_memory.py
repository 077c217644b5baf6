"""Test that windowed distinct visitor counts scale by adding partitions of bounded size."""

from __future__ import annotations

import re

from dwelltrace.streaming.windows import ActivityWindows
from tests.support import Event, create_event_df, physical_plan, rows_of


def test_visitor_shuffle_partitions_have_bounded_size(
    spark, warehouse, as_if_huge, monkeypatch
):
    job = ActivityWindows(warehouse)
    partition_counts = []
    original_replace = job.windows.replace

    def replace_spy(keys, df, *args):
        partition_counts.extend(
            re.findall(r"hashpartitioning\(.*, (\d+)\)", physical_plan(df))
        )
        original_replace(keys, df, *args)

    monkeypatch.setattr(job.windows, "replace", replace_spy)
    events = [
        Event(n, f"s{n % 900}", f"s{n}" if n % 2 else None, "view", n)
        for n in range(1_000)
    ]
    job.refresh(create_event_df(spark, events), "first")
    assert rows_of(job.windows.read()) == [
        (ms, "view", 1_000, 900, 500) for ms in (-300_000, 0)
    ]
    assert max(map(int, partition_counts)) >= 2 * (900 + 500) / 256
