"""Tests that sketch estimates and samples stay within their documented error bounds."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import pytest

from dwelltrace.definitions import load_query_sql
from dwelltrace.operators.queries import sample_sessions
from dwelltrace.operators.sampling import sample_whole_sessions
from dwelltrace.sketches import queries
from dwelltrace.sketches.audience import build_daily_sketches, estimate_audiences
from dwelltrace.sources import dataset
from tests.support import (
    Event,
    connect_duckdb,
    create_event_df,
    rows_of,
    read_stored_events,
)

_EXACT_AUDIENCES_SQL = """
    SELECT grain, period_start, activity_type,
           count(*), count(DISTINCT user_id), count(DISTINCT session_id)
    FROM (SELECT *, epoch_ms(ts_ms)::DATE AS day, unnest(['day', 'week', 'all']) AS grain,
                 unnest([day, date_trunc('week', day)::DATE, NULL]) AS period_start
          FROM activity_events)
    GROUP BY ALL
"""


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / request.param)


@pytest.fixture(scope="module")
def events(data_dir) -> list[Event]:
    return read_stored_events(data_dir)


def test_audience_estimates_are_within_error_bounds(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in connect_duckdb(data_dir).sql(_EXACT_AUDIENCES_SQL).fetchall()
    }
    estimates = rows_of(queries.approx_audience(spark, data_dir))
    assert len(estimates) == len(exact)
    for *key, event_count, user_count, session_count in estimates:
        exact_event_count, *exact_distinct_counts = exact[tuple(key)]
        assert event_count == exact_event_count
        assert [user_count, session_count] == pytest.approx(
            exact_distinct_counts, rel=0.04
        )


def test_sketches_merge_across_batches_and_count_empty_string_ids(spark):
    batches = [
        [Event(1, "", "", "a", 0), Event(2, "s", None, "b", 0)],
        [Event(3, "", "u", "a", 0)],
    ]
    first, second = (
        build_daily_sketches(create_event_df(spark, batch)) for batch in batches
    )
    audiences = estimate_audiences(first.union(second)).where("grain = 'day'")
    assert rows_of(audiences.drop("grain", "period_start")) == [
        ("a", 2, 2, 1),
        ("b", 1, 0, 1),
    ]


def test_audience_overlaps_are_within_error_bounds(spark, data_dir, events):
    users, counts = defaultdict(set), Counter()
    for event in events:
        if event.user_id is not None:
            users[event.activity_type].add(event.user_id)
            counts[event.activity_type] += 1
    top_activities = sorted(sorted(counts, key=lambda name: (-counts[name], name))[:20])

    overlaps = rows_of(queries.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in overlaps] == list(
        itertools.combinations(top_activities, 2)
    )
    for a, b, union_size, intersection_size in overlaps:
        exact = (len(users[a] | users[b]), len(users[a] & users[b]))
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=0.04 * exact[0]
        )


def test_dwell_quantiles_are_within_rank_error(spark, data_dir):
    segments = connect_duckdb(data_dir).sql(load_query_sql("linked_segments"))
    lengths = dict(
        segments.aggregate("activity_type, list_sort(list(length_ms))").fetchall()
    )
    estimates = rows_of(queries.approx_dwell_quantiles(spark, data_dir))
    assert len(estimates) == len(lengths)
    for activity, count, min_ms, max_ms, *quantiles in estimates:
        values = lengths[activity]
        assert (count, min_ms, max_ms) == (len(values), values[0], values[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, count) - 1]
            )


def test_heavy_hitters_are_within_error_bounds(spark, data_dir, events):
    counts = Counter(("session", event.session_id) for event in events)
    counts += Counter(
        ("user", event.user_id) for event in events if event.user_id is not None
    )
    heavy_hitters = rows_of(queries.approx_heavy_hitters(spark, data_dir))
    assert {row[:2] for row in heavy_hitters} >= {
        k for k, n in counts.items() if n > 0.002 * len(events)
    }
    for kind, value, estimate, total in heavy_hitters:
        assert total == len(events)
        assert counts[kind, value] >= 0.001 * total
        assert abs(estimate - counts[kind, value]) <= 0.0005 * total


def test_sample_keeps_all_events_for_ten_percent_of_sessions(spark, data_dir, events):
    sample = rows_of(sample_sessions(spark, data_dir))
    sampled_ids = {row[1] for row in sample}
    session_count = len({event.session_id for event in events})
    assert sample == sorted(
        event for event in events if event.session_id in sampled_ids
    )
    assert abs(len(sampled_ids) - session_count / 10) <= 1 + 1.2 * math.sqrt(
        session_count
    )

    session_ids_df = dataset.events(spark, data_dir).select("session_id").distinct()
    assert {
        key for (key,) in rows_of(sample_whole_sessions(session_ids_df))
    } == sampled_ids
    assert {
        key for (key,) in rows_of(sample_whole_sessions(session_ids_df, 0.5))
    } > sampled_ids
