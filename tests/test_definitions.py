"""Verify that each query with a SQL definition returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dwelltrace.catalog import get_all_queries, get_area_queries
from dwelltrace.definitions import has_definition
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from tests.support import (
    LARGE_SCALE_SETTINGS,
    Event,
    arrow_table,
    assert_matches_definition,
    physical_plan,
    script,
    settings,
)

_QUERIES = get_all_queries()
_QUERIES_WITH_DEFINITION = [name for name in _QUERIES if has_definition(name)]
_BATCH_QUERIES = [
    name
    for name in _QUERIES_WITH_DEFINITION
    if name not in get_area_queries("streaming")
]


def _run_checks_concurrently(
    request, test_func: Callable, check_func: Callable[[str], None]
) -> dict[str, Future]:
    """Run `check_func` for each selected case of `test_func` and return futures keyed by query name.

    Checks run concurrently because a single query on a small dataset leaves cores idle.
    """
    selected_cases = [
        item for item in request.session.items if item.function is test_func
    ]
    query_names = [case.callspec.params["name"] for case in selected_cases]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_func, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample(request, spark, data_root) -> dict[str, Future]:
    data_dir = str(data_root / "sf0.001")

    def check_query(name: str) -> None:
        assert_matches_definition(_QUERIES[name](spark, data_dir), name, data_dir)

    return _run_checks_concurrently(request, test_on_the_sample_dataset, check_query)


@pytest.mark.parametrize("name", _QUERIES_WITH_DEFINITION)
def test_on_the_sample_dataset(on_sample, name):
    on_sample[name].result()


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir) -> dict[str, Future]:
    def check_query(name: str) -> None:
        result_df = _QUERIES[name](spark, awkward_dir)
        plan = physical_plan(result_df)
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        ):
            assert operator not in plan
        assert_matches_definition(result_df, name, awkward_dir)

    with settings(spark, LARGE_SCALE_SETTINGS):
        return _run_checks_concurrently(
            request, test_on_awkward_rows_with_hot_keys_split, check_query
        )


@pytest.mark.parametrize("name", _BATCH_QUERIES)
def test_on_awkward_rows_with_hot_keys_split(on_awkward_rows, name):
    on_awkward_rows[name].result()


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, awkward_dir, tmp_path_factory) -> dict[str, Future]:
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path).slice(0, 0), data_dir / table_path.name
        )

    def check_query(name: str) -> None:
        result_df = _QUERIES[name](spark, str(data_dir))
        if has_definition(name):
            assert_matches_definition(result_df, name, data_dir)
        else:
            assert len(result_df.collect()) == (
                7 * 24 if name == "traffic_forecast" else 0
            )

    return _run_checks_concurrently(request, test_on_empty_tables, check_query)


@pytest.mark.parametrize("name", _QUERIES)
def test_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()


def test_reports_include_events_with_nanosecond_timestamps(spark, tmp_path):
    events = script(f"view@{EVENTS_CLOCK_MS}") + script(
        f"view@{EVENTS_CLOCK_MS}000000", "ns", 1
    )
    pq.write_table(
        arrow_table(events, Event._fields), tmp_path / "activity_events.parquet"
    )
    agg_expr_by_query = {
        "user_engagement": "sum(active_days)",
        "daily_session_report": "sum(session_count)",
        "longest_sessions": "count(*)",
        "retention_cohorts": "sum(active_users)",
        "rolling_active_users": "sum(users_28d)",
        "activity_time_rollup": "sum(segment_count) FILTER (WHERE grain = 'day')",
        "approx_audience": "sum(event_count) FILTER (WHERE grain = 'week')",
    }
    for name, agg_expr in agg_expr_by_query.items():
        assert (
            _QUERIES[name](spark, str(tmp_path)).selectExpr(agg_expr).first()[0] == 2
        ), name
