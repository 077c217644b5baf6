"""Test that the physical plans of the core queries avoid unnecessary shuffles and reads."""

from __future__ import annotations

import re
import time

import pytest

from dwelltrace.catalog import get_all_queries
from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.sources.dataset import EVENTS_CLOCK_MS
from dwelltrace.tables.ranges import TimeRanges
from tests.support import physical_plan, settings


def _get_physical_plan(spark, query_name: str, data_dir: str) -> str:
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return physical_plan(get_all_queries()[query_name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("decode_events", 0),
        ("flatten_timelines", 0),
        ("sample_sessions", 0),
        ("session_summary", 1),
        ("activity_segments", 1),
        ("fill_anonymous_events", 1),
        ("split_idle_sessions", 1),
        ("session_activity_profile", 1),
    ],
)
def test_number_of_shuffles(spark, awkward_dir, name, shuffles):
    assert _get_physical_plan(spark, name, awkward_dir).count("Exchange") == shuffles


def test_message_is_reparsed_only_if_long_and_first_parse_failed(spark, awkward_dir):
    lines = _get_physical_plan(spark, "decode_events", awkward_dir).splitlines()
    second_parse, first_parse = (line for line in lines if "parseJson" in line)
    assert first_parse.count("parseJson") == second_parse.count("parseJson") == 1
    assert re.search(
        r"WHEN \(isnull\(\S+\) AND \(octet_length.* THEN .*parseJson", second_parse
    )


def test_sessions_at_time_shuffles_once_and_pushes_down_received_filter(
    spark, awkward_dir
):
    plan = _get_physical_plan(spark, "sessions_at_time", awkward_dir)
    assert plan.count("Exchange") == 1
    assert re.search(r"PushedFilters: \[[^]]*LessThan\(received_ms", plan)


def test_session_summary_uses_partial_aggregation_before_shuffle(spark, awkward_dir):
    _, before_shuffle = _get_physical_plan(spark, "session_summary", awkward_dir).split(
        "Exchange"
    )
    assert "partial_min" in before_shuffle


def test_hot_session_chunking_preserves_column_pruning(spark, awkward_dir, as_if_huge):
    plan = _get_physical_plan(spark, "entry_exit_activities", awkward_dir)
    assert "_chunk" in plan and "SortMergeJoin" not in plan
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan)))
    )
    assert scanned_columns == {"session_id", "activity_type", "ts_ms", "seq"}


@pytest.mark.parametrize(
    ("name", "scans"), [("timeout_sensitivity", 1), ("activity_segments", 2)]
)
def test_hot_session_chunking_adds_at_most_one_scan(
    spark, awkward_dir, as_if_huge, name, scans
):
    plan = _get_physical_plan(spark, name, awkward_dir)
    assert "_chunk" in plan
    assert plan.count("FileScan") == scans


def test_planning_stays_fast_with_many_shuffle_partitions(
    spark, awkward_dir, as_if_huge
):
    with settings(spark, {"spark.sql.shuffle.partitions": "40000"}):
        segments_df = get_all_queries()["activity_segments"](spark, awkward_dir)
        start = time.monotonic()
        assert len(physical_plan(segments_df)) < 50_000
        assert time.monotonic() - start < 45


def test_partial_table_read_prunes_partitions(spark, warehouse):
    table = warehouse.table("times", "id BIGINT", key=["id"], time="id")
    table.replace_all(
        spark.range(EVENTS_CLOCK_MS, EVENTS_CLOCK_MS + 3 * DAY_MS, DAY_MS // 2)
    )
    third_day = TimeRanges(
        [(EVENTS_CLOCK_MS + 2 * DAY_MS, EVENTS_CLOCK_MS + 9 * DAY_MS)]
    )
    for df in (table.read([EVENTS_CLOCK_MS]), table.read_within(third_day)):
        assert re.search(r"PartitionFilters: \[[^]]*period_ms", physical_plan(df))
        assert df.count() == 2
