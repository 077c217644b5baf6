"""Tests that table writes modify only the affected partitions and recover from failures."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.plans.skew import Lookup
from dwelltrace.tables.partitioning import HEAD_PARTITION
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.table import Table
from tests.support import rows_of

_SCHEMA = "session_id STRING, at_ms BIGINT, note STRING"
_MONDAY, _TUESDAY, _WEDNESDAY = (1_740_960_000_000 + days * DAY_MS for days in range(3))
_INITIAL_ROWS = [("a", _MONDAY, "old"), ("b", _TUESDAY, "old"), ("c", _TUESDAY, "old")]


def _open(warehouse) -> Table:
    return warehouse.table("notes", _SCHEMA, key=["session_id"], time="at_ms")


def _rows(spark, *rows):
    return spark.createDataFrame(list(rows), _SCHEMA)


def _move_session_a_to_tuesday(spark, table: Table) -> None:
    days = [_MONDAY, _TUESDAY]
    unchanged_df = table.read(days).where("session_id != 'a'")
    table.overwrite(days, unchanged_df, _rows(spark, ("a", _TUESDAY, "new")))


def _delete_session(spark, table: Table, row: tuple) -> None:
    table.delete(Lookup(_rows(spark, row).select("session_id"), "session_id"))


def _files(warehouse, pattern: str = "period_ms=*") -> set[Path]:
    return set(Path(warehouse.path("notes")).glob(f"{pattern}/*.parquet"))


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = _open(warehouse)
    table.replace_all(_rows(spark, *_INITIAL_ROWS))
    return table


def test_new_table_is_external_and_empty(spark, warehouse):
    table = _open(warehouse)
    assert spark.catalog.getTable(table.name).tableType == "EXTERNAL"
    assert spark.sql(f"SELECT * FROM {table.name}").isEmpty()


def test_write_resolves_columns_by_name(spark, table):
    table.replace_all(
        _rows(spark, ("z", _WEDNESDAY, "new")).select("note", "at_ms", "session_id")
    )
    assert rows_of(table.read()) == [("z", _WEDNESDAY, "new")]
    assert table.partitions() == {f"period_ms={_WEDNESDAY}"}


def test_overwrite_preserves_files_in_other_partitions(spark, warehouse, table):
    monday_files = _files(warehouse, f"period_ms={_MONDAY}")
    days = [_TUESDAY, _WEDNESDAY]
    updates_df = _rows(spark, ("b", _TUESDAY, "new"), ("d", _WEDNESDAY, "new"))
    table.overwrite(days, table.read(days).where("session_id != 'b'"), updates_df)
    notes = dict(rows_of(table.read(), "session_id", "note"))
    assert notes == {"a": "old", "b": "new", "c": "old", "d": "new"}
    assert _files(warehouse, f"period_ms={_MONDAY}") == monday_files
    assert not list(Path(warehouse.path("notes"), "_staging").iterdir())


def test_overwrite_rejects_rows_outside_target_partitions(spark, warehouse, table):
    with pytest.raises(PySparkException, match="other partitions"):
        table.overwrite([_MONDAY], _rows(spark, ("a", _TUESDAY, "new")))
    assert rows_of(table.read()) == _INITIAL_ROWS
    assert not list(Path(warehouse.path("notes"), "_staging").iterdir())


def test_moving_row_between_partitions_leaves_no_stale_copy(spark, warehouse, table):
    _move_session_a_to_tuesday(spark, table)
    expected = [("a", _TUESDAY, "new"), *_INITIAL_ROWS[1:]]
    assert rows_of(table.read()) == expected
    assert (
        rows_of(spark.read.parquet(warehouse.path("notes")), *table.columns) == expected
    )


def test_insert_missing_deduplicates_rows_including_null_keys(spark, table):
    df = _rows(
        spark, ("a", _MONDAY, "again"), (None, _MONDAY, "new"), (None, _MONDAY, "new")
    )
    for batch_df in (df, df, df.where("session_id IS NULL"), df.limit(0)):
        table.insert_missing(batch_df)
    assert rows_of(table.read()) == [(None, _MONDAY, "new"), *_INITIAL_ROWS]


def test_append_once_is_idempotent_within_and_across_runs(spark, warehouse):
    table = _open(warehouse)
    for refresh_no in (0, 0, 1, 2, 2):
        table.append_once(
            _rows(spark, _INITIAL_ROWS[refresh_no]), f"refresh {refresh_no}"
        )
    _open(warehouse).append_once(_rows(spark, _INITIAL_ROWS[2]), "refresh 2")
    assert rows_of(table.read()) == _INITIAL_ROWS


def test_out_of_range_timestamps_share_two_partitions(spark, table):
    timestamps = [-(2**63), -1, 0, 1_743_000_000, 10**15, 2**63 - 1]
    table.replace_all(_rows(spark, *((str(ts_ms), ts_ms, "") for ts_ms in timestamps)))
    assert len(table.partitions()) == 2


def test_reregistered_table_reads_existing_rows(spark, warehouse, table):
    spark.sql(f"DROP TABLE {table.name}")
    assert rows_of(_open(warehouse).read()) == _INITIAL_ROWS


def test_rejects_conflicting_table_with_same_name(warehouse, table, tmp_path):
    for other_warehouse in (
        replace(warehouse, root=str(tmp_path / "new")),
        replace(warehouse, period_ms=9),
    ):
        with pytest.raises(ValueError, match="exists with another"):
            _open(other_warehouse)


def test_rejects_opening_existing_data_with_different_partitioning(
    spark, warehouse, table
):
    spark.sql(f"DROP TABLE {table.name}")
    with pytest.raises(ValueError, match="exists with another"):
        _open(replace(warehouse, period_ms=7 * DAY_MS))


@pytest.mark.parametrize("reopen", [True, False])
def test_interrupted_partition_swap_is_rolled_forward(
    spark, warehouse, table, monkeypatch, reopen
):
    def fail_between_delete_and_rename(*_, **__):
        for file in _files(warehouse, f"period_ms={_TUESDAY}"):
            file.unlink()
        raise OSError("lost power")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_insert", fail_between_delete_and_rename)
        _move_session_a_to_tuesday(spark, table)

    table = _open(warehouse) if reopen else table
    assert rows_of(table.read()) == [("a", _TUESDAY, "new"), *_INITIAL_ROWS[1:]]
    _delete_session(spark, table, _INITIAL_ROWS[1])
    assert rows_of(_open(warehouse).read(), "session_id") == [("a",), ("c",)]


def test_orphan_files_from_failed_append_are_not_committed(spark, warehouse, table):
    location = Path(warehouse.path("notes"))
    partition = f"period_ms={_MONDAY}"
    committed_task_dir = (
        location / "_temporary" / "0" / "task_202503030000_0001_m_000000"
    )
    shutil.copytree(location / partition, committed_task_dir / f"period_ms={_TUESDAY}")

    reopened_table = _open(warehouse)
    reopened_table.insert_missing(_rows(spark, ("d", _TUESDAY, "new")))
    assert rows_of(reopened_table.read()) == [*_INITIAL_ROWS, ("d", _TUESDAY, "new")]


def test_appended_files_are_compacted_at_threshold(spark, warehouse):
    table = _open(replace(warehouse, compact_after=3))
    for session_id in "abc":
        table.insert_missing(_rows(spark, (session_id, _MONDAY, "")))
    assert len(_files(warehouse)) == 1
    assert rows_of(table.read(), "session_id") == [("a",), ("b",), ("c",)]


def test_location_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    warehouse = replace(warehouse, locations={"notes": str(tmp_path / "team's notes")})
    _open(warehouse).replace_all(_rows(spark, *_INITIAL_ROWS))
    reopened_table = _open(warehouse)
    _delete_session(spark, reopened_table, _INITIAL_ROWS[0])
    assert rows_of(reopened_table.read()) == _INITIAL_ROWS[1:]
    assert len(_files(warehouse)) == 1


def test_rows_move_out_of_head_partition_via_idempotent_append(
    spark, warehouse, table, monkeypatch
):
    is_open = F.col("note") == "open"
    table.rewrite(
        [HEAD_PARTITION],
        _rows(spark, *((session_id, _MONDAY, "open") for session_id in "de")),
        head=is_open,
    )
    monday_files = _files(warehouse, f"period_ms={_MONDAY}")
    original_insert = Table._insert

    def fail_after_append(self, df, overwrite):
        original_insert(self, df, overwrite)
        assert overwrite

    updated_rows = [("d", _MONDAY, "closed"), ("e", _MONDAY, "open")]
    with monkeypatch.context() as patch, pytest.raises(AssertionError):
        patch.setattr(Table, "_insert", fail_after_append)
        table.rewrite([HEAD_PARTITION], _rows(spark, *updated_rows), head=is_open)
    assert rows_of(_open(warehouse).read()) == [*_INITIAL_ROWS, *updated_rows]
    assert rows_of(table.read([HEAD_PARTITION])) == updated_rows[1:]
    assert monday_files < _files(warehouse, f"period_ms={_MONDAY}")


def test_time_ranges_cap_range_count_and_keep_outlier_separate():
    bounds = TimeRanges(
        [(0, 0), *((_MONDAY + n * n, _MONDAY + n * n) for n in range(99))]
    ).bounds
    assert len(bounds) == 24
    assert bounds[:2] == [(0, 0), (_MONDAY, _MONDAY + 76 * 76)]
    assert TimeRanges([(5, 6), (-(2**64), 9), (10, 2**64)]).bounds == [
        (-(2**63), 2**63 - 1)
    ]
