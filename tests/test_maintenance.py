"""Tests that batch maintenance jobs on the published tables are idempotent."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dwelltrace import schemas
from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.maintenance.archive import SessionArchive
from dwelltrace.maintenance.compaction import ArchiveCompaction
from dwelltrace.maintenance.erasure import erase_inactive_users
from dwelltrace.maintenance.migration import reconstruct_events
from dwelltrace.maintenance.queries import compact_event_archive, snapshot_preview
from dwelltrace.quality.audit import audit_tables
from dwelltrace.sources import dataset
from dwelltrace.sources.dataset import SNAPSHOT_CLOCK_MS
from dwelltrace.streaming.ingest import open_event_archive
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.tables.published import TABLES, PublishedTables
from dwelltrace.tables.sessions import SessionsTable
from dwelltrace.tables.table import FileLayout, Table
from tests.support import Event, create_event_df, rows_of, script, read_stored_events


def test_backfill_overwrites_tables_and_passes_audit(spark, warehouse):
    tables = PublishedTables(warehouse)
    sessions = tables.sessions
    segments = tables.segments
    tables.rebuild(
        create_event_df(spark, script(f"view@{SNAPSHOT_CLOCK_MS}", "gone")), 0
    )
    for _ in range(2):
        tables.rebuild(create_event_df(spark, script("view@1 end@9")), 0)
        assert rows_of(sessions.read()) == [("s", "u", 1, 9, "end")]
        assert rows_of(segments.read()) == [
            ("s", 1, "u", "view", 1, 9),
            ("s", 2, "u", "end", 9, 9),
        ]
    assert audit_tables(sessions.read(), segments.read()).isEmpty()


def test_upsert_inserts_extends_reopens_and_expires_sessions_idempotently(
    spark, warehouse
):
    existing_rows = [
        ("reopens", "a", 5, 6, "end"),
        ("idle", "b", -9, -1, "active"),
        ("as is", "c", 9, 1, "end"),
    ]
    sessions = SessionsTable(warehouse)
    sessions.replace_all(spark.createDataFrame(existing_rows, schemas.SESSION))
    events = create_event_df(
        spark, script("a@1 a@8", "reopens") + script("end@3", "new", 2)
    )
    for _ in range(2):
        sessions.absorb(
            sessions.changes(events, clock_ms=60_000, refresh_id="same load")
        )
        assert rows_of(sessions.read("event_count")) == [
            ("as is", "c", 9, 1, "end", 0),
            ("idle", "b", -9, -1, "end", 0),
            ("new", "u", 3, 3, "end", 1),
            ("reopens", "u", 1, 8, "active", 2),
        ]


def test_late_event_preserves_segments_missing_from_event_history(spark, warehouse):
    tables = PublishedTables(warehouse)
    tables.rebuild(create_event_df(spark, script("a@0 b@10 c@10 c@40")), 0)
    late_events = create_event_df(spark, script("x@5"))
    tables.absorb(
        tables.sessions.changes(late_events, 0, "late"), history=lambda _: late_events
    )
    assert rows_of(
        tables.segments.read(), "segment_no", "activity_type", "start_ms", "end_ms"
    ) == [
        (1, "a", 0, 5),
        (2, "x", 5, 10),
        (3, "b", 10, 10),
        (4, "c", 10, 40),
    ]


def test_migrated_tables_pass_audit_before_and_after_new_events(
    spark, warehouse, awkward_dir
):
    sessions = dataset.stored_sessions(spark, awkward_dir)
    segments = dataset.stored_segments(spark, awkward_dir)
    assert audit_tables(sessions, segments).select("issue").distinct().count() == 7

    tracker = SessionTracker(warehouse, clock_ms=SNAPSHOT_CLOCK_MS)
    tracker.seed(reconstruct_events(sessions, segments), sessions)
    assert audit_tables(tracker.sessions.read(), tracker.segments.read()).isEmpty()
    tracker.refresh(dataset.events(spark, awkward_dir), "first")
    assert audit_tables(tracker.sessions.read(), tracker.segments.read()).isEmpty()


def test_archiving_recovers_from_failure_without_duplicates(
    spark, warehouse, monkeypatch
):
    clock_ms = SNAPSHOT_CLOCK_MS
    old_events = script(f"a@{clock_ms - 3 * DAY_MS} b@{clock_ms - DAY_MS - 1}", "old")
    recent_events = script(f"a@{clock_ms - DAY_MS}", "recent", first_seq=2)
    tracker = SessionTracker(warehouse, clock_ms=0)
    tracker.refresh(create_event_df(spark, old_events + recent_events), "first")

    archive = SessionArchive(warehouse, tracker)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tracker.sessions.table, "replace", lambda *_: 1 / 0)
        archive.expire_and_move(clock_ms)
    for _ in range(2):
        archive.expire_and_move(clock_ms)
        assert rows_of(tracker.sessions.read(), "session_id", "status") == [
            ("recent", "end")
        ]
        assert rows_of(tracker.segments.read(), "session_id") == [("recent",)]
        assert rows_of(tracker.journal.read(), "session_id") == [("recent",)]
        assert rows_of(archive.archived_sessions.read(), "session_id", "status") == [
            ("old", "end")
        ]
        assert rows_of(archive.archived_segments.read(), "segment_no") == [(1,), (2,)]
    partition_dirs = Path(warehouse.root).glob("archived_*/archive_day=*")
    assert [path.name for path in partition_dirs] == ["archive_day=2025-03-01"] * 2


def test_preview_prints_both_tables_without_modifying_files(spark, awkward_dir, capsys):
    def read_files() -> dict:
        return {file.name: file.read_bytes() for file in Path(awkward_dir).iterdir()}

    original_contents = read_files()
    assert snapshot_preview(spark, awkward_dir, rows=3).count() == 6
    assert capsys.readouterr().out.count("row_no") == 2
    assert read_files() == original_contents


def test_migration_preserves_stored_status_unless_timed_out(spark, warehouse):
    sessions = [("ended", 9, "end"), ("active", 9, "active"), ("idle", 1, "active")]
    sessions = [
        (session_id, None, 0, end_ms, status) for session_id, end_ms, status in sessions
    ]
    segments = [("ended", 1, None, "view", 0, 9), ("active", 1, None, "end", 0, 9)]
    sessions = spark.createDataFrame(sessions, schemas.SESSION)
    events = reconstruct_events(
        sessions, spark.createDataFrame(segments, schemas.SEGMENT)
    )
    tables = PublishedTables(warehouse, ["sessions"])
    tables.rebuild(events, 60_005, sessions)
    statuses = dict(rows_of(tables.sessions.read(), "session_id", "status"))
    assert statuses == {"ended": "end", "active": "active", "idle": "end"}


def _create_archive(spark, warehouse, events: list[Event]) -> Table:
    archive = open_event_archive(warehouse)
    archive.append(create_event_df(spark, events).withColumn("topic", F.lit("web")))
    return archive


def test_erasure_recovers_from_failure_and_deletes_user_rows_from_all_files(
    spark, warehouse, monkeypatch
):
    session_users = [
        ("shared", "gone"),
        ("shared", None),
        ("shared", ""),
        ("own", "gone"),
        ("own", None),
    ]
    events = [
        Event(
            seq,
            session_id,
            user_id,
            f"by {user_id}",
            seq,
            received_ms=100 * (user_id == ""),
        )
        for seq, (session_id, user_id) in enumerate(
            [*session_users, ("anonymous", None)]
        )
    ]
    archive = _create_archive(spark, warehouse, events)
    tracker = SessionTracker(warehouse, TABLES)
    tracker.seed(create_event_df(spark, events))

    def run_erasure() -> list[tuple]:
        return rows_of(
            erase_inactive_users(archive, tracker, 110, 10, [tracker.journal])
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(archive, "overwrite", lambda *_: 1 / 0)
        run_erasure()
    assert run_erasure() == [("own", 2), ("shared", 1)]
    assert run_erasure() == []
    assert rows_of(archive.read(), "seq") == rows_of(tracker.journal.read(), "seq")
    assert rows_of(archive.read(), "seq") == [(1,), (2,), (5,)]
    assert audit_tables(tracker.sessions.read(), tracker.segments.read()).isEmpty()
    for file in Path(warehouse.root).rglob("*.parquet"):
        content = str(pq.ParquetFile(file).read().to_pylist())
        assert "gone" not in content and "'own'" not in content


def test_compaction_sorts_closed_partitions_once_and_recovers_from_failure(
    spark, warehouse, as_if_huge, monkeypatch
):
    events = [
        Event(
            seq, f"s{seq % 7 * (seq % 2)}", None, "a", -seq % 11, (seq % 3 - 1) * DAY_MS
        )
        for seq in range(330)
    ]
    _create_archive(spark, warehouse, events[:150])
    archive = _create_archive(spark, warehouse, events[150:300])
    latest_partition = Path(warehouse.path("archive"), "arrival_day=1970-01-02")
    latest_partition_files = set(latest_partition.iterdir())

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "_insert", lambda *_, **__: 1 / 0)
        ArchiveCompaction(archive, rows_per_file=40).run()
    compaction = ArchiveCompaction(open_event_archive(warehouse), rows_per_file=40)
    assert len(compaction.run()) == 2
    assert compaction.run() == []
    assert set(latest_partition.iterdir()) == latest_partition_files

    stored_df = compaction.events_with_files()
    assert rows_of(stored_df, *Event._fields) == events[:300]
    sort_columns = ("received_ms", "session_id", "ts_ms", "seq", "file_no")
    file_numbers = [
        row[-1] for row in rows_of(stored_df.where("compacted"), *sort_columns)
    ]
    assert file_numbers == ([1] * 40 + [2] * 40 + [3] * 20) * 2

    late_compaction = ArchiveCompaction(
        _create_archive(spark, warehouse, events[300::3]), rows_per_file=40
    )
    assert list(map(str, late_compaction.run())) == ["1969-12-31"]


def test_partition_rewrite_aborts_if_a_row_is_missing(spark, warehouse):
    archive = _create_archive(spark, warehouse, script("a@0 b@1"))
    partitions = archive.locate(lambda df: df)
    layout = FileLayout(F.lit(0), 1, ["seq"])
    with pytest.raises(ValueError, match="differ"):
        archive.rearrange(partitions, archive.read().where("seq = 0"), layout)
    assert archive.read().count() == 2


def test_compaction_preserves_all_events_and_keeps_hourly_files_for_current_day(
    spark, awkward_dir
):
    events = sorted(read_stored_events(awkward_dir))
    stored_rows = sorted(compact_event_archive(spark, awkward_dir).collect())
    assert [row[:7] for row in stored_rows] == events
    today_ms = max(event.received_ms for event in events) // DAY_MS * DAY_MS
    assert {
        (row.compacted, row.file_no) for row in stored_rows if row.day_ms < today_ms
    } == {(True, 1)}
    hourly_files = {
        (row.received_ms // 3_600_000, row.file_no)
        for row in stored_rows
        if not row.compacted
    }
    assert Counter(file_no for _, file_no in hourly_files) == Counter(
        range(1, len(hourly_files) + 1)
    )
