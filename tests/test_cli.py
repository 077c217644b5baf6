"""End-to-end tests that run CLI commands in sequence on the same tables, as an operator would."""

from __future__ import annotations

import pytest

from dwelltrace import schemas
from dwelltrace.catalog import get_all_queries
from dwelltrace.cli import main
from dwelltrace.functions.epoch import WEEK_MS
from dwelltrace.tables.sessions import SessionsTable
from tests.support import Event, Inbox, Message, as_message, rows_of, script


@pytest.fixture
def tables(warehouse) -> list[str]:
    return ["--root", warehouse.root, "--prefix", warehouse.prefix]


def _prepare_stream_args(spark, inbox_dir, events) -> list[str]:
    Inbox(spark, inbox_dir, Message).deliver(map(as_message, events))
    return ["--inbox", str(inbox_dir), "--topics", "web", "--until-caught-up"]


def test_ingest_backfill_track_audit_and_archive(spark, warehouse, tables, tmp_path):
    def read_rows(name: str, *columns: str) -> list[tuple]:
        return rows_of(spark.table(warehouse.prefix + name), *columns)

    events = script("view@0 view@20 / click@10")
    tables += ["--location", "segments", str(tmp_path / "elsewhere")]
    archive_args = ["--events", warehouse.path("archive")]
    assert (
        main(
            [
                "ingest",
                *tables,
                *_prepare_stream_args(spark, tmp_path / "old", events[:2]),
            ]
        )
        == 0
    )
    assert main(["backfill", *tables, *archive_args]) == 0
    assert read_rows("sessions", "status", "event_count") == [("end", 2)]

    stream_args = _prepare_stream_args(spark, tmp_path / "new", events[2:])
    main(
        ["track", *tables, *stream_args, "--clock-ms", "90000", "--timeout-ms", "90000"]
    )
    assert read_rows("sessions", "status", "event_count") == [("active", 3)]
    timeline = read_rows("segments", "start_ms", "activity_type")
    assert timeline == [(0, "view"), (10, "click"), (20, "view")]
    assert list((tmp_path / "elsewhere").glob("*/*.parquet"))
    assert main(["audit", *tables]) == 0

    main(["archive", *tables, "--clock-ms", str(WEEK_MS)])
    assert read_rows("sessions") == read_rows("segments") == read_rows("journal") == []
    assert len(read_rows("archived_segments")) == 3


def test_migrate_publishes_tables_that_pass_the_audit(
    spark, warehouse, tables, awkward_dir
):
    source_args = [
        f"--{name}={awkward_dir}/stored_{name}.parquet"
        for name in ("sessions", "segments")
    ]
    assert main(["migrate", *tables, *source_args]) == 0
    assert not spark.table(warehouse.prefix + "segments").isEmpty()
    assert main(["audit", *tables]) == 0


def test_track_creates_views_and_purge_deletes_session_from_all_tables(
    spark, warehouse, tables, tmp_path
):
    tables += ["--tables", "sessions", "segments", "timelines"]
    views = [warehouse.prefix + name for name in ("session_view", "segment_view")]
    stream_args = _prepare_stream_args(
        spark, tmp_path / "inbox", script("a@1 a@2") + script("b@3", "gone", 2)
    )
    main(["track", *tables, *stream_args, "--views", *views])
    assert rows_of(spark.table(views[0]), "sessionId", "startTime") == [
        ("gone", 3),
        ("s", 1),
    ]

    spark.sql("SELECT 'gone' AS session_id").write.parquet(str(tmp_path / "unwanted"))
    main(["purge", *tables, "--sessions", str(tmp_path / "unwanted")])
    assert rows_of(spark.table(views[1]), "activityType", "endTime") == [("a", 2)]
    for name in ("sessions", "segments", "timelines", "journal"):
        assert set(rows_of(spark.read.parquet(warehouse.path(name)), "session_id")) == {
            ("s",)
        }


def test_watch_runs_a_job_on_decoded_messages(spark, warehouse, tables, tmp_path):
    main(
        [
            "watch",
            "visits",
            *tables,
            *_prepare_stream_args(spark, tmp_path / "inbox", script("a@0 b@5")),
        ]
    )
    assert rows_of(spark.table(warehouse.prefix + "visits"), "start_ms", "end_ms") == [
        (0, 5)
    ]


def test_compact_and_erase_run_on_ingest_and_track_output(
    spark, warehouse, tables, tmp_path
):
    events = [
        Event(0, "s", "gone", "a", 0, 0),
        Event(1, "s", "here", "b", WEEK_MS, WEEK_MS),
    ]
    stream_args = _prepare_stream_args(spark, tmp_path / "inbox", events)
    for command in (["ingest", *stream_args], ["track", *stream_args], ["compact"]):
        assert main([*command, *tables]) == 0
    assert main(["erase", *tables, "--clock-ms", str(3 * WEEK_MS)]) == 0
    for name in ("archive", "journal", "sessions", "segments"):
        assert rows_of(spark.read.parquet(warehouse.path(name)), "user_id") == [
            ("here",)
        ]


def test_audit_fails_on_invalid_tables(spark, warehouse, tables, capsys):
    swapped_bounds_df = spark.createDataFrame(
        [("s", None, 9, 1, "end")], schemas.SESSION
    )
    SessionsTable(warehouse).replace_all(swapped_bounds_df)
    assert main(["audit", *tables]) == 1
    assert capsys.readouterr().out == "no_segments: 1\nswapped_bounds: 1\n"


def test_audit_exits_when_no_tables_are_published(spark, tables):
    with pytest.raises(SystemExit, match="no published tables"):
        main(["audit", *tables])


def test_query_writes_its_result(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "timeout_sensitivity",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split() for line in capsys.readouterr().out.splitlines()]
    assert [words[0] for words in lines if len(words) > 1] == list(get_all_queries())
