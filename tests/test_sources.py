"""Tests for the Kafka source, stream replay, and JSON Lines import and export."""

from __future__ import annotations

import itertools
import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamReader

from dwelltrace import schemas
from dwelltrace.operators import queries
from dwelltrace.operators.decode import decode_messages
from dwelltrace.sources import broker, dataset
from dwelltrace.sources.json_lines import EVENT_JSON, TIMELINE_JSON
from dwelltrace.sources.replay import replay
from dwelltrace.streaming.schedule import Schedule
from tests.support import (
    Event,
    Message,
    create_event_df,
    create_message_df,
    rows_of,
    settings,
)

_SESSION_KEYS = {"userId": "user_id", "sessionId": "session_id"}
_SPAN_KEYS = {**_SESSION_KEYS, "startTime": "start_ms", "endTime": "end_ms"}


def _read_table_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(dataset.table_path(data_dir, table_name)).to_pylist()


def _record(row: dict | None, **keys: str) -> dict | None:
    return row and {key: row[column] for key, column in keys.items()}


def _assert_export_matches_records(exported_df, expected_records) -> None:
    def to_canonical_json(record: dict) -> str:
        return json.dumps(record, sort_keys=True)

    actual_records = [json.loads(text) for (text,) in rows_of(exported_df, "json_text")]
    assert sorted(map(to_canonical_json, actual_records)) == sorted(
        map(to_canonical_json, expected_records)
    )


def test_kafka_records_map_to_messages_with_unique_increasing_seq(spark, monkeypatch):
    records_df = spark.sql(
        "SELECT binary('k') AS key, binary('é') AS value, topic, partition, bigint(at) AS offset, "
        "timestamp_millis(1234) AS timestamp FROM VALUES ('web'), ('app') AS t(topic), "
        "VALUES (0), (16383) AS p(partition), VALUES (0), (1), (1099511627776) AS o(at)"
    )
    captured_options = {}

    def fake_load(_reader, **options):
        captured_options.update(options)
        return records_df

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    messages_df = broker.kafka_messages(
        spark, "host:1", ["web", "app"], startingOffsets="earliest"
    )
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "host:1",
        "subscribe": "web,app",
        "startingOffsets": "earliest",
    }
    assert messages_df.dtypes == spark.createDataFrame([], schemas.MESSAGE).dtypes
    assert set(rows_of(messages_df, "received_ms", "msg_key", "msg_value")) == {
        (1234, "k", "é")
    }
    seq_rows = rows_of(messages_df, "topic", "shard_no", "offset_no", "seq")
    assert len({row[3] for row in seq_rows}) == 12
    assert all(a[3] < b[3] for a, b in itertools.pairwise(seq_rows) if a[:2] == b[:2])


def test_replay_delivers_every_row_once_and_in_order(spark, awkward_dir, tmp_path):
    events_df = dataset.events(spark, awkward_dir)
    batches = []
    schedule = Schedule(str(tmp_path), interval_ms=None)
    stream = replay(events_df, refreshes=5)
    schedule.start(
        stream, lambda batch_df, _: batches.append(rows_of(batch_df))
    ).awaitTermination()
    assert len(batches) == 5
    assert [row for batch in batches for row in batch] == rows_of(events_df)


def test_persisted_replay_keeps_micro_batches_when_shuffle_partitions_change(
    spark, tmp_path
):
    df = spark.range(600).toDF("seq")
    replay_dir = str(tmp_path / "kept")
    batches = []
    replay(df, refreshes=2, folder=replay_dir)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stream = replay(df, refreshes=2, folder=replay_dir)
    schedule = Schedule(str(tmp_path / "checkpoint"), interval_ms=None)
    schedule.start(
        stream, lambda batch_df, _: batches.append(rows_of(batch_df))
    ).awaitTermination()
    first_batch, second_batch = batches
    assert first_batch + second_batch == rows_of(df)


def test_replay_spreads_skewed_seq_values_across_files(spark, tmp_path):
    df = spark.range(0, 9_000, numPartitions=30).selectExpr("id * sign(id % 3) AS seq")
    file_row_counts = []

    def record_file_row_counts(batch_df, _):
        file_row_counts.extend(
            count for (count,) in rows_of(batch_df.groupBy("file").count(), "count")
        )

    stream = replay(df).selectExpr("_metadata.file_name AS file")
    Schedule(str(tmp_path), interval_ms=None).start(
        stream, record_file_row_counts
    ).awaitTermination()
    assert sum(file_row_counts) == 9_000 and max(file_row_counts) < 2_000


def test_event_export_round_trips_losslessly(spark, awkward_dir):
    exported_df = queries.export_events_json(spark, awkward_dir)
    columns = EVENT_JSON.columns
    assert rows_of(exported_df, *columns) == rows_of(
        dataset.events(spark, awkward_dir), *columns
    )
    keys = {**_SESSION_KEYS, "activityType": "activity_type", "timestamp": "ts_ms"}
    events = _read_table_records(awkward_dir, "activity_events")
    _assert_export_matches_records(
        exported_df, [_record(row, **keys) for row in events]
    )


def test_exported_events_are_valid_messages(spark, tmp_path):
    texts = ["", "null", '"\\', "\r\n \x00\x7f", "﻿", "\U0001f44d", "x" * 100_000]
    events_df = create_event_df(
        spark, [Event(n, t, t, t, -(2**63) + n) for n, t in enumerate(texts)]
    )
    EVENT_JSON.write(events_df, str(tmp_path / "events"))
    lines = rows_of(EVENT_JSON.read(spark, str(tmp_path / "events")), "json_text")
    messages_df = create_message_df(
        spark, [Message(0, "web", 0, 0, 0, None, line) for (line,) in lines]
    )
    columns = EVENT_JSON.columns
    assert rows_of(decode_messages(messages_df), *columns) == rows_of(
        events_df, *columns
    )


def test_exported_snapshot_matches_stored_values(spark, awkward_dir):
    exported_df = queries.export_snapshot_json(spark, awkward_dir)
    for source, read_table, keys in (
        ("sessions", dataset.stored_sessions, {**_SPAN_KEYS, "status": "status"}),
        (
            "segments",
            dataset.stored_segments,
            {**_SPAN_KEYS, "activityType": "activity_type"},
        ),
    ):
        source_df = exported_df.where(f"source = '{source}'")
        assert rows_of(source_df, *keys.values()) == rows_of(
            read_table(spark, awkward_dir), *keys.values()
        )
        stored_records = _read_table_records(awkward_dir, f"stored_{source}")
        _assert_export_matches_records(
            source_df, [_record(row, **keys) for row in stored_records]
        )


def test_exported_timelines_preserve_null_arrays_and_elements(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "timelines")
    exported_df = queries.export_timelines_json(spark, awkward_dir, output_dir)
    records, segment_counts = [], {}
    for row in _read_table_records(awkward_dir, "stored_timelines"):
        segments = row["segments"]
        segment_records = segments and [
            _record(s, **_SPAN_KEYS, activityType="activity_type") for s in segments
        ]
        session = _record(row, **_SPAN_KEYS, status="status")
        records.append(session | {"activityDurationList": segment_records})
        segment_counts[row["session_id"]] = None if segments is None else len(segments)
    _assert_export_matches_records(exported_df, records)
    assert dict(rows_of(exported_df, "session_id", "segment_count")) == segment_counts
    _assert_export_matches_records(
        TIMELINE_JSON.render(TIMELINE_JSON.read(spark, output_dir)), records
    )


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        EVENT_JSON.write(create_event_df(spark, []), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()
