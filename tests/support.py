"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import itertools
import json
import os
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dwelltrace import schemas
from dwelltrace.definitions import load_query_sql
from dwelltrace.plans import skew

LARGE_SCALE_SETTINGS = {
    skew.MIN_CHUNK_ROWS_SETTING: "4",
    skew.MAX_BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
_STDOUT_LOCK = threading.Lock()


class Event(NamedTuple):
    seq: int
    session_id: str
    user_id: str | None
    activity_type: str
    ts_ms: int
    received_ms: int = 0
    batch_id: int = 0


class Message(NamedTuple):
    seq: int
    topic: str
    shard_no: int
    offset_no: int
    received_ms: int
    msg_key: str | None
    msg_value: str | None


_TEXT_COLUMNS = (
    "session_id user_id activity_type status topic msg_key msg_value".split()
)


def arrow_fields(columns: Iterable[str]) -> list[pa.Field]:
    types = dict.fromkeys(_TEXT_COLUMNS, pa.string()) | {"shard_no": pa.int32()}
    return [pa.field(name, types.get(name, pa.int64())) for name in columns]


def arrow_table(rows: Iterable[tuple], columns: Iterable[str]) -> pa.Table:
    schema = pa.schema(arrow_fields(columns))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def payload(event: Event) -> str:
    values = (event.user_id, event.session_id, event.activity_type, event.ts_ms)
    return json.dumps(
        dict(zip(("userId", "sessionId", "activityType", "timestamp"), values))
    )


def as_message(event: Event, topic: str = "web") -> Message:
    return Message(
        event.seq, topic, 0, event.seq, event.received_ms, None, payload(event)
    )


def script(spec: str, session_id: str = "s", first_seq: int = 0) -> list[Event]:
    """Parse `activity@time` tokens into events in arrival order, with `/` separating batches."""
    seq_counter = itertools.count(first_seq)
    return [
        Event(
            next(seq_counter),
            session_id,
            "u",
            activity,
            int(ts_ms),
            batch_id * 5_000,
            batch_id,
        )
        for batch_id, batch in enumerate(spec.split("/"))
        for activity, ts_ms in (token.split("@") for token in batch.split())
    ]


def events_from_paths(paths: Mapping[str, Iterable[str]]) -> list[Event]:
    """Build one event per activity in each session's path, spaced one second apart."""
    seq_counter = itertools.count()
    return [
        Event(next(seq_counter), session_id, None, activity, 1_000 * step)
        for session_id, path in paths.items()
        for step, activity in enumerate(path)
    ]


def paths_from_events(events: Iterable[Event]) -> dict[str, list[str]]:
    """Return each session's activities in event-time order, collapsing consecutive duplicates."""
    activities = defaultdict(list)
    for event in sorted(events, key=lambda event: (event.ts_ms, event.seq)):
        activities[event.session_id].append(event.activity_type)
    return {
        key: [activity for activity, _ in itertools.groupby(path)]
        for key, path in activities.items()
    }


def read_stored_events(data_dir: str | Path) -> list[Event]:
    table = pq.read_table(f"{data_dir}/activity_events.parquet")
    return [Event(**row) for row in table.to_pylist()]


def create_event_df(spark: SparkSession, events: Iterable[Event]) -> DataFrame:
    return spark.createDataFrame(arrow_table(events, Event._fields), schemas.EVENT)


def create_message_df(spark: SparkSession, messages: Iterable[Message]) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(messages, Message._fields), schemas.MESSAGE
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def physical_plan(df: DataFrame) -> str:
    with _STDOUT_LOCK, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt the given files so that reading any of them inside the block fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in contents.items():
        assert file.exists()
        file.write_bytes(content)


class Inbox:
    """A streaming file source that reads each delivered batch as one micro-batch."""

    def __init__(
        self, spark: SparkSession, folder: Path, row_type: type = Event
    ) -> None:
        folder.mkdir()
        self.folder = folder
        self._columns = row_type._fields
        schema = schemas.EVENT if row_type is Event else schemas.MESSAGE
        self.stream = spark.readStream.option("maxFilesPerTrigger", 1).load(
            str(folder), "parquet", schema
        )

    def deliver(self, *batches: Iterable[tuple]) -> Inbox:
        for rows in batches:
            file_index = len(list(self.folder.iterdir()))
            file = self.folder / f"{file_index}.parquet"
            pq.write_table(arrow_table(rows, self._columns), file)
            os.utime(file, (1_000 + file_index, 1_000 + file_index))
        return self


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_definition(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that `result` matches the query's SQL definition run in DuckDB.

    Float columns are compared with a relative tolerance; all other columns must match exactly.
    """
    expected = connect_duckdb(data_dir).sql(load_query_sql(query_name)).to_arrow_table()
    assert result.columns == expected.column_names
    float_columns = {
        column for column, data_type in result.dtypes if data_type == "double"
    }

    def non_float_key(row: dict) -> str:
        return repr(
            [value for column, value in row.items() if column not in float_columns]
        )

    actual_rows = sorted(result.toArrow().to_pylist(), key=non_float_key)
    expected_rows = sorted(expected.to_pylist(), key=non_float_key)
    assert list(map(non_float_key, actual_rows)) == list(
        map(non_float_key, expected_rows)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column in float_columns:
            value = expected_row[column]
            assert actual_row[column] == (
                None if value is None else pytest.approx(value, rel=1e-9)
            )
