"""Read and write the JSON Lines formats exchanged with producers and downstream systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Maps each column to its JSON key and data type in the exchange formats.
_JSON_FIELDS: dict[str, tuple[str, DataType]] = {
    "user_id": ("userId", StringType()),
    "session_id": ("sessionId", StringType()),
    "activity_type": ("activityType", StringType()),
    "ts_ms": ("timestamp", LongType()),
    "start_ms": ("startTime", LongType()),
    "end_ms": ("endTime", LongType()),
    "status": ("status", StringType()),
}
_SEGMENTS_KEY = "activityDurationList"


@dataclass(frozen=True)
class JsonFormat:
    """A JSON record format: its top-level columns and an optional format for nested `segments`."""

    columns: tuple[str, ...]
    segments: JsonFormat | None = None

    @property
    def keys(self) -> dict[str, str]:
        """The mapping from each flat column to its JSON key."""
        return {column: _JSON_FIELDS[column][0] for column in self.columns}

    @property
    def schema(self) -> StructType:
        """The record schema, with JSON keys as field names."""
        fields = [StructField(*_JSON_FIELDS[column]) for column in self.columns]
        if self.segments:
            fields.append(StructField(_SEGMENTS_KEY, ArrayType(self.segments.schema)))
        return StructType(fields)

    def render(self, df: DataFrame) -> DataFrame:
        """Serialize each row to `json_text`, keeping nulls so every record has the same keys."""
        record = self._to_record(F.struct(*df.columns))
        return df.select(
            F.to_json(record, {"ignoreNullFields": "false"}).alias("json_text")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write one JSON line per row to the directory `path`, which must not exist yet."""
        self.render(df).write.text(path)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a directory into the format's columns plus `json_text`. Fails on malformed lines."""
        record = F.from_json("value", self.schema, {"mode": "FAILFAST"})
        lines = spark.read.text(path).select(record.alias("record"), "value")
        return lines.select(
            *self._to_columns(F.col("record")), F.col("value").alias("json_text")
        )

    def _to_record(self, row: Column) -> Column:
        fields = [row[column].alias(key) for column, key in self.keys.items()]
        if self.segments:
            nested = F.transform(row["segments"], self.segments._to_record)
            fields.append(nested.alias(_SEGMENTS_KEY))
        return F.when(row.isNotNull(), F.struct(*fields))

    def _to_columns(self, record: Column) -> list[Column]:
        columns = [record[key].alias(column) for column, key in self.keys.items()]
        if self.segments:
            nested = F.transform(record[_SEGMENTS_KEY], self.segments._to_row)
            columns.append(nested.alias("segments"))
        return columns

    def _to_row(self, record: Column) -> Column:
        return F.when(record.isNotNull(), F.struct(*self._to_columns(record)))


EVENT_JSON = JsonFormat(("user_id", "session_id", "activity_type", "ts_ms"))
SESSION_JSON = JsonFormat(("user_id", "session_id", "start_ms", "end_ms", "status"))
SEGMENT_JSON = JsonFormat(
    ("user_id", "session_id", "activity_type", "start_ms", "end_ms")
)
TIMELINE_JSON = JsonFormat(SESSION_JSON.columns, segments=SEGMENT_JSON)
