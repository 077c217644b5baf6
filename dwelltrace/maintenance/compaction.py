"""Compaction of the small files that streaming writes to an event archive into a few sorted files."""

from __future__ import annotations

import json
import math
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import floor_div
from dwelltrace.plans.ordered import OrderedGroups, row_number
from dwelltrace.plans.skew import Lookup
from dwelltrace.sources.files import SharedPath
from dwelltrace.tables.table import FileLayout, Table

_SORT_COLUMNS = ("session_id", "ts_ms", "seq")
_MARKER_FILE = "_compacted.json"


class ArchiveCompaction:
    """Compacts the completed daily partitions of `archive`, clustering events by session.

    Read in file name order, a compacted partition is sorted by session, event time and arrival
    order. Every file but the last has exactly `rows_per_file` rows, regardless of session size. A
    marker file in the partition lists its files; if they no longer match, it is compacted again.
    """

    def __init__(self, archive: Table, rows_per_file: int = 1_000_000) -> None:
        self.archive = archive
        self.rows_per_file = rows_per_file
        self._day = archive.partitioning.of(archive.time)

    def run(self) -> list[date]:
        """Compact every uncompacted partition except the latest day's, and return their dates.

        The table validates the sorted rows against the stored rows before swapping them in, and
        completes an interrupted swap the next time it is opened.
        """
        days = [day for day in self._days()[:-1] if not self.is_compacted(day)]
        if not days:
            return []
        events = self.archive.read(days).withColumn("day", self._day)
        row_counts = dict(events.groupBy("day").count().collect())
        file_counts = (
            math.ceil(row_counts.get(day, 0) / self.rows_per_file) for day in days
        )
        *task_offsets, num_tasks = accumulate(file_counts, initial=0)

        task_offset = F.map_from_arrays(F.lit(days), F.lit(task_offsets))[F.col("day")]
        task_no = task_offset + floor_div(F.col("place") - 1, self.rows_per_file)
        numbered = (
            OrderedGroups.of(events, ["day"], _SORT_COLUMNS)
            .add(place=row_number())
            .rows
        )
        self.archive.rearrange(
            days, numbered, FileLayout(task_no, max(num_tasks, 1), _SORT_COLUMNS)
        )
        for day in days:
            (self._folder(day) / _MARKER_FILE).write_text(json.dumps(self._files(day)))
        return days

    def is_compacted(self, day: date) -> bool:
        """Return whether the partition's files exactly match its compaction marker."""
        marker = self._folder(day) / _MARKER_FILE
        return marker.exists() and json.loads(marker.read_text()) == self._files(day)

    def events_with_files(self) -> DataFrame:
        """Return each event with its partition's `compacted` flag and its 1-based `file_no` in it."""
        events = self.archive.read_with_file_names().withColumn("day", self._day)
        file_no = F.row_number().over(
            Window.partitionBy("day").orderBy(F.length("file"), "file")
        )
        files = (
            events.select("day", "file")
            .distinct()
            .withColumn("file_no", file_no.cast("long"))
        )
        is_compacted = F.col("day").isin(list(filter(self.is_compacted, self._days())))
        numbered = Lookup(files, "day", "file").attach(events)
        return numbered.select(
            *self.archive.columns, is_compacted.alias("compacted"), "file_no"
        )

    def _days(self) -> list[date]:
        return sorted(
            date.fromisoformat(name.split("=")[1]) for name in self.archive.partitions()
        )

    def _folder(self, day: date) -> SharedPath:
        return self.archive.location / f"{self.archive.partitioning.column}={day}"

    def _files(self, day: date) -> list[str]:
        return [name for name in self._folder(day).names() if name.endswith(".parquet")]
