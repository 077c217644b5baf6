"""The `timelines` table, which stores each session with a nested array of its segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace import schemas
from dwelltrace.operators.timelines import collect_segment_lists
from dwelltrace.tables.changes import SessionChanges
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.segments import SegmentsTable
from dwelltrace.tables.sessions import is_open
from dwelltrace.tables.warehouse import Warehouse


class TimelinesTable:
    """A denormalized copy of the sessions and segments tables, for reading whole sessions."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(
            "timelines", schemas.TIMELINE, ["session_id"], time="end_ms"
        )

    def read(self) -> DataFrame:
        """Read the latest timeline for each session."""
        return self.table.read()

    def absorb(self, changes: SessionChanges, segments: SegmentsTable) -> None:
        """Upsert the changed sessions, replacing the tail of each one's segment array.

        Call this after applying `changes` to `segments`. Segments before the tail are neither read
        from the segments table nor sorted again.
        """
        if changes.is_empty:
            return
        # Unchanged sessions that pass this prefilter are dropped by the join below.
        tails = changes.with_events().narrow(
            segments.table.read_within(changes.tail_times)
        )
        tails = changes.continued.select("cut_ms").attach_to_few(tails, "left")
        tails = collect_segment_lists(
            tails.where("(end_ms < cut_ms) IS NOT TRUE"), "session_id"
        )

        end_times = changes.rows.select(
            F.explode(F.array("previous_end_ms", "end_ms")).alias("end_ms")
        )
        has_rows = bool(self.table.partitions())
        end_times = (
            TimeRanges.covering(end_times.dropna(), "end_ms")
            if has_rows
            else TimeRanges([])
        )
        stored = self.table.read_within(end_times)
        stored = changes.attach_to_few(stored, "left_semi", has_hot_keys=False)
        tail = F.when(F.col("cut_ms").isNotNull(), F.col("segments"))
        unchanged = F.expr(
            "filter(stored, item -> (item.end_ms >= cut_ms) IS NOT TRUE)"
        )
        updated = (
            changes.rows.join(tails, "session_id", "left")
            .join(
                stored.selectExpr("session_id", "segments AS stored"),
                "session_id",
                "left",
            )
            .withColumn(
                "segments", F.flatten(F.array_compact(F.array(unchanged, tail)))
            )
        )
        self.table.replace(
            changes, updated, within=end_times, head=is_open(changes.recent_ms)
        )
