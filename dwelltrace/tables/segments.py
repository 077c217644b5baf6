"""The `segments` table, which stores the current activity segments of every session."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace import schemas
from dwelltrace.operators.segments import (
    combine_segments,
    set_last_segment_end,
    linked_segments,
)
from dwelltrace.plans.ordered import running_max
from dwelltrace.plans.scratch import materialize, workspace
from dwelltrace.plans.skew import (
    CHUNKS_PER_HOT_KEY,
    Lookup,
    may_be_skewed,
    can_broadcast,
    get_min_chunk_rows,
    materialize_if_skewed,
)
from dwelltrace.tables.changes import SessionChanges, is_late
from dwelltrace.tables.partitioning import HEAD_PARTITION
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.table import Partitions
from dwelltrace.tables.warehouse import Warehouse

SEGMENT_KEY = ("session_id", "segment_no")

# Returns all previously ingested events within the given time ranges, and possibly others.
HistoryReader = Callable[[TimeRanges], DataFrame]

_SCHEMA = f"{schemas.SEGMENT}, first_seq BIGINT"
# Isolating long sessions takes two passes over all events plus four over the isolated ones. That
# is cheaper than four full passes only if the isolated fraction is below this threshold.
_MAX_ISOLATED_FRACTION = 0.5
_ROW_OVERHEAD_BYTES = 32


def is_recent(recent_ms: int) -> Column:
    """Return a predicate for head partition segments, such as an open session's last segment."""
    return F.col("end_ms") >= recent_ms


class SegmentsTable:
    """Segments partitioned by end time, with recent ones stored in the head partition.

    In addition to the public columns, each row stores the `first_seq` of its first event, so that
    event can be reconstructed from the segment.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.table = warehouse.table(
            "segments", _SCHEMA, key=SEGMENT_KEY, time="end_ms"
        )
        self._periods = warehouse.periods

    def read(self) -> DataFrame:
        """Read the table's public columns."""
        return self.table.read().select(*schemas.SEGMENT_COLUMNS)

    def rebuild(
        self, events: DataFrame, recent_ms: int, sizes: DataFrame | None = None
    ) -> None:
        """Overwrite the table with the segments computed from `events`.

        Detecting and splitting skewed sessions takes several passes. If `sizes` provides the
        `event_count` per `session_id`, those passes cover only sessions long enough to cause skew.
        """
        head = is_recent(recent_ms)
        max_events, long_ids = (
            (None, None) if sizes is None else self._long_sessions(sizes)
        )
        if long_ids is None:
            self.table.replace_all(linked_segments(events, max_events), head)
            return
        events = events.select("session_id", "user_id", "activity_type", "ts_ms", "seq")
        short_df = events.join(long_ids, "session_id", "left_anti")
        with materialize_if_skewed(
            events.join(long_ids, "session_id", "left_semi"), max_events
        ) as long_df:
            segments = linked_segments(short_df, largest_session=0).union(
                linked_segments(long_df)
            )
            self.table.replace_all(segments, head)

    def replace_all(self, segments: DataFrame) -> None:
        """Overwrite the table with precomputed segments whose events are gone; see `extend`."""
        self.table.replace_all(_with_synthetic_first_seq(segments))

    def absorb(self, changes: SessionChanges, history: HistoryReader) -> DataFrame:
        """Merge new and late events into the table, reading older events from `history`.

        Only the tail of a changed session is read and rebuilt, beginning with the last segment
        that starts before its earliest new event. For in-order events, the cost is therefore
        independent of session length. If older events are missing from `history`, their segments
        are retained but may be truncated. Duplicate events and repeated calls have no effect.

        Returns the stored segments that were replaced.
        """
        if not (time_ranges := changes.tail_times):
            return self.table.read([])
        affected = changes.with_events(
            "cut_ms", F.isnull("previous_end_ms").alias("is_new")
        )
        outdated, outdated_partitions = self._find_outdated(affected, time_ranges)
        # New sessions rarely have stored rows (e.g. after a failure), so a smaller lookup is
        # usually enough.
        has_orphan_rows = outdated_partitions and outdated.where("is_new").count()
        cutoffs = (affected if has_orphan_rows else changes.continued).select("cut_ms")
        partitions = {HEAD_PARTITION, *outdated_partitions}
        retained = cutoffs.attach_to_few(self.table.read(partitions), "left").where(
            ~_is_outdated()
        )

        tails = _select_tail_events(changes, outdated, history)
        with materialize_if_skewed(
            tails.where("NOT is_new"), changes.longest_tail
        ) as continued:
            if may_be_skewed(self.table.spark, changes.longest_tail):
                # Splitting a long tail takes several passes, so process the other tails separately.
                is_long = self._is_long("tail_rows")
                other_tails = continued.where(~is_long).union(tails.where("is_new"))
                rebuilt = [
                    _build_tail_segments(
                        continued.where(is_long), changes.longest_tail
                    ),
                    _build_tail_segments(other_tails, changes.longest_new),
                ]
            else:
                rebuilt = [_build_tail_segments(tails, changes.longest_new)]
            self.table.rewrite(
                partitions, retained, *rebuilt, head=is_recent(changes.recent_ms)
            )
        return outdated.select(*self.table.columns)

    def extend(self, events: DataFrame) -> None:
        """Merge the segments of `events` into stored segments whose events were not retained.

        See `combine_segments` for how this affects late events.
        """
        with workspace() as persist:
            incoming = persist(linked_segments(events).select(*schemas.SEGMENT_COLUMNS))
            affected = Lookup(
                incoming.where("segment_no = 1").select("session_id"), "session_id"
            )
            partitions = self.table.locate(lambda df: affected.attach(df, "left_semi"))
            stored = self.table.read(partitions)
            existing = persist(affected.attach(stored, "left_semi"))
            existing_ids = Lookup(
                existing.select("session_id").distinct(), "session_id"
            )
            self.table.rewrite(
                partitions,
                existing_ids.attach(stored, "left_anti"),
                _with_synthetic_first_seq(
                    combine_segments(
                        existing, persist(existing_ids.attach(incoming, "left_semi"))
                    )
                ),
                _with_synthetic_first_seq(existing_ids.attach(incoming, "left_anti")),
            )

    def _find_outdated(
        self, affected: Lookup, time_ranges: TimeRanges
    ) -> tuple[DataFrame, Partitions]:
        """Find rows ending at or after their session's `cut_ms` and their partitions in one scan."""
        outdated = affected.attach(self.table.read([]), has_hot_keys=False)

        def filter_outdated(df: DataFrame) -> DataFrame:
            nonlocal outdated
            outdated = materialize(affected.attach_to_few(df).where(_is_outdated()))
            return outdated

        partitions = (
            self.table.locate(filter_outdated, time_ranges)
            if self.table.partitions()
            else []
        )
        return outdated, partitions

    def _long_sessions(self, sizes: DataFrame) -> tuple[int | None, DataFrame | None]:
        """Return the maximum event count, and the IDs of long sessions if worth isolating."""
        count = F.col("event_count")
        is_long = self._is_long("event_count")
        max_events, fraction, id_bytes = sizes.agg(
            F.max(count),
            F.sum(F.when(is_long, count)) / F.sum(count),
            F.sum(F.when(is_long, F.octet_length("session_id") + _ROW_OVERHEAD_BYTES)),
        ).first()
        if (
            id_bytes
            and fraction < _MAX_ISOLATED_FRACTION
            and can_broadcast(self.table.spark, id_bytes)
        ):
            return max_events, F.broadcast(sizes.where(is_long).select("session_id"))
        return max_events, None

    def _is_long(self, count_col: str) -> Column:
        """Return the `may_be_skewed` check as a column expression."""
        return F.col(count_col) >= CHUNKS_PER_HOT_KEY * get_min_chunk_rows(
            self.table.spark
        )


def _is_outdated() -> Column:
    return F.expr("(end_ms >= cut_ms) IS TRUE")


def _select_tail_events(
    changes: SessionChanges, outdated: DataFrame, history: HistoryReader
) -> DataFrame:
    """Select new events, the stored events they precede, and each outdated segment's first event."""
    common_cols = ("session_id", "user_id", "activity_type")
    first_events = outdated.selectExpr(
        *common_cols,
        "start_ms AS ts_ms",
        "first_seq AS seq",
        "if(start_ms < cut_ms, segment_no - 1, 0) AS kept_count",
    )
    tail_exprs = (*common_cols, "ts_ms", "seq", "0L AS kept_count")
    session_cols = ("last_ms", "tail_rows")
    tail_events = (
        changes.continued.select(*session_cols)
        .attach_to_few(
            first_events.union(changes.events.selectExpr(*tail_exprs)), "left"
        )
        .withColumn("is_new", F.isnull("last_ms"))
        .where("is_new OR ts_ms IS NOT NULL")
    )
    late = changes.continued.select(
        "since_ms", "previous_end_ms", *session_cols, where=is_late()
    )
    history_df = late.attach_to_few(history(changes.late_times))
    history_df = history_df.where("ts_ms BETWEEN since_ms AND previous_end_ms")
    return tail_events.unionByName(
        history_df.selectExpr(*tail_exprs, *session_cols, "false AS is_new")
    )


def _build_tail_segments(tails: DataFrame, longest_tail: int) -> DataFrame:
    """Build each session's tail segments, numbered after `kept_count`, ending at any `last_ms`."""
    running_aggs = {name: running_max(name) for name in ("kept_count", "last_ms")}
    segments = linked_segments(tails, longest_tail, **running_aggs)
    segments = segments.withColumn("last_ms", F.coalesce("last_ms", "end_ms"))
    segments = set_last_segment_end(segments, "last_ms")
    return segments.withColumn("segment_no", F.col("kept_count") + F.col("segment_no"))


def _with_synthetic_first_seq(segments: DataFrame) -> DataFrame:
    """Add a `first_seq` that preserves segment order and sorts before any real event's `seq`."""
    return segments.withColumn(
        "first_seq", F.col("segment_no") + schemas.MIN_SEQ_SENTINEL
    )
