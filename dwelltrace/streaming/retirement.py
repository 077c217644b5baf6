"""Session tracking with bounded state: inactive sessions are written out and evicted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import MINUTE_MS
from dwelltrace.plans.skew import with_group_totals
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.streaming.arrivals import WatermarkedJob
from dwelltrace.streaming.clock import drop_heartbeats
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.warehouse import Warehouse

_KEY = ("last_received_ms", "session_id")
_TOTALS_SCHEMA = (
    "first_received_ms BIGINT, last_received_ms BIGINT, start_ms BIGINT, end_ms BIGINT, "
    "event_count BIGINT, marked BOOLEAN"
)
# Schema of a state store value: the grouping keys, then one field per aggregate.
_STATE_SCHEMA = f"STRUCT<stay: STRUCT<start: TIMESTAMP, end: TIMESTAMP>, session_id: STRING, {_TOTALS_SCHEMA}>"


class SessionRetirement(WatermarkedJob):
    """Maintains one record per session ID and session window, based on arrival time.

    When no event has arrived for more than `absence_ms`, the record is written to the
    `retired_sessions` table and its state is evicted. A later event starts a new record.
    `disorder_ms` is the tolerance for out-of-order arrival times in the stream.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        rules: SessionRules = DEFAULT_RULES,
        disorder_ms: int = 0,
        wall_clock: bool = False,
        absence_ms: int = 30 * MINUTE_MS,
    ) -> None:
        self.absence_ms = absence_ms
        self.rules = rules
        self.disorder_ms = disorder_ms
        self.retired, self.open = (
            warehouse.table(
                name,
                f"session_id STRING, {_TOTALS_SCHEMA}",
                _KEY,
                time="last_received_ms",
            )
            for name in ("retired_sessions", "open_sessions")
        )
        super().__init__(warehouse, "retirement", self.retired, wall_clock)

    def _records(self, events: DataFrame) -> DataFrame:
        return (
            events.withColumn("arrival", F.timestamp_millis("received_ms"))
            .withWatermark("arrival", f"{self.disorder_ms + 1} milliseconds")
            .groupBy(
                F.session_window("arrival", f"{self.absence_ms} milliseconds"),
                "session_id",
            )
            .agg(
                F.min("received_ms").alias("first_received_ms"),
                F.max("received_ms").alias("last_received_ms"),
                F.min("ts_ms").alias("start_ms"),
                F.max("ts_ms").alias("end_ms"),
                F.count("*").alias("event_count"),
                F.bool_or(self.rules.is_marker()).alias("marked"),
            )
            .select(*self.retired.columns)
        )

    def _watermarked_ms(self) -> Column:
        return F.col("received_ms")

    def publish_open(self, schedule: Schedule) -> None:
        """Overwrite `open_sessions` with the state store's records as of the last checkpoint."""
        state = self.open.spark.read.format("statestore").load(schedule.checkpoint)
        records = state.select(F.col("value").cast(_STATE_SCHEMA)).select("value.*")
        self.open.replace_all(drop_heartbeats(records))

    def all_records(self, clock_ms: int) -> DataFrame:
        """Return the union of both tables with a `retired` flag.

        A record is retired only if it has expired by `clock_ms` or its session has a later record.
        Arrivals after `clock_ms` are included, but do not advance the clock for other sessions.
        """
        records = self.retired.read().unionByName(self.open.read())
        is_expired = F.col("last_received_ms") < clock_ms - self.absence_ms
        max_received_ms = F.max("last_received_ms")
        recent = with_group_totals(
            records.where(~is_expired), ["session_id"], newest_ms=max_received_ms
        )
        recent = recent.withColumn(
            "retired", F.col("last_received_ms") < F.col("newest_ms")
        )
        expired = records.where(is_expired).withColumn("retired", F.lit(True))
        return expired.unionByName(recent.drop("newest_ms"))
