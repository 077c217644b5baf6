"""An append-only session change feed, for volumes at which even a partition rewrite is too slow.

Spark's state store holds one fixed-size row per session, and each micro-batch appends only the rows
that changed. Its cost depends only on its own events, regardless of the number of sessions or how
late the events arrive. The trade-off is that readers must select the latest row for each session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dwelltrace.functions.barrier import with_column_barrier
from dwelltrace.operators.sessions import aggregate_session_states
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.schemas import SESSION_COLUMNS
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.tables.warehouse import Warehouse


class SessionFeed:
    """Appends a session's state to the `session_feed` table whenever events for it arrive.

    `deliveries` is the session's running event count and serves as the row version. Rows store no
    status, only whether the session is `marked` as ended, so a timeout does not require a new row.
    """

    def __init__(
        self, warehouse: Warehouse, rules: SessionRules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        self.feed = warehouse.table(
            "session_feed",
            "session_id STRING, deliveries BIGINT, user_id STRING, start_ms BIGINT, "
            "end_ms BIGINT, marked BOOLEAN, received_ms BIGINT",
            key=["received_ms", "session_id", "deliveries"],
            time="received_ms",
        )

    def start(self, events: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start the job on a stream of events."""
        states = aggregate_session_states(
            events, self.rules, received_ms=F.max("received_ms")
        )
        # The barrier hides the aggregation's sort order, which breaks caching in Spark 4.1.
        changes = with_column_barrier(states, "deliveries", F.col("event_count"))
        return schedule.start(changes, self.feed.append_once, mode="update")

    def sessions(self, clock_ms: int) -> DataFrame:
        """Return the latest row for each session, with its status as of `clock_ms`."""
        latest_state = F.max_by(
            F.struct("user_id", "start_ms", "end_ms", "marked"), "deliveries"
        )
        return (
            self.feed.read()
            .groupBy("session_id")
            .agg(latest_state.alias("newest"))
            .select("session_id", "newest.*")
            .withColumn("status", self.rules.status(clock_ms))
            .select(*SESSION_COLUMNS)
        )
