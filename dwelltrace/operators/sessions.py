"""Session summaries: the user, start and end times, and status of each session.

A session's *state* is a fixed-size row, and two states of the same session can be merged into one.
A single event is the smallest state. Batch jobs, table merges and streams therefore share one
aggregation. It supports map-side partial aggregation, so a hot session shuffles one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.schemas import SESSION_COLUMNS


def first_arrival_in_latest_batch(seq_column: str) -> Column:
    """Aggregate to a struct with `seq_column` and `user_id` of the latest batch's first arrival.

    Partial results are mergeable: their minimum equals the result over all of their input rows.
    """
    return F.min(
        F.struct(F.bitwise_not("batch_id").alias("age"), seq_column, "user_id")
    )


def aggregate_session_states(
    events: DataFrame,
    rules: SessionRules = DEFAULT_RULES,
    by: Sequence[str] = ("session_id",),
    **aggregates: Column,
) -> DataFrame:
    """Aggregate events into one state per session, or per `by` key, with any extra `aggregates`.

    Output columns in addition to the grouping keys:
        start_ms, end_ms, event_count: The earliest and latest event times and the event count.
        batch_id: The latest batch that contains events of the group.
        first_seq, user_id: The `seq` and user (even if null) of the first arrival in that batch.
        marker_batch_id: The latest batch that contains an end marker of the group, or null.
        marked: Whether `marker_batch_id` equals `batch_id`.
    """
    event_states = events.withColumns(
        {
            "start_ms": F.col("ts_ms"),
            "end_ms": F.col("ts_ms"),
            "event_count": F.lit(1),
            "first_seq": F.col("seq"),
            "marker_batch_id": F.when(rules.is_marker(), F.col("batch_id")),
        }
    )
    return combine_states(event_states, by, **aggregates)


def aggregate_partial_states(
    events: DataFrame, rules: SessionRules, *by: Column
) -> DataFrame:
    """Pre-aggregate events for `combine_states` into partial states by session, user and `by`.

    All aggregates here are numeric, so Spark can use hash aggregation. The struct aggregate in
    `aggregate_session_states` forces a sort of all events in a task, which can spill to disk.
    """
    # A decimal cannot hold two full 64-bit integers, so the batch id's high bits are grouped on.
    batch_high_bits = F.shiftright("batch_id", 62).alias("_era")
    inverted_low_bits = F.coalesce(
        F.bitwise_not("batch_id").bitwiseAND(2**62 - 1), F.lit(0)
    )
    batch_rank = inverted_low_bits.cast("decimal(19)") * F.lit(Decimal(2**64))
    states = events.groupBy("session_id", "user_id", batch_high_bits, *by).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count("*").alias("event_count"),
        F.max("batch_id").alias("batch_id"),
        F.min(batch_rank + F.col("seq")).alias("_rank"),
        F.max(F.when(rules.is_marker(), F.col("batch_id"))).alias("marker_batch_id"),
    )
    first_seq = (F.col("_rank") - batch_rank).cast("long")
    return states.withColumn("first_seq", first_seq).drop("_era", "_rank")


def combine_states(
    states: DataFrame, by: Sequence[str] = ("session_id",), **aggregates: Column
) -> DataFrame:
    """Merge states that cover disjoint sets of events. The merge is commutative and associative."""
    first_arrival = first_arrival_in_latest_batch("first_seq")
    return states.groupBy(*by).agg(
        first_arrival["user_id"].alias("user_id"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("event_count").alias("event_count"),
        F.max("batch_id").alias("batch_id"),
        first_arrival["first_seq"].alias("first_seq"),
        F.max("marker_batch_id").alias("marker_batch_id"),
        F.max("marker_batch_id").eqNullSafe(F.max("batch_id")).alias("marked"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def summarize_sessions(
    events: DataFrame, clock_ms: int, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per session id, regardless of users or gaps, with its status at `clock_ms`.

    A session has ended if its latest batch contains the end marker or if it has been idle for
    longer than the timeout; `end_reason` indicates which. `end_ms` is always its last event time.
    """
    return (
        aggregate_session_states(events, rules)
        .withColumn("status", rules.status(clock_ms))
        .select(
            *SESSION_COLUMNS,
            rules.end_reason(clock_ms).alias("end_reason"),
            F.col("marker_batch_id").isNotNull().alias("ever_marked"),
            "event_count",
        )
    )
