"""Mapping of source tables with other schemas onto the event schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import as_column, epoch_ms, floor_div


def as_events(
    table: DataFrame,
    *,
    user_id: Column | str,
    activity_type: Column | str,
    time: Column | str,
    seq: Column | str,
    session_id: Column | str | None = None,
    session_period_ms: int | None = None,
    batch_id: Column | str | None = None,
) -> DataFrame:
    """Map a table onto the event schema, dropping rows with a null session, activity or time.

    Args:
        table: Source table with one row per event.
        user_id: The user id, of any type that can be cast to string.
        activity_type: The activity name.
        time: A timestamp, read as UTC if it has no time zone, or epoch milliseconds.
        seq: Any sortable value that breaks ties between equal timestamps.
        session_id: The session id, if the table has one.
        session_period_ms: For a table without session ids: each user gets one session per
            epoch-aligned tumbling window of this length, with the id `<user>-<window index>`.
        batch_id: The arrival batch. If omitted, the whole table is one batch.
    """
    if (session_id is None) == (session_period_ms is None):
        raise ValueError("give either session_id or session_period_ms")
    user = as_column(user_id).cast("string")
    ts_ms = epoch_ms(time, table.select(time).schema[0].dataType)
    if session_id is None:
        session_id = F.concat(user, F.lit("-"), floor_div(ts_ms, session_period_ms))
    return table.select(
        as_column(seq).alias("seq"),
        as_column(session_id).cast("string").alias("session_id"),
        user.alias("user_id"),
        as_column(activity_type).cast("string").alias("activity_type"),
        ts_ms.alias("ts_ms"),
        (F.lit(0) if batch_id is None else as_column(batch_id))
        .cast("long")
        .alias("batch_id"),
    ).dropna(subset=["session_id", "activity_type", "ts_ms"])
