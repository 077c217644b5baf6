"""Erasure of users past their retention period from the event archive and all derived tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import WEEK_MS
from dwelltrace.plans.scratch import stored
from dwelltrace.plans.skew import Lookup
from dwelltrace.tables.published import PublishedTables
from dwelltrace.tables.ranges import TimeRanges
from dwelltrace.tables.table import Table

RETENTION_MS = 2 * WEEK_MS

_SESSION_USER_KEY = ("session_id", "user_key")


def erase_inactive_users(
    archive: Table,
    published: PublishedTables,
    clock_ms: int,
    retention_ms: int = RETENTION_MS,
    copies: Sequence[Table] = (),
) -> DataFrame:
    """Erase every user whose latest event was received more than `retention_ms` ago.

    Their events are deleted, along with the anonymous events of sessions with no other user left.
    Affected sessions are rebuilt from their remaining events, or removed; only affected partitions
    are rewritten. The archive determines who is erased, so it is updated last and atomically. This
    makes the job idempotent: a retry completes a failed run, and a further run deletes nothing.

    Args:
        archive: All events of the published sessions, partitioned by arrival time.
        published: The tables derived from those events.
        clock_ms: The current time.
        retention_ms: How long an inactive user's data is retained.
        copies: Additional event tables to erase from, such as a tracker's journal.

    Returns:
        The `erased_events` count for each affected `session_id`.
    """
    erasure_keys = _find_session_users_to_erase(archive.read(), clock_ms - retention_ms)
    erased_counts = erasure_keys.rows.groupBy("session_id").agg(
        F.sum("events").alias("erased_events")
    )
    if erasure_keys.is_empty:
        return erased_counts

    def filter_erased(events: DataFrame) -> DataFrame:
        return erasure_keys.attach_to_few(_with_user_key(events), "left_semi")

    def filter_retained(events: DataFrame) -> DataFrame:
        return erasure_keys.attach_to_few(_with_user_key(events), "left_anti")

    affected_sessions = Lookup(erased_counts, "session_id")

    def filter_affected(events: DataFrame) -> DataFrame:
        return affected_sessions.attach_to_few(events, "left_semi")

    arrival_times = archive.read().select("session_id", archive.time)
    arrival_ranges = TimeRanges.covering(filter_affected(arrival_times), archive.time)
    affected_events = _with_user_key(
        filter_affected(archive.read_within(arrival_ranges))
    )
    with stored(erasure_keys.attach(affected_events, "left_anti")) as retained_events:
        published.rebuild_some(affected_sessions, retained_events, clock_ms)
    for table, time_ranges in [
        *((copy, None) for copy in copies),
        (archive, arrival_ranges),
    ]:
        partitions = table.locate(filter_erased, time_ranges)
        table.overwrite(partitions, filter_retained(table.read(partitions)))
    return affected_sessions.rows


def _with_user_key(events: DataFrame) -> DataFrame:
    """Add a non-null join key that distinguishes a null `user_id` from an empty one."""
    return events.withColumn("user_key", F.concat_ws("=", F.lit(""), "user_id"))


def _find_session_users_to_erase(events: DataFrame, cutoff_ms: int) -> Lookup:
    """Return the (session, user) pairs to erase, anonymous ones included, with event counts."""
    session_users = _with_user_key(events).groupBy(*_SESSION_USER_KEY)
    session_users = session_users.agg(
        F.count("*").alias("events"), F.max("received_ms").alias("seen_ms")
    )
    is_anonymous = F.col("user_key") == ""
    is_inactive = F.col("last_seen_ms").isNotNull()
    with stored(session_users) as session_users:
        users = session_users.where(~is_anonymous).groupBy("user_key")
        users = users.agg(F.max("seen_ms").alias("last_seen_ms"))
        inactive_users = Lookup(
            users.where(F.col("last_seen_ms") < cutoff_ms), "user_key"
        )
        flagged = inactive_users.attach(session_users, "left")
        orphaned = (
            flagged.groupBy("session_id")
            .agg(
                F.lit("").alias("user_key"),
                F.sum(F.when(is_anonymous, F.col("events"))).alias("events"),
                F.bool_and(F.when(~is_anonymous, is_inactive)).alias("all_absent"),
            )
            .where(F.col("all_absent") & F.col("events").isNotNull())
        )
        identified = flagged.where(is_inactive).select(*_SESSION_USER_KEY, "events")
        return Lookup(identified.union(orphaned.drop("all_absent")), *_SESSION_USER_KEY)
