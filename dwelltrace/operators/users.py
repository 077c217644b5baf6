"""User attribution and identity resolution for sessions with missing or multiple user ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.operators.segments import group_events_by_session
from dwelltrace.operators.sessions import first_arrival_in_latest_batch
from dwelltrace.plans.components import connected_components
from dwelltrace.plans.ordered import lead_non_null, lag_non_null
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import salted_join


def fill_missing_user_ids(events: DataFrame) -> DataFrame:
    """Forward-fill null user ids within each session, then backfill any that remain.

    `user_source` records where the id came from: 'own', 'earlier', 'later' or 'none'.
    """
    with_adjacent_users = group_events_by_session(events).add(
        earlier_user=lag_non_null("user_id"), later_user=lead_non_null("user_id")
    )
    user_source = (
        F.when(F.col("user_id").isNotNull(), "own")
        .when(F.col("earlier_user").isNotNull(), "earlier")
        .when(F.col("later_user").isNotNull(), "later")
        .otherwise("none")
    )
    return with_adjacent_users.rows.withColumns(
        {
            "user_id": F.coalesce("user_id", "earlier_user", "later_user"),
            "user_source": user_source,
        }
    ).drop("earlier_user", "later_user")


def find_shared_sessions(events: DataFrame) -> DataFrame:
    """Return one row per user of each multi-user session, flagging the user it is attributed to."""
    session_users = materialize(
        events.groupBy("session_id", "user_id").agg(
            F.count("*").alias("event_count"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
            first_arrival_in_latest_batch("seq").alias("claim"),
        )
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(
            F.count("user_id").alias("user_count"),
            F.min("claim")["user_id"].alias("owner"),
        )
        .where(F.col("user_count") > 1)
    )
    return salted_join(
        session_users.dropna(subset="user_id"), shared_sessions, ["session_id"]
    ).select(
        "session_id",
        "user_id",
        "user_count",
        "event_count",
        "first_ms",
        "last_ms",
        F.col("user_id").eqNullSafe(F.col("owner")).alias("is_attributed"),
    )


def link_identities(events: DataFrame) -> DataFrame:
    """Group user ids that share sessions, directly or transitively, into identities.

    Returns one row per user id, with the minimum id and the number of ids in its identity.
    Empty user ids are dropped, and empty session ids do not link users.
    """
    session_users = materialize(
        events.where(F.col("user_id") != "").select("session_id", "user_id").distinct()
    )
    session_hubs = (
        session_users.where(F.col("session_id") != "")
        .groupBy("session_id")
        .agg(F.min("user_id").alias("hub"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = salted_join(session_users, session_hubs, ["session_id"])
    identities = connected_components(edges, "user_id", "hub").toDF(
        "user_id", "identity_id"
    )
    identity_sizes = identities.groupBy("identity_id").agg(
        F.count("*").alias("identity_size")
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(
            salted_join(identities, identity_sizes, ["identity_id"]), "user_id", "left"
        )
        .select(
            "user_id",
            F.coalesce("identity_id", "user_id").alias("identity_id"),
            F.coalesce("identity_size", F.lit(1)).alias("identity_size"),
        )
    )
