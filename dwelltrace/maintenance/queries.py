"""Entry points that run the maintenance jobs on a dataset directory.

The dataset is never modified. Unless given a warehouse or folder, each job writes to a new scratch
location in the shared folder. It returns the output as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    WEEK_MS,
    floor_div,
    floor_to,
    to_utc_date,
)
from dwelltrace.maintenance.archive import SessionArchive
from dwelltrace.maintenance.compaction import ArchiveCompaction
from dwelltrace.maintenance.erasure import erase_inactive_users
from dwelltrace.maintenance.migration import reconstruct_events
from dwelltrace.maintenance.preview import preview_table, register_external_table
from dwelltrace.operators.history import build_session_versions, sessions_as_of
from dwelltrace.operators.timelines import repair_timelines
from dwelltrace.plans.concurrency import run_concurrently
from dwelltrace.plans.scratch import scratch_folder, stored, unique_name, write_and_read
from dwelltrace.plans.skew import Lookup
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.schemas import SEGMENT, SEGMENT_COLUMNS, SESSION, SESSION_COLUMNS
from dwelltrace.session import get_parallel_task_count
from dwelltrace.sources import dataset
from dwelltrace.sources.dataset import (
    EVENTS_CLOCK_MS,
    SNAPSHOT_CLOCK_MS,
    TIMELINES_CLOCK_MS,
)
from dwelltrace.streaming.ingest import open_event_archive
from dwelltrace.tables.published import PublishedTables
from dwelltrace.tables.segments import SEGMENT_KEY, SegmentsTable
from dwelltrace.tables.sessions import SessionsTable
from dwelltrace.tables.table import FileLayout, Table
from dwelltrace.tables.warehouse import Warehouse

_MID_ARCHIVE_MS = EVENTS_CLOCK_MS - 2 * WEEK_MS


def backfill_session_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock_ms: int = EVENTS_CLOCK_MS,
    rules: SessionRules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild both published tables from the archive; return each session with segment totals."""
    tables = PublishedTables(warehouse or Warehouse.scratch(spark), rules=rules)
    tables.rebuild(dataset.events(spark, data_dir), clock_ms)
    return _read_sessions_with_segment_totals(tables)


def migrate_stored_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    clock_ms: int = SNAPSHOT_CLOCK_MS,
) -> DataFrame:
    """Repair and publish the inconsistent stored tables; return each session with segment totals."""
    tables = PublishedTables(warehouse or Warehouse.scratch(spark))
    sessions = dataset.stored_sessions(spark, data_dir)
    with stored(
        reconstruct_events(sessions, dataset.stored_segments(spark, data_dir))
    ) as events:
        tables.rebuild(events, clock_ms, sessions)
    return _read_sessions_with_segment_totals(tables)


def purge_bot_sessions(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Publish both tables, delete the sessions labelled as bots, and return the remaining ones."""
    tables = PublishedTables(Warehouse.scratch(spark))
    tables.rebuild(dataset.events(spark, data_dir), clock_ms)
    tables.forget(dataset.session_labels(spark, data_dir).where("is_bot"))
    return _read_sessions_with_segment_totals(tables)


def erase_user_data(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Erase users inactive for over two weeks from an event archive and both published tables.

    Returns each remaining session with its counts of archived events, segments and erased events.
    """
    warehouse = Warehouse.scratch(spark)
    archive = open_event_archive(warehouse)
    tables = PublishedTables(warehouse)
    events = _read_archived_events(spark, data_dir)
    run_concurrently(
        spark, lambda: archive.append(events), lambda: tables.rebuild(events, clock_ms)
    )
    erased_counts = erase_inactive_users(archive, tables, clock_ms)

    def count_by_session(table: Table, alias: str) -> DataFrame:
        return table.read().groupBy("session_id").agg(F.count("*").alias(alias))

    return (
        tables.sessions.read()
        .join(count_by_session(archive, "event_count"), "session_id", "full")
        .join(
            count_by_session(tables.segments.table, "segment_count"),
            "session_id",
            "full",
        )
        .join(erased_counts, "session_id", "left")
        .fillna({"erased_events": 0})
    )


def compact_event_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the events as hourly files, then compact each completed day into a few sorted files.

    Returns each event as read back, with its day and its file number within that partition.
    """
    archive = open_event_archive(Warehouse.scratch(spark))
    num_tasks = max(DAY_MS // HOUR_MS, get_parallel_task_count(spark))
    task_no = F.pmod(floor_div("received_ms", HOUR_MS), F.lit(num_tasks))
    archive.append(
        _read_archived_events(spark, data_dir), FileLayout(task_no, num_tasks, ["seq"])
    )
    compaction = ArchiveCompaction(archive)
    compaction.run()
    day_ms = floor_to("received_ms", DAY_MS).alias("day_ms")
    events = compaction.events_with_files()
    return events.select(*archive.columns, day_ms, "compacted", "file_no").drop("topic")


def _read_archived_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.events(spark, data_dir).withColumn(
        "topic", F.lit(None).cast("string")
    )


def _read_sessions_with_segment_totals(tables: PublishedTables) -> DataFrame:
    totals = (
        tables.segments.read()
        .groupBy("session_id")
        .agg(
            F.count("*").alias("segment_count"),
            F.min_by("activity_type", "segment_no").alias("first_activity"),
            F.max_by("activity_type", "segment_no").alias("last_activity"),
            F.sum(F.col("end_ms") - F.col("start_ms")).alias("segment_ms"),
        )
    )
    return tables.sessions.read().join(totals, "session_id", "full")


def snapshot_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Register the stored sessions and segments as tables, and print the first rows of each."""
    previews = []
    for source, schema, order_by in (
        ("sessions", SESSION, ["session_id"]),
        ("segments", SEGMENT, SEGMENT_KEY),
    ):
        name = unique_name(f"stored_{source}")
        register_external_table(
            spark, name, dataset.table_path(data_dir, f"stored_{source}"), schema
        )
        previews.append(
            preview_table(spark, name, order_by, rows).withColumn(
                "source", F.lit(source)
            )
        )
    sessions, segments = previews
    return sessions.unionByName(segments, allowMissingColumns=True).select(
        "source",
        "row_no",
        "session_id",
        "user_id",
        "segment_no",
        "activity_type",
        "start_ms",
        "end_ms",
        "status",
    )


def merge_sessions(
    spark: SparkSession, data_dir: str, clock_ms: int = EVENTS_CLOCK_MS
) -> DataFrame:
    """Upsert the archive's events into the stored sessions: insert, extend, reopen and expire.

    `origin` is 'new' (events only), 'stored' (stored table only) or 'both'.
    """
    existing = dataset.stored_sessions(spark, data_dir)
    sessions = SessionsTable(Warehouse.scratch(spark))
    sessions.replace_all(existing)
    events = dataset.events(spark, data_dir)
    sessions.absorb(
        sessions.changes(events, clock_ms, refresh_id=f"archive until {clock_ms}")
    )
    origin = (
        F.when(F.col("event_count") == 0, "stored")
        .when(F.col("was_stored"), "both")
        .otherwise("new")
    )
    return (
        sessions.read("event_count")
        .join(
            existing.select("session_id", F.lit(True).alias("was_stored")),
            "session_id",
            "left",
        )
        .select(*SESSION_COLUMNS, origin.alias("origin"))
    )


def merge_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the stored segments, whose events are no longer retained, with the archive's events."""
    segments = SegmentsTable(Warehouse.scratch(spark))
    segments.replace_all(dataset.stored_segments(spark, data_dir))
    segments.extend(dataset.events(spark, data_dir))
    return segments.read()


def late_event_repair(
    spark: SparkSession, data_dir: str, published_until_ms: int = _MID_ARCHIVE_MS
) -> DataFrame:
    """Publish segments from events received before the cutoff, then repair them with later events.

    `change_type` marks each row as 'added', 'changed' or 'same'.
    """
    events = dataset.events(spark, data_dir)
    is_before_cutoff = F.col("received_ms") < published_until_ms
    tables = PublishedTables(Warehouse.scratch(spark))
    tables.rebuild(
        events.where(is_before_cutoff), published_until_ms, sessions_first=True
    )
    changes = tables.sessions.changes(
        events.where(~is_before_cutoff), EVENTS_CLOCK_MS, "repair"
    )
    old_segments = tables.absorb(
        changes, lambda ranges: events.where(is_before_cutoff & ranges.hold("ts_ms"))
    )

    cut_points = changes.with_events("cut_ms")
    in_tail = F.expr("(end_ms >= cut_ms) IS TRUE")
    value_columns = ("user_id", "activity_type", "start_ms", "end_ms")
    old_values = [F.col(name).alias(f"old_{name}") for name in value_columns]
    old_segments = Lookup(old_segments.select(*SEGMENT_KEY, *old_values), *SEGMENT_KEY)
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> old_{name}" for name in value_columns)
    )
    change_type = (
        F.when(~in_tail | is_unchanged, "same")
        .when(F.col("old_end_ms").isNull(), "added")
        .otherwise("changed")
    )
    repaired = old_segments.attach_to_few(
        tables.segments.read(), "left", has_hot_keys=False
    )
    repaired = cut_points.attach_to_few(repaired, "left")
    return repaired.select(*SEGMENT_COLUMNS, change_type.alias("change_type"))


def session_change_log(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish each session's state after every refresh that affected it, as `session_history`."""
    versions = build_session_versions(dataset.events(spark, data_dir))
    history = (warehouse or Warehouse.scratch(spark)).table(
        "session_history",
        versions.schema.toNullable().toDDL(),
        key=["session_id", "refresh_ms"],
        time="refresh_ms",
    )
    history.replace_all(versions)
    return history.read()


def sessions_at_time(
    spark: SparkSession, data_dir: str, clock_ms: int = _MID_ARCHIVE_MS
) -> DataFrame:
    """Return the sessions table as of `clock_ms`, using only the events received by then."""
    return sessions_as_of(dataset.events(spark, data_dir), clock_ms)


def expire_and_archive_sessions(
    spark: SparkSession,
    data_dir: str,
    clock_ms: int = SNAPSHOT_CLOCK_MS + 30 * SECOND_MS,
) -> DataFrame:
    """Expire idle stored sessions and archive those idle for over a day, with their segments.

    Returns every session, live or archived, with its segment count in the same storage tier.
    """
    warehouse = Warehouse.scratch(spark)
    tables = PublishedTables(warehouse)
    run_concurrently(
        spark,
        lambda: tables.sessions.replace_all(dataset.stored_sessions(spark, data_dir)),
        lambda: tables.segments.replace_all(dataset.stored_segments(spark, data_dir)),
    )
    archive = SessionArchive(warehouse, tables)
    archive.expire_and_move(clock_ms)

    def union_with_archive(live: DataFrame, archived: DataFrame) -> DataFrame:
        return live.withColumn("archived", F.lit(False)).unionByName(
            archived.select(*live.columns, F.lit(True).alias("archived"))
        )

    segments = union_with_archive(
        tables.segments.read(), archive.archived_segments.read()
    )
    return (
        union_with_archive(tables.sessions.read(), archive.archived_sessions.read())
        .join(
            segments.groupBy("session_id", "archived").count(),
            ["session_id", "archived"],
            "left",
        )
        .select(
            *SESSION_COLUMNS,
            "archived",
            F.when(F.col("archived"), to_utc_date("end_ms")).alias("archive_day"),
            F.coalesce("count", F.lit(0)).alias("segment_count"),
        )
    )


def repair_stored_timelines(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    clock_ms: int = TIMELINES_CLOCK_MS,
) -> DataFrame:
    """Write the stored timelines with corrected bounds and statuses; report what was fixed."""
    folder = folder or scratch_folder(spark, "repaired_timelines")
    repaired = repair_timelines(dataset.stored_timelines(spark, data_dir), clock_ms)
    return write_and_read(repaired, folder).drop("segments")
