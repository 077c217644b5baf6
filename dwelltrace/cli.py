"""Command-line interface. See `python -m dwelltrace --help` for usage."""

from __future__ import annotations

import argparse
import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dwelltrace import catalog, schemas
from dwelltrace.functions.epoch import DAY_MS
from dwelltrace.maintenance.archive import SessionArchive
from dwelltrace.maintenance.compaction import ArchiveCompaction
from dwelltrace.maintenance.erasure import RETENTION_MS, erase_inactive_users
from dwelltrace.maintenance.migration import reconstruct_events
from dwelltrace.operators.decode import decode_messages
from dwelltrace.plans.scratch import stored
from dwelltrace.quality.audit import audit_tables
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.session import build_session
from dwelltrace.sources import broker
from dwelltrace.streaming.checkouts import CheckoutOutcomes
from dwelltrace.streaming.clock import now_ms
from dwelltrace.streaming.current_activity import CurrentActivity
from dwelltrace.streaming.deduplication import Deduplication
from dwelltrace.streaming.episodes import FloodAlerts, UserVisits
from dwelltrace.streaming.expiry import IdleExpiry
from dwelltrace.streaming.feed import SessionFeed
from dwelltrace.streaming.ingest import MessageIngest, open_event_archive
from dwelltrace.streaming.retirement import SessionRetirement
from dwelltrace.streaming.schedule import Schedule
from dwelltrace.streaming.tracker import SessionTracker
from dwelltrace.streaming.windows import ActivityWindows
from dwelltrace.tables.published import DEFAULT_TABLES, TABLES
from dwelltrace.tables.warehouse import Warehouse

_EVENT_JOBS = {
    "feed": lambda warehouse, args: SessionFeed(warehouse, _build_session_rules(args)),
    "expiry": lambda warehouse, args: IdleExpiry(
        warehouse, *_get_arrival_clock_args(args)
    ),
    "retirement": lambda warehouse, args: SessionRetirement(
        warehouse, *_get_arrival_clock_args(args)
    ),
    "current": lambda warehouse, args: CurrentActivity(
        warehouse, *_get_arrival_clock_args(args)
    ),
    "deduplication": lambda warehouse, _: Deduplication(warehouse),
    "windows": lambda warehouse, _: ActivityWindows(warehouse),
    "visits": lambda warehouse, _: UserVisits(warehouse),
    "floods": lambda warehouse, _: FloodAlerts(warehouse),
    "checkouts": lambda warehouse, args: CheckoutOutcomes(
        warehouse, clock_ms=args.clock_ms
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.run(args) or 0


def _track(args: Namespace) -> None:
    """Incrementally update the sessions and segments tables from a message stream."""
    warehouse = _build_warehouse(args)
    tracker = SessionTracker(
        warehouse,
        args.tables,
        _build_session_rules(args),
        args.clock_ms,
        args.preview_rows,
        args.drop_redeliveries,
    )
    if args.views:
        tracker.create_views(*args.views)
    schedule = _schedule(args, warehouse, "track")
    tracker.start_on_messages(
        _read_message_stream(args), schedule, args.topics
    ).awaitTermination()


def _ingest(args: Namespace) -> None:
    """Ingest a message stream into the event archive, quarantining invalid messages."""
    warehouse = _build_warehouse(args)
    job = MessageIngest(warehouse, args.topics, _build_session_rules(args))
    job.start(
        _read_message_stream(args), _schedule(args, warehouse, "ingest")
    ).awaitTermination()


def _watch(args: Namespace) -> None:
    """Run one of the auxiliary streaming jobs on events decoded from a message stream."""
    warehouse = _build_warehouse(args)
    events = decode_messages(
        broker.subscribe(_read_message_stream(args), args.topics),
        _build_session_rules(args),
    )
    job = _EVENT_JOBS[args.job](warehouse, args)
    job.start(events, _schedule(args, warehouse, args.job)).awaitTermination()


def _backfill(args: Namespace) -> None:
    """Rebuild the sessions and segments tables from archived events."""
    _build_tracker(args).seed(_read_parquet(args, args.events, schemas.EVENT))


def _migrate(args: Namespace) -> None:
    """Seed the tables from a legacy job's sessions and segments, repairing inconsistencies."""
    sessions = _read_parquet(args, args.sessions, schemas.SESSION)
    segments = _read_parquet(args, args.segments, schemas.SEGMENT)
    with stored(reconstruct_events(sessions, segments)) as events:
        _build_tracker(args).seed(events, sessions)


def _erase(args: Namespace) -> None:
    """Erase inactive users from the event archive, the live tables and the journal."""
    archive = open_event_archive(_build_warehouse(args))
    tracker = _build_tracker(args)
    clock_ms = now_ms(args.clock_ms)
    affected_sessions = erase_inactive_users(
        archive, tracker, clock_ms, args.retention_ms, [tracker.journal]
    )
    print(f"sessions that lost events: {affected_sessions.count()}")


def _compact(args: Namespace) -> None:
    """Compact each completed day of the event archive into fewer files, sorted by session."""
    for day in ArchiveCompaction(
        open_event_archive(_build_warehouse(args)), args.rows_per_file
    ).run():
        print(f"compacted {day}")


def _archive(args: Namespace) -> None:
    """Expire idle sessions and move those past the retention period out of the live tables."""
    warehouse = _build_warehouse(args)
    archive = SessionArchive(
        warehouse, SessionTracker(warehouse, args.tables, _build_session_rules(args))
    )
    archive.expire_and_move(now_ms(args.clock_ms), args.retention_ms)


def _purge(args: Namespace) -> None:
    """Delete the listed sessions from the live tables and the journal."""
    sessions = _read_parquet(args, args.sessions, "session_id STRING")
    SessionTracker(_build_warehouse(args), args.tables).forget(sessions)


def _audit(args: Namespace) -> int:
    """Count data quality issues in the published tables; exit with status 1 if there are any."""
    warehouse = _build_warehouse(args)
    if not warehouse.holds("sessions") and not warehouse.holds("segments"):
        raise SystemExit(f"no published tables under {args.root}")
    sessions = warehouse.look_into("sessions", schemas.SESSION)
    issues = audit_tables(sessions, warehouse.look_into("segments", schemas.SEGMENT))
    issue_counts = sorted(issues.groupBy("issue").count().collect())
    for issue, session_count in issue_counts:
        print(f"{issue}: {session_count}")
    return 1 if issue_counts else 0


def _query(args: Namespace) -> None:
    """Run a named query against a dataset directory."""
    result = catalog.get_all_queries()[args.name](_spark(args), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list(_: Namespace) -> None:
    """List the named queries."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        args.local_cores, dict(args.conf or ())
    )


def _build_session_rules(args: Namespace) -> SessionRules:
    return SessionRules(args.timeout_ms, args.end_activity, args.batch_ms)


def _get_arrival_clock_args(args: Namespace) -> tuple[SessionRules, int, bool]:
    return _build_session_rules(args), args.disorder_ms, args.clock_ms is None


def _build_tracker(args: Namespace) -> SessionTracker:
    return SessionTracker(
        _build_warehouse(args), args.tables, _build_session_rules(args), args.clock_ms
    )


def _build_warehouse(args: Namespace) -> Warehouse:
    locations = dict(args.location or ())
    return Warehouse(_spark(args), args.root, args.prefix, locations, args.period_ms)


def _read_parquet(args: Namespace, path: str, schema: str) -> DataFrame:
    return _spark(args).read.schema(schema).parquet(path)


def _read_message_stream(args: Namespace) -> DataFrame:
    options = dict(args.source_option or ())
    if args.kafka:
        return broker.kafka_messages(
            _spark(args), args.kafka, args.topics or (), **options
        )
    return broker.folder_messages(_spark(args), args.inbox, **options)


def _schedule(args: Namespace, warehouse: Warehouse, job_name: str) -> Schedule:
    checkpoint = args.checkpoint or warehouse.path(f"checkpoints/{job_name}")
    return Schedule(checkpoint, None if args.until_caught_up else args.interval_ms)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="dwelltrace", description="Session analytics on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, on so many cores"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    streaming_options = (_add_stream_options, _add_table_options, _add_rule_options)
    track = add_command("track", _track, *streaming_options, _add_tracked_tables_option)
    track.add_argument(
        "--preview-rows", type=int, default=20, help="rows to print per refresh"
    )
    track.add_argument(
        "--drop-redeliveries",
        action="store_true",
        help="count a repeated message only once",
    )
    track.add_argument(
        "--views",
        nargs=2,
        metavar=("SESSIONS", "SEGMENTS"),
        help="views with camelCase columns",
    )

    add_command("ingest", _ingest, *streaming_options)

    watch = add_command("watch", _watch, *streaming_options)
    watch.add_argument("job", choices=_EVENT_JOBS)
    watch.add_argument(
        "--disorder-ms",
        type=int,
        default=60_000,
        help="how far arrival times may run backwards",
    )

    maintenance_options = (
        _add_table_options,
        _add_rule_options,
        _add_tracked_tables_option,
    )
    backfill = add_command("backfill", _backfill, *maintenance_options)
    backfill.add_argument(
        "--events", required=True, help="Parquet file or folder of events"
    )

    migrate = add_command("migrate", _migrate, *maintenance_options)
    migrate.add_argument(
        "--sessions", required=True, help="Parquet file or folder of sessions"
    )
    migrate.add_argument(
        "--segments", required=True, help="Parquet file or folder of segments"
    )

    archive = add_command("archive", _archive, *maintenance_options)
    archive.add_argument(
        "--retention-ms",
        type=int,
        default=DAY_MS,
        help="idle time after which a session moves",
    )

    erase = add_command("erase", _erase, *maintenance_options)
    erase.add_argument(
        "--retention-ms",
        type=int,
        default=RETENTION_MS,
        help="absence after which a user goes",
    )

    compact = add_command("compact", _compact, _add_table_options)
    compact.add_argument(
        "--rows-per-file", type=int, default=1_000_000, help="events in a file"
    )

    purge = add_command("purge", _purge, _add_table_options, _add_tracked_tables_option)
    purge.add_argument(
        "--sessions", required=True, help="Parquet data with a session_id column"
    )

    add_command("audit", _audit, _add_table_options)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=catalog.get_all_queries(), metavar="name", help="see `list`"
    )
    query.add_argument("data_dir", help="the dataset folder")
    query.add_argument(
        "--output", help="a new Parquet folder for the result, instead of printing"
    )

    add_command("list", _list)
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka", metavar="SERVERS", help="read from these Kafka brokers"
    )
    source.add_argument(
        "--inbox", metavar="FOLDER", help="read Parquet files of messages"
    )
    add = parser.add_argument
    add("--topics", nargs="+", help="the topics to follow; required for Kafka")
    add(
        "--source-option",
        nargs=2,
        action="append",
        metavar=("KEY", "VALUE"),
        help="repeatable",
    )
    add("--checkpoint", help="the job's checkpoint folder, if not under the root")
    add(
        "--interval-ms",
        type=int,
        default=Schedule.interval_ms,
        help="time between refreshes",
    )
    add(
        "--until-caught-up",
        action="store_true",
        help="end once the present input is handled",
    )


def _add_table_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--root", required=True, help="the folder under which the tables lie")
    add(
        "--location",
        nargs=2,
        action="append",
        metavar=("TABLE", "FOLDER"),
        help="repeatable",
    )
    add("--prefix", default="", help="put before each table's name in the catalog")
    add(
        "--period-ms",
        type=int,
        default=DAY_MS,
        help="the time that one partition covers",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--timeout-ms",
        type=int,
        default=DEFAULT_RULES.timeout_ms,
        help="inactivity timeout",
    )
    add("--end-activity", default=DEFAULT_RULES.end_activity, help="the end marker")
    add(
        "--batch-ms",
        type=int,
        default=DEFAULT_RULES.batch_ms,
        help="length of an arrival batch",
    )
    add("--clock-ms", type=int, help="a fixed time to use instead of the wall clock")


def _add_tracked_tables_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables",
        nargs="+",
        choices=TABLES,
        default=DEFAULT_TABLES,
        help="the tracked tables",
    )
