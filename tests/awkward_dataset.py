"""A small synthetic test dataset with a high density of edge cases.

The data is skewed: one session and one user each account for about a third of the events.
Timestamps include ties, out-of-order values, pre-1970 values and exact timeout boundaries.
Strings may be empty, differ only in case or contain delimiters.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dwelltrace.functions.epoch import DAY_MS, HOUR_MS, WEEK_MS
from dwelltrace.schemas import SEGMENT_COLUMNS, SESSION_COLUMNS
from dwelltrace.sources import dataset
from tests.support import Event, Message, arrow_fields, arrow_table, payload

_ACTIVITIES = ["view"] * 4 + ["add_to_cart", "checkout", "purchase", "end"] * 2
_ACTIVITIES += [
    "search",
    "play",
    "END",
    "",
    "view > end",
    "two\nlines",
    "ｅ",
    "\U0001f44d",
]
_ACTIVITIES += ["widget_1", "widget_2"]
_USERS = [
    None,
    None,
    "",
    "7",
    "07",
    "ｇuest",
    "\U0001f44d",
    *(f"u{n}" for n in range(60)),
]
_SESSIONS = ["", "a", "A", "a ", "null", *(f"s{n}" for n in range(220))]
_PAUSES_MS = [0, 0, 1, 500, 1_000, 4_999, 5_000, 15_000, 60_000, 60_001, 65_000]
_LONG_PAUSES_MS = [1_800_000, 1_800_001, HOUR_MS, DAY_MS, WEEK_MS]
_DELAYS_MS = [0] * 12 + [5_000, 55_000, 60_000, 60_001, -5_000, HOUR_MS, 3 * DAY_MS]
_INVALID_TIMESTAMPS_MS = [0, -1, -HOUR_MS, 1_743_000_000, 2_058_000_000_000]
# Each function deliberately corrupts a JSON payload to produce a synthetic malformed message.
_CORRUPTIONS = [
    lambda text: None,
    lambda text: text[:-3],
    lambda text: f"[{text}]",
    lambda text: f"{text} x",
    lambda text: text.replace('"sessionId"', '"sessionid"'),
    lambda text: text[:-1] + ', "userId": 7}',
    lambda text: text[:-1] + ', "activityType": ["view"]}',
    lambda text: text[:-1] + ".0}",
    lambda text: '{"timestamp": true, "extra": {"a": 1, "a": 2}, ' + text[1:],
]


def write_edge_case_dataset(output_dir: Path, seed: int) -> None:
    """Write all input tables for the queries as Parquet files."""
    rng = random.Random(seed)
    events = _generate_events(rng, dataset.EVENTS_CLOCK_MS, days_back=(0, 1, 7, 8, 15))
    sessions, segments = _generate_snapshot(rng, dataset.SNAPSHOT_CLOCK_MS)
    labelled_ids = _SESSIONS[::2] + ["no events"]
    tables = {
        "activity_events": arrow_table(rng.sample(events, len(events)), Event._fields),
        "office_events": arrow_table(events, Event._fields),
        "activity_messages": arrow_table(_generate_messages(rng), Message._fields),
        "stored_sessions": arrow_table(sessions, SESSION_COLUMNS),
        "stored_segments": arrow_table(segments, SEGMENT_COLUMNS),
        "stored_timelines": _generate_timelines(rng),
        "session_labels": pa.table(
            {
                "session_id": labelled_ids,
                "is_bot": [rng.random() < 0.3 for _ in labelled_ids],
            }
        ),
        "events": _generate_external_events(rng, events),
    }
    for name, table in tables.items():
        pq.write_table(table, dataset.table_path(str(output_dir), name))


def _generate_events(
    rng: random.Random, clock_ms: int, days_back: tuple[int, ...]
) -> list[Event]:
    bursts = [("hot", 70)] * 10 + [
        (session, rng.randint(1, 12)) for session in _SESSIONS
    ]
    arrivals = []
    for session_id, size in bursts:
        user_id = "12" if rng.random() < 0.35 else rng.choice(_USERS)
        received_ms = (
            clock_ms
            - rng.choice(days_back) * DAY_MS
            - rng.choice([1, 5_000, 1_800_000])
        )
        pauses = (
            _PAUSES_MS * 3 + _LONG_PAUSES_MS
            if size < 70
            else _PAUSES_MS[:7] * 9 + _PAUSES_MS
        )
        activity = rng.choice(_ACTIVITIES)
        for _ in range(size):
            activity = activity if rng.random() < 0.3 else rng.choice(_ACTIVITIES)
            user_id = user_id if rng.random() < 0.96 else rng.choice(_USERS)
            ts_ms = received_ms - rng.choice(_DELAYS_MS)
            ts_ms = ts_ms if rng.random() < 0.99 else rng.choice(_INVALID_TIMESTAMPS_MS)
            arrivals.append((received_ms, session_id, user_id, activity, ts_ms))
            if rng.random() < 0.05:
                resent_ms = min(received_ms + rng.choice([0, DAY_MS]), clock_ms - 1)
                arrivals.append((resent_ms, *arrivals[-1][1:]))
            received_ms -= rng.choice(pauses)
    arrivals.sort(key=lambda arrival: arrival[0])
    return [
        Event(3 * index, *fields, received_ms, received_ms // 5_000)
        for index, (received_ms, *fields) in enumerate(arrivals)
    ]


def _generate_messages(rng: random.Random) -> list[Message]:
    messages, offsets = [], {}
    for event in _generate_events(rng, dataset.MESSAGES_CLOCK_MS, days_back=(0, 1))[
        ::2
    ]:
        shard = (rng.choice(["web", "web", "app", "staging"]), rng.randrange(2))
        offsets[shard] = offsets.get(shard, 0) + rng.choice([1] * 30 + [2, 70_000])
        text = (
            payload(event)
            if rng.random() < 0.9
            else rng.choice(_CORRUPTIONS)(payload(event))
        )
        messages.append(
            Message(event.seq, *shard, offsets[shard], event.received_ms, None, text)
        )
    return messages + rng.sample(messages, 50)


def _generate_snapshot(
    rng: random.Random, clock_ms: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate sessions and segments with data quality issues an upstream job could leave."""
    sessions, segments = [], []
    for session_id in ["hot", "only stored", "also only stored", *_SESSIONS[:60]]:
        idle_ms = rng.choice(
            [0, 30_000, 30_001, DAY_MS - 30_000, 2 * DAY_MS, -5 * WEEK_MS]
        )
        times = [clock_ms - idle_ms]
        for _ in range(150 if session_id == "hot" else rng.randint(1, 5)):
            times.insert(0, times[0] - rng.choice(_PAUSES_MS))
        bounds = (times[0], times[-1]) if rng.random() < 0.9 else (times[-1], times[0])
        if rng.random() < 0.9:
            user_id = rng.choice(_USERS)
            status = rng.choice(["active", "end"])
            sessions.append((session_id, user_id, *bounds, status))
        for segment_no, (start_ms, end_ms) in enumerate(zip(times, times[1:]), start=1):
            if rng.random() < 0.9:
                end_ms += rng.choice([0] * 15 + [-1, 70_000])
                user_and_activity = (rng.choice(_USERS), rng.choice(_ACTIVITIES))
                segments.append(
                    (session_id, segment_no, *user_and_activity, start_ms, end_ms)
                )
    return sessions, segments


def _generate_timelines(rng: random.Random) -> pa.Table:
    sessions, segments = _generate_snapshot(rng, dataset.TIMELINES_CLOCK_MS)
    timelines = []
    for session_id, *_ in sessions:
        structs = [
            dict(zip(SEGMENT_COLUMNS, row)) for row in segments if row[0] == session_id
        ]
        timelines.append(
            rng.choice(
                [structs] * 5
                + [None, [], [None, *structs], [*structs, {"segment_no": 9}]]
            )
        )
    fields = (
        "session_id",
        "user_id",
        "segment_no",
        "activity_type",
        "start_ms",
        "end_ms",
    )
    segments_column = pa.array(timelines, pa.list_(pa.struct(arrow_fields(fields))))
    return arrow_table(sessions, SESSION_COLUMNS).append_column(
        "segments", segments_column
    )


def _generate_external_events(rng: random.Random, events: list[Event]) -> pa.Table:
    def inject_nulls(values):
        return [value if rng.random() < 0.95 else None for value in values]

    micros = inject_nulls(
        event.ts_ms * 1_000 + rng.choice([0, 999]) for event in events
    )
    table = pa.table(
        {
            "event_id": [event.seq // 12 for event in events],
            "ts": pa.array(micros, pa.timestamp("us")),
            "user_id": inject_nulls(rng.choice([-1, 2, 2, 2, 30]) for _ in events),
            "event_type": inject_nulls(event.activity_type for event in events),
        }
    )
    return pa.concat_tables([table, table.slice(0, 100)])
