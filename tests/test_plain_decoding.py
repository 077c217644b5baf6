"""Test that plain messages take a fast path around the general JSON parser with identical results."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dwelltrace.operators import decode
from dwelltrace.streaming.queries import stream_session_tracker
from tests.support import Message, arrow_table, create_message_df, rows_of

# Synthetic keys and values for fuzzing, many of them deliberately malformed.
_KEYS = [
    "sessionId",
    "userId",
    "activityType",
    "timestamp",
    "x",
    "",
    "userIds",
    r"userId",
]
_VALUES = r"""
    "" "a" "null" "$1" "é😀" "a\"b" "\/" "é" "\ud800" "\x" "\u12" "a"null null" nul null true
    0 -0 -7 01 - 1. 1.50 1e3 999999999999999999 9223372036854775807 9223372036854775808
    [] [1,"]"] [1,] [,] [[1]] [1} {} {"userId":"v"} {"a":1,} {"a"} {"a":{"timestamp":2}}
""".split() + ['"two\nlines"', '"\x7f "', "\x0b1", "1 2", ""]
_EVENT_FIELDS = [
    ("sessionId", '"s"'),
    ("userId", '"u"'),
    ("activityType", '"view"'),
    ("timestamp", "5"),
]


def _build_messages(payloads) -> list[Message]:
    return [
        Message(seq, "web", 0, seq, 12_000, None, payload)
        for seq, payload in enumerate(payloads)
    ]


def test_tracker_falls_back_to_general_parser_only_for_non_plain_messages(
    spark, tmp_path, monkeypatch
):
    original_parse = decode.with_json_object
    parse_count = spark.sparkContext.accumulator(0)

    @F.udf("string", useArrow=False)
    def count_non_null(payload):
        parse_count.add(int(payload is not None))
        return payload

    def parse_spy(df, input_col, output_col):
        return original_parse(
            df.withColumn(input_col, F.explode(F.array(count_non_null(input_col)))),
            input_col,
            output_col,
        )

    monkeypatch.setattr(decode, "with_json_object", parse_spy)
    # Synthetic message payloads for this test.
    payloads = [
        '{"userId" : "7","sessionId" : "s","activityType" : "view", "timestamp" : 1}',
        '{"timestamp":2,"userId":null,"activityType":"","sessionId":"s","tags":["a\\/b",1.5]}',
        '{"sessionId":"s","activityType":"end","timestamp":3,"device":{"userId":7}}',
        '{"sessionId":"s","activityType":"a\\/b","timestamp":4}',
    ]
    table = arrow_table(_build_messages(payloads), Message._fields)
    pq.write_table(table, tmp_path / "activity_messages.parquet")
    segments_df = stream_session_tracker(spark, str(tmp_path))
    assert rows_of(segments_df, "start_ms", "user_id", "activity_type") == [
        (1, "7", "view"),
        (2, None, ""),
        (3, None, "end"),
        (4, None, "a/b"),
    ]
    assert parse_count.value == 1


def test_fast_path_matches_general_parser_events_and_rejection_reasons(
    spark, monkeypatch
):
    rng = random.Random(4)
    payloads = [None, "", "\n", "\n\n\n\n", '"s\n"u\n"view\n5\n']
    for _ in range(10_000):
        fields = rng.sample(_EVENT_FIELDS, rng.choice([3, 4, 4, 4]))
        fields += [
            (rng.choice(_KEYS), rng.choice(_VALUES)) for _ in range(rng.randrange(3))
        ]
        rng.shuffle(fields)
        padding, suffix = rng.choice(["", "", " ", "\r\n\t"]), rng.choice(
            [*"}" * 20, "", ",}", "}}"]
        )
        body = ",".join(
            f'{padding}"{key}"{padding}:{padding}{value}{padding}'
            for key, value in fields
        )
        payloads.append(f"{padding}{{{body}{suffix}{padding}")
    messages_df = create_message_df(spark, _build_messages(payloads))
    assert decode._with_plain_event(messages_df).dropna(subset="_plain").count() > 3_000

    fast_path_rows = rows_of(decode.validate_messages(messages_df))
    monkeypatch.setattr(decode.plain_json, "is_plain", lambda _: F.lit(False))
    assert fast_path_rows == rows_of(decode.validate_messages(messages_df))
