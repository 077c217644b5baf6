"""Tests that decoding accepts exactly the payloads that are strict JSON and match the event schema."""

from __future__ import annotations

import json
import random

import pytest

from dwelltrace.operators.decode import (
    decode_messages,
    select_rejected_messages,
    validate_messages,
)
from dwelltrace.operators.salvage import salvage_events
from dwelltrace.quality.messages import profile_payload_fields
from tests.support import Message, create_message_df, rows_of

_OTHER_FIELDS_JSON = '"activityType":"view","timestamp":1000'
_VALID_PAYLOAD = '{"sessionId":"s",' + _OTHER_FIELDS_JSON + "}"


def _payload_with_timestamp(literal: str) -> str:
    return '{"sessionId":"s","activityType":"view","timestamp":' + literal + "}"


# Synthetic payloads, many deliberately corrupted, mapped to their reject reason (None if valid).
_EXPECTED_REJECT_REASONS = {
    '{"userId":"u","sessionId":"s",' + _OTHER_FIELDS_JSON + "}": None,
    '{"userId":null,"sessionId":"s",' + _OTHER_FIELDS_JSON + "}": None,
    '{"sessionId":"",' + _OTHER_FIELDS_JSON + ',"x":{"a":1,"a":2}}': None,
    '{"session\\u0049d":"s",' + _OTHER_FIELDS_JSON + "}": None,
    f" \t{_VALID_PAYLOAD}\r\n": None,
    _payload_with_timestamp('"x","timestamp":2'): None,
    _payload_with_timestamp(str(2**63 - 1)): None,
    _payload_with_timestamp(str(-(2**63))): None,
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "17": "malformed",
    "not json": "malformed",
    f"[{_VALID_PAYLOAD}]": "malformed",
    f"{_VALID_PAYLOAD} junk": "malformed",
    f"{_VALID_PAYLOAD}]": "malformed",
    f"{_VALID_PAYLOAD},1]": "malformed",
    f"{_VALID_PAYLOAD},{_VALID_PAYLOAD}": "malformed",
    _VALID_PAYLOAD * 2: "malformed",
    _VALID_PAYLOAD[:-1]: "malformed",
    _VALID_PAYLOAD[:-1] + ",}": "malformed",
    _VALID_PAYLOAD.replace('"', "'"): "malformed",
    _VALID_PAYLOAD.replace("view", "two\nlines"): "malformed",
    _payload_with_timestamp("NaN"): "malformed",
    _payload_with_timestamp("01"): "malformed",
    "{}": "bad_session_id",
    '{"sessionid":"s",' + _OTHER_FIELDS_JSON + "}": "bad_session_id",
    '{"sessionId":10,"userId":10,' + _OTHER_FIELDS_JSON + "}": "bad_session_id",
    '{"inner":' + _VALID_PAYLOAD + "}": "bad_session_id",
    '{"userId":7,"sessionId":"s"}': "bad_user_id",
    '{"sessionId":"s","activityType":null}': "bad_activity_type",
    '{"sessionId":"s","activityType":"view"}': "bad_timestamp",
    _payload_with_timestamp('"1000"'): "bad_timestamp",
    _payload_with_timestamp("1000.0"): "bad_timestamp",
    _payload_with_timestamp("1e3"): "bad_timestamp",
    _payload_with_timestamp(str(2**63)): "bad_timestamp",
    _payload_with_timestamp('1,"timestamp":null'): "bad_timestamp",
}


def _messages_from_payloads(spark, payloads):
    rows = [
        Message(seq, "web", 0, seq, 12_000, None, text)
        for seq, text in enumerate(payloads)
    ]
    return create_message_df(spark, rows)


@pytest.fixture(scope="module")
def reasons(spark) -> dict:
    validated = validate_messages(
        _messages_from_payloads(spark, _EXPECTED_REJECT_REASONS)
    )
    return dict(rows_of(validated, "msg_value", "reject_reason"))


@pytest.mark.parametrize("text", _EXPECTED_REJECT_REASONS)
def test_reject_reason_is_first_failing_check(reasons, text):
    assert reasons[text] == _EXPECTED_REJECT_REASONS[text]


def test_values_are_unescaped_but_not_otherwise_changed(spark):
    text = (
        r'{"userId":"007","sessionId":" Sé ","activityType":"a\/\"b\"","timestamp":-1}'
    )
    decoded = rows_of(decode_messages(_messages_from_payloads(spark, [text])))
    assert decoded == [(0, " Sé ", "007", 'a/"b"', -1, 12_000, 2)]


def test_every_message_is_either_decoded_or_rejected(spark):
    messages = _messages_from_payloads(spark, _EXPECTED_REJECT_REASONS)
    decoded = rows_of(decode_messages(messages), "seq")
    rejected = rows_of(select_rejected_messages(validate_messages(messages)), "seq")
    assert sorted(decoded + rejected) == rows_of(messages, "seq")


def _reference_decode(text: str) -> tuple | None:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    fields = tuple(
        map(parsed.get, ("sessionId", "userId", "activityType", "timestamp"))
    )
    if tuple(map(type, fields)) not in (
        (str, str, str, int),
        (str, type(None), str, int),
    ):
        return None
    return fields if -(2**63) <= fields[3] < 2**63 else None


def test_decoding_fuzzed_payloads_matches_python_json_parser(spark):
    # Fuzz a synthetic payload with random character edits.
    original = (
        '{"userId": "u\\n", "x": [1.5, {"y": null}], "sessionId": "s", '
        + _OTHER_FIELDS_JSON
        + "}"
    )
    rng = random.Random(1)
    payloads = []
    for _ in range(5_000):
        chars = list(original)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randint(0, 1)] = rng.choice(
                [*"{}[]\",:\\ \n0-.e/'", ""]
            )
        payloads.append("".join(chars))

    decoded = decode_messages(_messages_from_payloads(spark, payloads))
    events = enumerate(map(_reference_decode, payloads))
    expected = [(seq, *event) for seq, event in events if event]
    assert len(expected) > 200
    assert (
        rows_of(decoded, "seq", "session_id", "user_id", "activity_type", "ts_ms")
        == expected
    )


def test_salvage_recovers_only_unambiguous_payloads(spark):
    # Synthetic payloads that are deliberately nonconforming or corrupted.
    base_event = ("s", None, "view", 1000)
    expected = {
        _VALID_PAYLOAD.replace('"', "'"): base_event,
        f"{_VALID_PAYLOAD} retry=2": base_event,
        f"[{_VALID_PAYLOAD}]": base_event,
        _payload_with_timestamp('"1000"'): base_event,
        _payload_with_timestamp("1000.9"): base_event,
        _payload_with_timestamp("-0.5"): ("s", None, "view", -1),
        _payload_with_timestamp("1743379344721.5"): (
            "s",
            None,
            "view",
            1_743_379_344_721,
        ),
        '{"sessionId":10,"userId":7,'
        + _OTHER_FIELDS_JSON
        + "}": ("10", "7", "view", 1000),
        _payload_with_timestamp('"1000","items":[{"a":1},{"a":2}]'): base_event,
        _payload_with_timestamp('"1000","note":"} {",' + "'other':'}{'"): base_event,
    }
    unrecoverable = [
        None,
        "",
        "null",
        "17",
        "{}",
        "[]",
        _VALID_PAYLOAD[:-1],
        _VALID_PAYLOAD[:-2],
        _VALID_PAYLOAD * 2,
    ]
    unrecoverable += [
        f"[{_VALID_PAYLOAD},{_VALID_PAYLOAD}]",
        f"{_VALID_PAYLOAD} or {_VALID_PAYLOAD}",
    ]
    unrecoverable += ['{"userId":{"id":7},' + _VALID_PAYLOAD[1:]]
    unrecoverable += [
        _VALID_PAYLOAD.replace('"view"', "true"),
        _VALID_PAYLOAD.replace('"s"', "1.5"),
    ]
    unrecoverable += map(
        _payload_with_timestamp,
        ["true", '"soon"', '""', "NaN", "1e3", "1.7434e12", str(2**63)],
    )

    payloads = [*expected, *unrecoverable]
    salvaged = salvage_events(
        select_rejected_messages(
            validate_messages(_messages_from_payloads(spark, payloads))
        )
    )
    actual = rows_of(salvaged, "seq", "session_id", "user_id", "activity_type", "ts_ms")
    assert {payloads[seq]: tuple(event) for seq, *event in actual} == expected


def test_field_profile_distinguishes_all_json_types(spark):
    text = '{"a":"1","b":1,"c":1.0,"d":1e2,"e":9223372036854775808,"f":true,"g":null,"":[],"A":{}}'
    profile = profile_payload_fields(
        _messages_from_payloads(spark, [text, text + "x", "{}"])
    )
    assert dict(rows_of(profile, "field_name", "json_type")) == {
        "a": "string",
        "b": "integer",
        "c": "number",
        "d": "number",
        "e": "number",
        "f": "boolean",
        "g": "null",
        "": "array",
        "A": "object",
    }
    assert set(rows_of(profile, "message_count")) == {(1,)}


def test_decodes_event_when_unknown_field_exceeds_parser_limits(spark):
    # Synthetic payloads with extreme nesting, number or key lengths, some deliberately corrupted.
    nested = '[{"]":' * 5_000 + "0" + "}]" * 5_000
    long_key = "\\u006b" + "k" * 60_000
    valid = [
        f'"x":{nested}',
        f'"x":{"9" * 1_100}',
        f'"x":[0.{"1" * 1_100}]',
        f'"{long_key}":true',
    ]
    invalid = [
        f'"x":{nested[:-1]}',
        f'"x":{nested}]',
        f'"x":{nested.replace("0", "0 0")}',
    ]
    invalid += [f'"x":{nested[:-2]}]}}', f'"x":0{"9" * 1_100}', f'"{long_key}\\q":1']
    invalid += [f'"x":{nested}}}{{"y":1']
    messages = _messages_from_payloads(
        spark, [_payload_with_timestamp(f"1000,{field}") for field in valid + invalid]
    )
    decoded = rows_of(decode_messages(messages), "seq", "session_id", "ts_ms")
    assert decoded == [(seq, "s", 1000) for seq in range(4)]
    profile = rows_of(
        profile_payload_fields(messages).where("NOT is_known"),
        "field_name",
        "json_type",
    )
    assert profile == [("k" * 60_001, "boolean"), ("x", "array"), ("x", "number")]


def test_fallback_parse_is_as_strict_as_python_json_parser(spark):
    # Fuzz a synthetic payload containing a number that exceeds the parser's length limit.
    rng, payloads = random.Random(2), []
    for _ in range(1_500):
        chars = list(
            '"x": [1.5, {"y": ["a]", null], "z": {}}], "sessionId": "s", '
            + _OTHER_FIELDS_JSON
            + "}"
        )
        pos = rng.randrange(len(chars) + 1)
        chars[pos : pos + rng.randint(0, 2)] = rng.choice([*'{}[]",:\\ 0', ""])
        payloads.append(f'{{"big": {"7" * 1_050}, {"".join(chars)}')
    expected = [(seq,) for seq, text in enumerate(payloads) if _reference_decode(text)]
    assert len(expected) > 100
    assert (
        rows_of(decode_messages(_messages_from_payloads(spark, payloads)), "seq")
        == expected
    )
