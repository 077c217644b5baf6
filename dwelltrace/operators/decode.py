"""Decoding of raw JSON messages into typed events, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions import plain_json
from dwelltrace.functions.barrier import with_column_barrier
from dwelltrace.functions.strict_json import with_json_object
from dwelltrace.rules import DEFAULT_RULES, SessionRules
from dwelltrace.sources.json_lines import EVENT_JSON

_FIELD_PATTERNS = {
    "session_id": plain_json.STRING,
    "user_id": plain_json.STRING_OR_NULL,
    "activity_type": plain_json.STRING,
    "ts_ms": plain_json.INTEGER,
}


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the four event fields and `reject_reason`, which is null for a valid message.

    A valid `msg_value` is exactly one JSON object with the strings `sessionId` and
    `activityType`, a 64-bit integer literal `timestamp`, and a `userId` that is a string, null or
    absent. Nothing is coerced or trimmed, and other keys are ignored. The reason names the first
    check that fails.

    Only messages that miss the plain-JSON fast path go through the expensive general parser.
    """
    fields = [
        F.try_variant_get("_payload", f"$.{key}", "variant").alias(column)
        for column, key in EVENT_JSON.keys.items()
    ]
    is_plain = F.col("_plain").isNotNull()
    df = _with_plain_event(messages).withColumn(
        "_text", F.when(~is_plain, F.col("msg_value"))
    )
    parsed = with_json_object(df, "_text", "_payload").select(
        *messages.columns,
        "_plain",
        F.col("_payload").isNull().alias("_broken"),
        *fields,
    )

    has_user = F.col("user_id").isNotNull() & ~F.is_variant_null("user_id")
    reason = (
        F.when(is_plain, None)
        .when(F.col("_broken"), "malformed")
        .when(~_has_type("session_id", "STRING"), "bad_session_id")
        .when(has_user & ~_has_type("user_id", "STRING"), "bad_user_id")
        .when(~_has_type("activity_type", "STRING"), "bad_activity_type")
        .when(~_has_type("ts_ms", "BIGINT"), "bad_timestamp")
    )
    return with_column_barrier(parsed, "reject_reason", reason).select(
        *messages.columns,
        _extract_field_if_valid("session_id", "string"),
        _extract_field_if_valid("user_id", "string"),
        _extract_field_if_valid("activity_type", "string"),
        _extract_field_if_valid("ts_ms", "long"),
        "reject_reason",
    )


def _with_plain_event(messages: DataFrame) -> DataFrame:
    """Add `_plain`: a struct of event fields for valid plain-JSON messages, otherwise null."""
    patterns = {
        EVENT_JSON.keys[column]: pattern for column, pattern in _FIELD_PATTERNS.items()
    }
    df = with_column_barrier(
        messages, "_plain", plain_json.extract_plain_fields("msg_value", patterns)
    )
    is_valid = plain_json.is_plain("_plain")
    values = []
    for index, (column, pattern) in enumerate(_FIELD_PATTERNS.items()):
        raw_field = F.get("_plain", index)
        values.append(plain_json.get_field_value(raw_field, pattern).alias(column))
        if pattern != plain_json.STRING_OR_NULL:
            is_valid &= raw_field != ""
    return with_column_barrier(df, "_plain", F.when(is_valid, F.struct(*values)))


def _has_type(field: str, sql_type: str) -> Column:
    return F.schema_of_variant(field).eqNullSafe(sql_type)


def _extract_field_if_valid(field: str, sql_type: str) -> Column:
    parsed = F.when(F.col("reject_reason").isNull(), F.col(field).try_cast(sql_type))
    return F.coalesce(F.col("_plain")[field], parsed).alias(field)


def select_valid_events(
    validated: DataFrame, rules: SessionRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid messages as `schemas.EVENT` rows, plus the message columns in `keep`."""
    return validated.where(F.col("reject_reason").isNull()).select(
        "seq",
        "session_id",
        "user_id",
        "activity_type",
        "ts_ms",
        "received_ms",
        rules.batch_id().alias("batch_id"),
        *keep,
    )


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages with their original columns and `reject_reason`."""
    return validated.where(F.col("reject_reason").isNotNull()).drop(*EVENT_JSON.columns)


def decode_messages(
    messages: DataFrame, rules: SessionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one event per valid message, dropping invalid messages without failing the job."""
    return select_valid_events(validate_messages(messages), rules)
