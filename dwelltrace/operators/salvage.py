"""Lenient reparsing of quarantined messages from producers with minor format violations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.strict_json import with_nesting_depths
from dwelltrace.sources.json_lines import EVENT_JSON

_RECORDS_SCHEMA = (
    f"ARRAY<STRUCT<{', '.join(f'{key}: VARIANT' for key in EVENT_JSON.keys.values())}>>"
)
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"


def salvage_events(rejected: DataFrame) -> DataFrame:
    """Recover unambiguous events from rejected messages, keeping the original `reject_reason`.

    Accepts single quotes, trailing text after the JSON value, an array wrapping the object,
    integer ids, and quoted or fractional timestamps (the fraction is dropped). No values are
    inferred: a message stays rejected if it is truncated, lacks a required field, may contain
    multiple events, or has a timestamp in scientific notation, which can hide precision loss.
    """
    is_single_object = ~with_nesting_depths(
        F.col("msg_value"), _has_second_object, quotes="\"'"
    )
    records = rejected.where(is_single_object).select(
        "seq",
        "received_ms",
        "reject_reason",
        F.from_json("msg_value", _RECORDS_SCHEMA).alias("records"),
    )
    record = F.when(F.size("records") == 1, F.get("records", 0))
    user, session, activity, timestamp = (
        record[key] for key in EVENT_JSON.keys.values()
    )

    timestamp_text = timestamp.try_cast("string")
    is_decimal = timestamp_text.rlike(_DECIMAL_PATTERN) & (
        F.schema_of_variant(timestamp) != "DOUBLE"
    )
    timestamp_decimal = F.when(is_decimal, timestamp_text).try_cast("decimal(38, 18)")
    is_anonymous = user.isNull() | F.is_variant_null(user)
    event = F.struct(
        _text(session, "STRING", "BIGINT").alias("session_id"),
        _text(user, "STRING", "BIGINT").alias("user_id"),
        _text(activity, "STRING").alias("activity_type"),
        F.floor(timestamp_decimal).try_cast("long").alias("ts_ms"),
        is_anonymous.alias("is_anonymous"),
    )
    return (
        records.select("seq", F.inline(F.array(event)), "received_ms", "reject_reason")
        .dropna(subset=["session_id", "activity_type", "ts_ms"])
        .where(F.col("is_anonymous") | F.col("user_id").isNotNull())
        .drop("is_anonymous")
    )


def _has_second_object(pieces: Column, depths: Column) -> Column:
    """Return whether another object opens after the first top-level value has closed."""
    is_top_level_close = F.zip_with(
        pieces, depths, lambda token, depth: token.isin("]", "}") & (depth == 0)
    )
    end_position = F.array_position(is_top_level_close, True).cast("int")
    return (end_position > 0) & F.array_contains(
        F.slice(pieces, end_position + 1, F.size(pieces)), "{"
    )


def _text(value: Column, *sql_types: str) -> Column:
    return F.when(F.schema_of_variant(value).isin(*sql_types), value.try_cast("string"))
