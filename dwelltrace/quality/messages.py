"""Payload schema profiling and missing-offset detection for raw messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.strict_json import (
    json_type,
    resolve_truncated_keys,
    with_json_object,
)
from dwelltrace.plans.ordered import OrderedGroups, lag_non_null
from dwelltrace.sources.json_lines import EVENT_JSON


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per topic, top-level key and JSON type, with first and last arrival times.

    Every JSON object is included, valid event or not, and redelivered messages are deduplicated.
    Payloads are reduced to their keys and types before any shuffle.
    """
    payload_schema = F.transform(
        F.map_entries(F.col("payload").cast("MAP<STRING, VARIANT>")),
        lambda field: F.struct(
            resolve_truncated_keys(field["key"], F.col("msg_value")).alias("names"),
            json_type(field["value"]).alias("json_type"),
        ),
    )
    return (
        with_json_object(messages, "msg_value", "payload")
        .select("seq", "topic", "received_ms", payload_schema.alias("shape"))
        .distinct()
        .select("topic", "received_ms", F.inline_outer("shape"))
        .withColumn("field_name", F.explode("names"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_ms").alias("first_received_ms"),
            F.max("received_ms").alias("last_received_ms"),
        )
        .withColumn(
            "is_known", F.col("field_name").isin(list(EVENT_JSON.keys.values()))
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each missing offset range within a shard, with the arrival times on either side."""
    offsets = messages.groupBy("topic", "shard_no", "offset_no").agg(
        F.min("received_ms").alias("after_ms")
    )
    with_previous = OrderedGroups.of_distinct(
        offsets, ["topic", "shard_no"], "offset_no"
    ).add(offset_before=lag_non_null("offset_no"), before_ms=lag_non_null("after_ms"))
    missing_count = F.col("offset_no") - F.col("offset_before") - 1
    return with_previous.rows.where(missing_count > 0).select(
        "topic",
        "shard_no",
        (F.col("offset_before") + 1).alias("first_missing"),
        (F.col("offset_no") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        "before_ms",
        "after_ms",
    )
