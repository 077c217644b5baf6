"""Streaming sources that read raw messages from Kafka or a directory as `schemas.MESSAGE`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dwelltrace import schemas

_MAX_TOPICS = 64
_MAX_SHARDS = 16_384


def kafka_messages(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], **options: str
) -> DataFrame:
    """Subscribe to Kafka topics. Requires Spark's `spark-sql-kafka-0-10` package.

    `options` are passed to the connector, for example `startingOffsets` or `maxOffsetsPerTrigger`.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
    }
    records = spark.readStream.load(format="kafka", **kafka_options, **options)
    return from_kafka_records(records, topics)


def from_kafka_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Map the Kafka connector's columns to the message schema.

    Kafka only orders records within a partition (shard). `seq` packs the offset, topic and shard
    into a unique id that increases within each shard, so it orders a session's events if the
    producer partitions by session id. It encodes the topic's index in `topics`, so a job that
    resumes on existing tables must append new topics to the end of the list.
    """
    if not 0 < len(topics) <= _MAX_TOPICS:
        raise ValueError(f"expected 1 to {_MAX_TOPICS} topics, got {len(topics)}")
    topic_index = F.array_position(F.lit(list(topics)), F.col("topic")) - 1
    shard_no = F.when(F.col("partition") < _MAX_SHARDS, F.col("partition")).otherwise(
        F.raise_error(f"a topic has more than {_MAX_SHARDS} shards")
    )
    return records.select(
        ((F.col("offset") * _MAX_TOPICS + topic_index) * _MAX_SHARDS + shard_no).alias(
            "seq"
        ),
        "topic",
        F.col("partition").alias("shard_no"),
        F.col("offset").alias("offset_no"),
        F.unix_millis("timestamp").alias("received_ms"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def folder_messages(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream messages from Parquet files as they arrive in `folder`."""
    return spark.readStream.schema(schemas.MESSAGE).options(**options).parquet(folder)


def subscribe(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Filter messages to the given topics, or keep all of them if `topics` is None."""
    return (
        messages
        if topics is None
        else messages.where(F.col("topic").isin(list(topics)))
    )
