"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**53


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return up to `limit` rows with the lowest `key` hashes, regardless of partitioning.

    Pre-filters to roughly twice `limit` rows to bound the input to the final sort.
    """
    key_hash = F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE))
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    return (
        df.where(key_hash < int(fraction * _HASH_RANGE)).orderBy(key_hash).limit(limit)
    )


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping null, non-binary and conflicting labels."""
    return (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("double").alias("value")
        )
        .where(F.col("doc_id").isNotNull() & F.col("value").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("value").alias("least"), F.max("value").alias("greatest"))
        .where(F.col("least") == F.col("greatest"))
        .select("doc_id", F.col("least").cast("int").alias("label"))
    )
