"""Optimizer barriers that prevent Spark from recomputing expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.session import get_parallel_task_count


def with_column_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting Spark inline it into downstream filters and joins."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_shuffle_barrier(df: DataFrame) -> DataFrame:
    """Add a shuffle that all query branches can reuse when caching is unavailable, as in streaming.

    Spark reuses a shuffle only across branches that read the same columns, so each row is packed
    into a single column for the shuffle. Rows from the same input partition stay together.
    """
    packed_df = df.select(
        F.array(F.struct("*")).alias("row"), F.spark_partition_id().alias("task")
    )
    return packed_df.repartitionById(
        get_parallel_task_count(df.sparkSession), "task"
    ).select(F.inline("row"))
