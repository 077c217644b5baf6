"""Explode integer ranges to turn range joins into evenly distributed equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.session import get_parallel_task_count

_SUBRANGE_SIZE = 4_096


def explode_range(
    df: DataFrame, output_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every integer from `start` to `end` inclusive, stored in `output_col`.

    Ranges are split into subranges and repartitioned before they are exploded, so a long range is
    spread across tasks. An empty range produces no rows.
    """
    subrange_start = F.explode(
        F.sequence(start.cast("long"), end.cast("long"), F.lit(_SUBRANGE_SIZE))
    )
    subrange_end = F.least(end, F.col(output_col) + (_SUBRANGE_SIZE - 1))
    return (
        df.where(start <= end)
        .withColumn(output_col, subrange_start)
        .repartition(get_parallel_task_count(df.sparkSession))
        .withColumn(output_col, F.explode(F.sequence(output_col, subrange_end)))
    )
