"""Distributed prefix sums over a whole table, or over groups of any size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dwelltrace.llm.batches import lengths_to_offsets
from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import with_salted_totals
from dwelltrace.session import get_parallel_task_count


def with_offsets(
    df: DataFrame, order_cols: Sequence[str], weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add `offset`: the sum of the integer `weight_col` over all preceding rows in the group.

    Rows are range-partitioned evenly, regardless of group boundaries. Each task computes a local
    prefix sum, and only one total per partition is broadcast. The `by` and `weight_col` columns
    must not contain nulls.
    """

    def add_local_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            offsets = running_total + lengths_to_offsets(batch[weight_col].to_numpy())
            running_total = offsets[-1]
            yield batch.append_column("offset", pa.array(offsets[:-1]))

    partitioned = (
        df.repartitionByRange(
            get_parallel_task_count(df.sparkSession), *by, *order_cols
        )
        .sortWithinPartitions(*by, *order_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    schema = StructType([*partitioned.schema, StructField("offset", LongType())])
    local_offsets = materialize(
        partitioned.mapInArrow(add_local_offsets, schema), columnar=True
    )
    partition_starts = (
        local_offsets.groupBy("_range")
        .agg(F.sum(weight_col).alias("_total"))
        .withColumn(
            "_start", F.sum("_total").over(Window.orderBy("_range")) - F.col("_total")
        )
    )
    global_offsets = local_offsets.join(F.broadcast(partition_starts), "_range").select(
        *df.columns, (F.col("offset") + F.col("_start")).alias("offset")
    )
    if not by:
        return global_offsets
    with_group_start = with_salted_totals(
        global_offsets, by, "offset", _first=F.min("offset")
    )
    return with_group_start.select(
        *df.columns, (F.col("offset") - F.col("_first")).alias("offset")
    )
