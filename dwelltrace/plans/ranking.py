"""Top-N selection and exact percentiles without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.ordered import OrderedGroups, group_sum, running_sum


def select_top_n(
    df: DataFrame, n: int, order: Sequence[Column | str], rank: str = "rank_no"
) -> DataFrame:
    """Return the first `n` rows in ascending `order`, numbered from 1 in the `rank` column.

    Each task emits only its local top `n` rows. Negate a numeric column to rank it descending.
    """
    entry = F.struct(F.struct(*order).alias("key"), F.struct(*df.columns).alias("row"))
    return (
        df.orderBy(*order)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries").alias("index", "entry"))
        .select((F.col("index") + 1).cast("long").alias(rank), "entry.row.*")
    )


def exact_percentiles(
    df: DataFrame, by: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles of an integer column, one column per keyword argument.

    Percentile p is the value at rank ceil(p * n / 100) among a group's n sorted values. Values are
    first aggregated into a histogram, whose cumulative counts are computed per value range.
    """
    histogram = df.groupBy(*by, value_col).agg(F.count("*").alias("_rows"))
    cumulative_counts = (
        OrderedGroups.of_distinct(
            histogram.where(F.col(value_col).isNotNull()), by, value_col
        )
        .add(_place=running_sum("_rows"), _total=group_sum("_rows"))
        .rows
    )
    return cumulative_counts.groupBy(*by).agg(
        *(
            F.min(
                F.when(F.col("_place") * 100 >= F.col("_total") * p, F.col(value_col))
            ).alias(name)
            for name, p in percentiles.items()
        )
    )
