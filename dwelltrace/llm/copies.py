"""Collapse exact duplicates before a near-duplicate search and map the results back to all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.skew import salted_join, with_salted_totals


def with_representatives(df: DataFrame, id_column: str) -> DataFrame:
    """Add the minimum ID (`representative`) and row count (`copies`) of each `fingerprint`.

    A row with a null fingerprint is its own representative.
    """
    has_null_fingerprint = F.col("fingerprint").isNull()
    grouped_df = with_salted_totals(
        df.where(~has_null_fingerprint),
        ["fingerprint"],
        id_column,
        representative=F.min(id_column),
        copies=F.count("*"),
    )
    singleton_columns = {
        "representative": F.col(id_column),
        "copies": F.lit(1).cast("long"),
    }
    return grouped_df.unionByName(
        df.where(has_null_fingerprint).withColumns(singleton_columns)
    )


def filter_representatives(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the representative rows of each non-null fingerprint. Repeated rows are all retained."""
    is_representative = F.col(id_column) == F.col("representative")
    return df.where(is_representative & F.col("fingerprint").isNotNull())


def with_components(
    df: DataFrame, id_column: str, components_df: DataFrame
) -> DataFrame:
    """Add `component_id` and `kept` from the connected components of the representatives.

    A row with a null ID has no component and is kept.
    """
    lookup_df = components_df.withColumnRenamed("node", "representative")
    return (
        salted_join(df, lookup_df, ["representative"], "left")
        .withColumn("component_id", F.coalesce("component", "representative"))
        .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
    )
