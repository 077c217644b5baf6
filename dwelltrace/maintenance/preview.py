"""Helpers for registering and previewing catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwelltrace.plans.ranking import select_top_n
from dwelltrace.sources.files import SharedPath


def register_external_table(
    spark: SparkSession, name: str, path: str, schema: str
) -> None:
    """Register existing Parquet files as an external table without modifying them."""
    location = str(SharedPath(spark, path))
    spark.catalog.createTable(
        name, location, source="parquet", schema=StructType.fromDDL(schema)
    )


def preview_table(
    spark: SparkSession, name: str, order_by: Sequence[str], num_rows: int = 20
) -> DataFrame:
    """Print and return a table's first rows in a deterministic order, numbered by `row_no`."""
    first_rows = select_top_n(spark.table(name), num_rows, order_by, rank="row_no")
    print(name)
    first_rows.show(num_rows)
    return first_rows
