"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwelltrace.functions.epoch import as_column

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract the leftmost non-overlapping matches of `pattern`, or one capture group of each."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return extract_matches(null_to_empty(text), WORD_PATTERN)


def null_safe_key(value: Column | str) -> Column:
    """Build a non-null string join or grouping key that keeps null distinct from other values."""
    return null_to_empty(F.concat(F.lit("="), as_column(value).cast("string")))


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack the input columns into a `row` struct to avoid name collisions with `extra_columns`."""
    aliased_columns = (column.alias(name) for name, column in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased_columns)


def unpack_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, replacing fields of the same name."""
    field_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in field_names), *result_columns
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, converted to the types that the Arrow kernels expect."""
    return docs_df.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
