"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba ke li mo nu ra se ti vo an er in ol um sta pre".split()
_INTERNAL_COLUMN_NAMES = (
    "row label size offset position ticket block score spans shard ids rule".split()
)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with operator output and internal columns, plus a dotted name."""
    return df.withColumns(
        dict.fromkeys([*_INTERNAL_COLUMN_NAMES, "a.b"], F.lit("mine"))
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word.title()}." if rng.random() < 0.08 else word for word in words
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


LONG_TEXT = generate_text(random.Random(0), 200_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "twice told"),
    (4, "twice told"),
    (None, "no id"),
    (None, None),
    (-(2**63), "\0 é\u00a0ß \U0001f600"),
    (2**63 - 1, LONG_TEXT),
]
