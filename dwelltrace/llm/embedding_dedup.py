"""Near-duplicate detection for embeddings using spherical-cap filters.

Exact duplicates are collapsed first. Each distinct vector is list-decoded to the filters it passes,
and vectors within a filter are compared exactly. A pair is counted only in its first shared filter,
so links are counted and merged into components within each task and never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from dwelltrace.llm.batches import to_list_array
from dwelltrace.llm.cap_filters import CapFilters
from dwelltrace.llm.copies import (
    filter_representatives,
    with_components,
    with_representatives,
)
from dwelltrace.llm.overlaps import compute_intersection_sizes
from dwelltrace.plans.components import connected_components, find_local_component_roots
from dwelltrace.plans.scratch import materialize, workspace
from dwelltrace.plans.skew import salted_join
from dwelltrace.plans.tiles import Tile, assign_tiles, map_tiles
from dwelltrace.session import get_parallel_task_count

_VECTOR_KEY = ["vec_id", "variant"]
_BUCKET_KEY = ["dimension", "filter"]
_DECODE_BATCH_SIZE = 1_024


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    chunk_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`.

    Rows with a null ID and vectors that are null, empty, all zero or contain a null or non-finite
    element are never linked. Neither are vectors of different dimensions. Repeated rows each
    produce an output row and count as duplicates; different vectors that share an ID may merge
    their components. Other columns are ignored, and empty input produces empty output.

    Args:
        embeddings_df: DataFrame with `vec_id` and `embedding` columns.
        min_cosine: Similarity threshold. Pairs below it are never linked.
        miss_rate: False negative rate at exactly `min_cosine`; lower for more similar pairs.
        chunk_vectors: Filters with more vectors are compared in tiles of about this size per side.
        seed: Random seed for generating the filters.

    Returns:
        One row per input row with `vec_id`, `n_links` (number of directly linked vectors),
        `component_id` (minimum ID in the connected component) and `kept` (whether the two IDs match).
    """
    if not (0 < min_cosine <= 1 and 0 < miss_rate < 1):
        raise ValueError("min_cosine and miss_rate must lie between 0 and 1")
    with workspace() as checkpoint:
        vectors_df = checkpoint(
            with_representatives(_with_fingerprint(embeddings_df), "vec_id")
        )
        distinct_df = filter_representatives(vectors_df, "vec_id")
        dimension_counts_df = (
            distinct_df.groupBy("dimension").count().where(F.col("count") > 1)
        )
        filters_by_dimension = {
            dimension: CapFilters.design(dimension, count, min_cosine, miss_rate, seed)
            for dimension, count in dimension_counts_df.collect()
        }
        decoded_df = checkpoint(_with_filters(distinct_df, filters_by_dimension))
        links_df = checkpoint(
            _compare_within_filters(decoded_df, min_cosine, chunk_vectors)
        )

        link_counts_df = links_df.groupBy(*_VECTOR_KEY).agg(
            F.sum("links").alias("links")
        )
        link_counts_df = checkpoint(
            link_counts_df.withColumnRenamed("vec_id", "representative")
        )
        members_df = vectors_df.select(*_VECTOR_KEY, "representative", "copies")
        joined_df = checkpoint(
            salted_join(
                members_df, link_counts_df, ["representative", "variant"], "left"
            )
        )
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        result_df = with_components(
            joined_df, "vec_id", connected_components(links_df, "vec_id", "root")
        )
        result_df = result_df.select(
            "vec_id", n_links.alias("n_links"), "component_id", "kept"
        )
        return materialize(result_df, columnar=True)


def _with_fingerprint(embeddings_df: DataFrame) -> DataFrame:
    """Add a 128-bit fingerprint for each valid vector, or null for an invalid one."""
    vector = F.col("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(vector, lambda x: F.abs(x) < float("inf"))
        & F.exists(vector, lambda x: x != 0)
    )
    fingerprint = F.array(F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    return embeddings_df.select(
        F.col("vec_id").cast("long"),
        vector,
        F.size(vector).alias("dimension"),
        F.hash(vector).cast("long").alias("variant"),
        F.when(is_valid, fingerprint).alias("fingerprint"),
    )


def _with_filters(
    vectors_df: DataFrame, filters_by_dimension: Mapping[int, CapFilters]
) -> DataFrame:
    """Add a `filters` column with the IDs of the filters that each vector passes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimension, cap_filters in filters_by_dimension.items():
                dimension_batch = batch.filter(pc.equal(batch["dimension"], dimension))
                for start in range(0, len(dimension_batch), _DECODE_BATCH_SIZE):
                    chunk = dimension_batch.slice(start, _DECODE_BATCH_SIZE)
                    flat_values = chunk["embedding"].flatten().to_numpy()
                    matrix = _rescale_rows(flat_values.reshape(-1, dimension))
                    unit_vectors = matrix / np.linalg.norm(
                        matrix, axis=1, keepdims=True
                    )
                    yield chunk.append_column(
                        "filters", to_list_array(*cap_filters.passed_by(unit_vectors))
                    )

    vectors_df = (
        vectors_df.select(*_VECTOR_KEY, "dimension", "copies", "embedding")
        .repartition(get_parallel_task_count(vectors_df.sparkSession), *_VECTOR_KEY)
        .dropDuplicates(_VECTOR_KEY)
    )
    schema = StructType(
        [*vectors_df.schema, StructField("filters", ArrayType(LongType()))]
    )
    return vectors_df.mapInArrow(decode, schema)


def _compare_within_filters(
    decoded_df: DataFrame, min_cosine: float, chunk_vectors: int
) -> DataFrame:
    """Bucket IDs by filter, then join in and compare embeddings only for multi-vector buckets."""
    buckets_df = decoded_df.select(
        *_VECTOR_KEY, "dimension", F.explode("filters").alias("filter")
    )
    tiled_df = (
        assign_tiles(buckets_df, _BUCKET_KEY, "vec_id", load=F.lit(1 / chunk_vectors))
        .join(decoded_df.drop("dimension"), _VECTOR_KEY)
        .withColumn(
            "earlier",
            F.filter("filters", lambda filter_id: filter_id < F.col("filter")),
        )
        .drop("filters")
    )
    find_links = partial(_find_tile_links, min_cosine)
    return map_tiles(tiled_df, _BUCKET_KEY, find_links, [*_VECTOR_KEY, "links", "root"])


def _find_tile_links(min_cosine: float, tile: Tile) -> tuple[np.ndarray, ...]:
    """Return the link count and local component root of each vector with new links in this tile."""
    members = tile.members
    matrix = _rescale_rows(np.stack(members["embedding"]))
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    norm_products = np.sqrt(
        np.outer(squared_norms[tile.left], squared_norms[tile.right])
    )
    is_linked = matrix[tile.left] @ matrix[tile.right].T / norm_products >= min_cosine
    src, dst = tile.pairs(is_linked)
    if len(src):
        is_new = (
            compute_intersection_sizes(members["earlier"], tile.left, tile.right) == 0
        )
        src, dst = tile.pairs(is_linked & is_new)
    if not len(src):
        return (src,) * 4

    ids, copies = members["vec_id"], members["copies"]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[find_local_component_roots(src, dst, len(ids))]
    return tuple(
        column[link_counts > 0]
        for column in (ids, members["variant"], link_counts, roots)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Cast to float64 and losslessly scale each row by a power of two so squares cannot overflow."""
    matrix = matrix.astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
