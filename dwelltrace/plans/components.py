"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

"Connected Components in MapReduce and Beyond" shows that alternating the two steps turns every
component into a star around its minimum node in a number of iterations polylogarithmic in its
size, and that the edge count never grows. Before each iteration, edges are also contracted locally
within each partition, which resolves short chains without an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.plans.scratch import materialize
from dwelltrace.plans.skew import get_min_chunk_rows, with_salted_totals

_CHUNKS_PER_CONTRACTION = 16


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated `node`, with the minimum node of its `component`."""
    canonical_edges = (
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .where(F.col("high") != F.col("low"))
        .distinct()
    )
    canonical_edges = _contract_edges(materialize(canonical_edges))
    while not _is_star_forest(canonical_edges):
        canonical_edges = _contract_edges(
            materialize(_small_star(materialize(_large_star(canonical_edges))))
        )
    roots = canonical_edges.select(F.col("low").alias("high"), "low").distinct()
    return canonical_edges.unionByName(roots).toDF("node", "component")


def find_local_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the minimum reachable node for each node 0, 1, ... of an in-memory graph."""
    roots = np.arange(node_count)
    while (roots[src] != roots[dst]).any():
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to its root."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.max("is_high").alias("high")
    )
    return degrees.where((F.col("high") == 1) & (F.col("links") > 1)).count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    symmetric_edges = (
        edges.select("high", "low")
        .union(edges.select("low", "high"))
        .toDF("node", "other")
    )
    with_min_neighbour = with_salted_totals(
        symmetric_edges, ["node"], "other", least=F.min("other")
    )
    return (
        with_min_neighbour.where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min_neighbour = with_salted_totals(edges, ["high"], "low", least=F.min("low"))
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return with_min_neighbour.select(
        high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Replace each bounded batch of edges with stars that preserve its connectivity."""
    batch_size = _CHUNKS_PER_CONTRACTION * get_min_chunk_rows(edges.sparkSession)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _build_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _build_star_edges(pa.concat_batches(buffer))

    num_partitions = edges.count() // batch_size + 1
    return materialize(
        edges.coalesce(num_partitions).mapInArrow(contract_partition, edges.schema),
        columnar=True,
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    high, low = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    roots = find_local_component_roots(high, low, len(nodes))
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(leaves), nodes.take(roots[leaves])], edges.schema
    )
