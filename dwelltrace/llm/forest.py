"""An LSH forest (Bawa, Condie and Ganesan, 2005), represented as sorted MinHash signatures.

Each tree reads the signatures from a different offset. Sorting by those labels lists the leaves of
its prefix tree, so a document shares its longest common prefix with an adjacent row. Documents that
match on a tree's first four labels form a *region*. Depth within a region is adaptive: a document's
prefix is extended one label at a time until its subtree holds at most `leaf_size` documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dwelltrace.llm.shingles import LABEL_BITS, LABELS_PER_KEY
from dwelltrace.plans.skew import with_salted_totals
from dwelltrace.session import get_parallel_task_count

_ROOT_DEPTH = LABELS_PER_KEY
_MAX_DEPTH = 2 * LABELS_PER_KEY


def build_lsh_forest(signatures_df: DataFrame, leaf_size: int) -> DataFrame:
    """Return one row per document and tree where its `region` may contain another document.

    Each row has the document's `depth` in that tree, its nearest `neighbour` and their `common`
    prefix length. All trees share one range-partitioned sort, which splits large regions evenly.
    Rows at batch boundaries are always emitted, so no region loses a member.
    """
    tree, keys = F.col("tree"), F.col("signature")
    leaves_df = signatures_df.select(
        "doc_id", keys, F.posexplode(keys).alias("tree", "region")
    ).select("region", keys[(tree + 1) % F.size(keys)].alias("branch"), "doc_id")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_placed(batch, leaf_size) for batch in batches if len(batch))

    return (
        leaves_df.repartitionByRange(
            get_parallel_task_count(signatures_df.sparkSession), *leaves_df.columns
        )
        .sortWithinPartitions(*leaves_df.columns)
        .mapInArrow(
            scan_batches,
            "region long, doc_id long, depth long, neighbour long, common long",
        )
    )


def with_density(forest_df: DataFrame) -> DataFrame:
    """Add each document's density (`crowding`), computed from its depths summed over all trees.

    A document lies deeper the more shingles it shares with a large cluster, so the densest document
    in a region is the one most similar to the others, such as the original of many copies.
    """
    placements = F.collect_list(F.struct("region", "neighbour", "common"))
    density = F.sum(F.col("depth") - _ROOT_DEPTH + 1)
    return (
        forest_df.groupBy("doc_id")
        .agg(placements.alias("places"), density.alias("crowding"))
        .select("doc_id", "crowding", F.inline("places"))
    )


def generate_candidate_pairs(forest_df: DataFrame, neighbours: int) -> DataFrame:
    """Generate distinct (`doc_id`, `other`) candidate pairs from the output of `with_density`.

    Each document is paired with up to `neighbours` documents that share its longest prefixes in
    any tree, and with the densest document across its regions.
    """
    densest = F.max(F.struct("crowding", "doc_id"))
    nearest = F.sort_array(F.collect_list(F.struct("common", "neighbour")), asc=False)[
        "neighbour"
    ]
    nearest = F.slice(F.array_distinct(F.array_compact(nearest)), 1, neighbours)
    candidates = F.array_append(nearest, F.max("deepest")["doc_id"])
    return (
        with_salted_totals(forest_df, ["region"], "doc_id", deepest=densest)
        .groupBy("doc_id")
        .agg(candidates.alias("others"))
        .select("doc_id", F.explode("others").alias("other"))
        .where(F.col("doc_id") != F.col("other"))
        .withColumns(
            {"low": F.least("doc_id", "other"), "high": F.greatest("doc_id", "other")}
        )
        .groupBy("low", "high")
        .agg(F.min("doc_id").alias("doc_id"), F.max("other").alias("other"))
        .select("doc_id", "other")
    )


def _placed(batch: pa.RecordBatch, leaf_size: int) -> pa.RecordBatch:
    region, branch, doc_id = (column.to_numpy() for column in batch.columns)
    diff_bits = (branch[1:] ^ branch[:-1]).view(np.uint64)
    branch_prefix_len = sum(
        diff_bits >> np.uint64(shift) == 0 for shift in range(0, 64, LABEL_BITS)
    )
    prefix_len = np.where(region[1:] == region[:-1], _ROOT_DEPTH + branch_prefix_len, 0)
    prev_prefix_len = np.append(0, prefix_len)
    next_prefix_len = np.append(prefix_len, 0)

    depth = np.full(len(batch), _ROOT_DEPTH)
    for level in range(_ROOT_DEPTH, _MAX_DEPTH + 1):
        node_id = np.cumsum(prev_prefix_len < level)
        depth += np.bincount(node_id)[node_id] > leaf_size

    max_prefix_len = np.maximum(prev_prefix_len, next_prefix_len)
    neighbour = np.where(
        prev_prefix_len >= next_prefix_len, np.roll(doc_id, 1), np.roll(doc_id, -1)
    )
    may_have_neighbour = max_prefix_len > 0
    may_have_neighbour[[0, -1]] = True
    columns = {
        "region": region,
        "doc_id": doc_id,
        "depth": depth,
        "neighbour": pa.array(neighbour, mask=max_prefix_len == 0),
        "common": max_prefix_len,
    }
    return pa.record_batch(columns).filter(may_have_neighbour)
